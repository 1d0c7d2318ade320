"""Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs to it.

Each group of rows (a source, say) is a tree of its own, and the groups' roots
are the leaves of a last tree.  A tree is cut into blocks of equally many
leaves, which climb to their own root within a task.  The blocks then exchange
roots like a butterfly: in each round, three aligned subtrees of blocks swap
their roots seat by seat, and every block hashes the common parent itself.  So
each block ends up with the root and with all upper siblings of its leaves, and
nothing has to travel back down the tree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvin.llm.graph import written

#: Consecutive nodes that share a parent.
FANOUT = 3
#: Levels that a block climbs by itself; it has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
#: Leaves that one task works on at a time, on average.
BATCH_LEAVES = 20_000
#: Blocks of a tree that read the same copy of what lies above the tree.
BLOCKS_PER_COPY = 1_000

PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row's values; their lengths keep neighbouring values apart, and null differs from every value."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[value(c) for c in columns]).cast("binary"), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _climb(nodes: list[str], leaves: int, height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of one block, and per level the siblings left and right of each node.

    A block of a larger tree climbs all its levels even if it has one leaf.
    """
    from hashlib import sha256

    levels = []
    while len(levels) < height and FANOUT ** len(levels) < leaves:
        beside, parents = [], []
        for i in range(0, len(nodes), FANOUT):
            run = nodes[i : i + FANOUT]
            beside += [("".join(run[:k]), "".join(run[k + 1 :])) for k in range(len(run))]
            parents.append(sha256("".join(run).encode()).hexdigest())
        levels.append(beside)
        nodes = parents
    return nodes[0], levels


def _blocks_of(table: pa.Table):
    """The blocks in a table sorted by (tree, rank): first row, end, leaves of the tree, and their digests."""
    tree, block, leaves, leaf = (table.column(c).to_pylist() for c in ("tree", "block", "leaves", "leaf"))
    start = 0
    for end in range(1, len(leaf) + 1):
        if end == len(leaf) or block[end] != block[start] or tree[end] != tree[start]:
            yield start, end, leaves[start], leaf[start:end]
            start = end


def _sorted(table: pa.Table) -> pa.Table:
    return table.combine_chunks().sort_by([("tree", "ascending"), ("rank", "ascending")])


def _block_roots(table: pa.Table, height: int) -> pa.Table:
    table = _sorted(table)
    found = [(start, _climb(nodes, leaves, height)[0]) for start, _, leaves, nodes in _blocks_of(table)]
    return (table.select(["tree", "block", "leaves"]).take([start for start, _ in found])
            .append_column("node", pa.array([root for _, root in found], pa.string())))


def _leaf_paths(table: pa.Table, blocks: pa.Table, height: int) -> pa.Table:
    """Every leaf with its siblings inside the block, and with what its block has learnt."""
    table, blocks = _sorted(table), blocks.combine_chunks()
    place = {key: i for i, key in enumerate(zip(blocks["tree"].to_pylist(), blocks["block"].to_pylist(), strict=True))}
    tree, block = table["tree"].to_pylist(), table["block"].to_pylist()
    left, right, offsets, above = [], [], [0], []
    for start, end, leaves, nodes in _blocks_of(table):
        levels = _climb(nodes, leaves, height)[1]
        above += [place[tree[start], block[start]]] * (end - start)
        for i in range(end - start):
            for k, beside in enumerate(levels):
                one, two = beside[i // FANOUT**k]
                left.append(one)
                right.append(two)
            offsets.append(len(left))
    inside = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))
    known = blocks.select(["path", "subroot", "root"]).take(above)
    return pa.table([table["row"], table["leaf"], inside, known["path"], known["subroot"], known["root"]],
                    names=["row", "leaf", "inside", "above", "subroot", "root"])


def _ranked(rows: DataFrame, height: int) -> DataFrame:
    """Rows ``(tree, place, leaf, row)`` with their rank in the tree, its number of leaves, and their block.

    Rows are dealt by ranges of (tree, place), so a large tree spans many tasks;
    the ranks follow from a table with one row for each tree and range.
    """
    keys = ["tree", "place", "leaf"]
    placed = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()).drop("place"))
    placed = placed.withColumn("part", F.shiftright("at", 33))  # the upper bits are the task's number
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("leaves"))
    ranked = placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift"))
    return ranked.select("tree", "leaves", "rank", F.floor(F.col("rank") / FANOUT**height).alias("block"), "leaf", "row")


def _batch(batches: int) -> Column:
    return F.pmod(F.xxhash64("tree", "block"), F.lit(batches))


def _exchange(blocks: DataFrame, size: int) -> DataFrame:
    """One round: subtrees of ``size`` blocks swap roots with the one or two beside them.

    The block in a seat of one subtree meets the blocks in the same seat of the
    others.  The last subtree of a tree may have fewer blocks than seats; they
    then sit in the empty seats as well.  A tree that has its root stays as it is.
    """
    number = F.floor(F.col("block") / size)
    digit, seat, seats = number % FANOUT, F.col("block") % size, F.lit(size).cast("bigint")
    taken = F.least(seats, F.col("blocks") - number * size)
    sits = F.sequence(seat, F.when(digit == 0, seat).otherwise(seats - 1), taken)
    offers = blocks.select("tree", "leaves", "blocks", F.floor(number / FANOUT).alias("run"), F.explode(sits).alias("sits"),
                           F.struct(digit.alias("digit"), "block", "node", "path", seat.alias("seat")).alias("one"))
    met = offers.groupBy("tree", "leaves", "blocks", "run", "sits").agg(F.array_sort(F.collect_list("one")).alias("all"))
    met = met.withColumn("parent", F.sha2(F.array_join("all.node", ""), 256))

    def nodes(beside) -> Column:
        return F.array_join(F.transform(F.filter("all", beside), lambda x: x["node"]), "")

    one, open_ = F.col("one"), F.col("blocks") > size
    own = met.withColumn("one", F.explode("all")).where("one.seat = sits")
    level = F.struct(nodes(lambda x: x["digit"] < one["digit"]).alias("left"),
                     nodes(lambda x: x["digit"] > one["digit"]).alias("right"))
    return own.select("tree", "leaves", "blocks", "one.block", F.when(open_, F.col("parent")).otherwise(one["node"]).alias("node"),
                      F.when(open_, F.concat(one["path"], F.array(level))).otherwise(one["path"]).alias("path"))


def _tree(rows: DataFrame, height: int) -> tuple[DataFrame, DataFrame, int]:
    """Ranked leaves; blocks that know their tree's root (``node``) and their ``path`` to it; number of batches."""
    ranked = _ranked(rows, height)
    size = ranked.agg(F.count("*").alias("n"), F.max("leaves").alias("most")).first()
    batches = max(1, size["n"] // BATCH_LEAVES)
    blocks = (ranked.drop("row").groupBy(_batch(batches))
              .applyInArrow(lambda table: _block_roots(table, height), "tree string, block bigint, leaves bigint, node string"))
    blocks = blocks.withColumn("blocks", F.ceil(F.col("leaves") / FANOUT**height)).withColumn(
        "path", F.array().cast(PATH))
    width = 1
    while width * FANOUT**height < (size["most"] or 0):
        blocks = _exchange(blocks, width)
        width *= FANOUT
    return ranked, written(blocks), batches


def _with_paths(ranked: DataFrame, blocks: DataFrame, batches: int, height: int) -> DataFrame:
    schema = StructType([*ranked.select("row", "leaf").schema.fields,
                         *StructType.fromDDL(f"inside {PATH}, above {PATH}, subroot string, root string").fields])
    found = (ranked.groupBy(_batch(batches)).cogroup(blocks.groupBy(_batch(batches)))
             .applyInArrow(lambda one, two: _leaf_paths(one, two, height), schema))
    return found.select("row", "leaf", F.concat("inside", "above").alias("path"), "subroot", "root")


def build_manifest(rows: DataFrame, columns: list[str], fields: list[str], group: str, order: str,
                   height: int = BLOCK_LEVELS) -> DataFrame:
    """Digest, proof and root for every row of ``rows``.

    A leaf is the ``leaf_digest`` of ``fields``.  The leaves of a ``group`` (text;
    null is a group) follow each other by ``order``, equal ones by digest, null
    first; groups follow each other by their bytes, null first.  Every three
    consecutive nodes have one parent, until one node is left.  Each task climbs
    ``height`` levels by itself.

    Returns one row per row: struct ``row`` with ``columns``, ``leaf``, ``path``
    (from the leaf up, the siblings left and right of each node), ``subroot`` of
    its group and the ``root`` of all.  Repeated rows are leaves of their own.  A
    table without rows gives none.  Only digests are shuffled, never ``fields``,
    except for those also in ``columns``.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(rows.select(name.alias("tree"), F.col(order).alias("place"), leaf_digest(*fields).alias("leaf"),
                                 F.struct(*columns).alias("row")))
    ranked, blocks, batches = _tree(leaves, height)
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("place"),
                                              F.col("node").alias("leaf"), F.struct("tree", "blocks").alias("row"))
    copies = F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("row.blocks") / BLOCKS_PER_COPY))
    tops, top_blocks, top_batches = _tree(groups, height)
    top = _with_paths(tops, top_blocks.withColumn("subroot", F.col("node")).withColumnRenamed("node", "root"), top_batches, height)
    top = top.select("row.tree", F.explode(copies).alias("copy"), F.col("path").alias("above"), "root")
    blocks = (blocks.withColumn("copy", F.floor(F.col("block") / BLOCKS_PER_COPY)).join(top, ["tree", "copy"])
              .select("tree", "block", F.concat("path", "above").alias("path"), F.col("node").alias("subroot"), "root"))
    return _with_paths(ranked, blocks, batches, height)
