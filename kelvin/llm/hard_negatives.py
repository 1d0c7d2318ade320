"""Hard negatives for contrastive training, by exact inner-product search in cover trees.

Candidates get one more coordinate that makes all their norms equal.  A large
inner product with a query then means a small distance to it, so the radius that
covers a node of the tree bounds the products of all vectors below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.llm.graph import written

#: Vectors in one tree, and queries that search it in one task, on average.
PART, SLICE = 8_192, 4_096
#: A node of the tree has at most so many children; one with at most LEAF vectors has none.
FAN, LEAF = 16, 256
#: Queries that go through a tree together.
QUERIES = 1_024


class CoverTree:
    """Exact search for the largest inner products within a window, for many queries at once.

    Each node covers its vectors with a ball around one of them.  Its children's
    centres lie as far apart as possible, and there are as many as it takes to
    halve the covering radius, up to FAN.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        norms = np.einsum("nd,nd->n", vectors, vectors)
        self.norm = float(norms.max())
        self.points = np.concatenate([vectors, np.sqrt(self.norm - norms)[:, None]], axis=1)
        self.nodes: list[tuple[int, int, float]] = []  # parent, centre and covering radius; parents come first
        self.leaves: dict[int, np.ndarray] = {}  # the vectors of each node without children
        everything = np.arange(len(vectors))
        self._grow(everything, -1, 0, self._distances(0, everything))

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.points[members] - self.points[centre], axis=1)

    def _grow(self, members: np.ndarray, parent: int, centre: int, distance: np.ndarray) -> None:
        node, radius = len(self.nodes), float(distance.max())
        self.nodes.append((parent, centre, radius))
        if len(members) <= LEAF or radius == 0:
            self.leaves[node] = members
            return
        centres, away, nearest, owner = [centre], [distance], distance, np.zeros(len(members), dtype=np.int64)
        while len(centres) < FAN and nearest.max() > radius / 2:
            centres.append(int(members[nearest.argmax()]))
            away.append(self._distances(centres[-1], members))
            owner[away[-1] < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, away[-1])
        for i, child in enumerate(centres):
            self._grow(members[owner == i], node, child, away[i][owner == i])

    def _bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest product that each query may have in each leaf; -inf where a node above lies outside the window."""
        _, centres, radius = map(np.array, zip(*self.nodes, strict=True))
        size = np.einsum("nd,nd->n", queries, queries)[:, None] + self.norm
        distance = np.sqrt(np.maximum(size - 2 * (queries @ self.vectors[centres].T), 0))
        slack = 1e-9 * size + 0.5  # scores are whole numbers
        most = (size - np.maximum(distance - radius, 0) ** 2) / 2 + slack
        least = (size - (distance + radius) ** 2) / 2 - slack
        most[(most < low[:, None]) | (least > high[:, None])] = -np.inf
        for node, (parent, _, _) in enumerate(self.nodes[1:], 1):
            np.minimum(most[:, node], most[:, parent], out=most[:, node])
        return most[:, list(self.leaves)]

    def best(self, queries: np.ndarray, own: np.ndarray, label: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first k vectors of each query as (query, id, score): low <= score <= high, of its own or of other labels.

        Each query goes to its most promising leaf first, then to the next two, the
        next four and so on, until no leaf can hold a product as large as its k best.
        """
        bounds, leaves = self._bounds(queries, low, high), list(self.leaves.values())
        rank = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        query, ids, scores, needed = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), low.copy()
        begin, end = 0, 1
        while begin < len(leaves):
            live = (rank >= begin) & (rank < end) & (bounds >= needed[:, None]) & (bounds > -np.inf)
            if not live.any():
                break
            begin, end = end, 2 * end
            found = [(query, ids, scores)]
            for number in np.flatnonzero(live.any(axis=0)):
                members, some = leaves[number], np.flatnonzero(live[:, number])
                products = queries[some] @ self.vectors[members].T
                fits = (products >= needed[some, None]) & (products <= high[some, None])
                fits &= (self.labels[members] == label[some, None]) == same
                i, j = np.nonzero(fits & (self.ids[members] != own[some, None]))
                found.append((some[i], self.ids[members[j]], products[i, j]))
            query, ids, scores = map(np.concatenate, zip(*found, strict=True))
            sort = np.lexsort((ids, -scores, query))
            query, ids, scores = query[sort], ids[sort], scores[sort]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == k - 1
            needed[query[last]] = scores[last]
            query, ids, scores = query[place < k], ids[place < k], scores[place < k]
        return query, ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _search(same: bool, k: int):
    """Search the candidates of one part for the queries of one slice."""
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        for size in set(queries["dimensions"].to_pylist()) & set(candidates["dimensions"].to_pylist()):
            some, asked = (t.filter(pc.equal(t["dimensions"], size)) for t in (candidates, queries))
            tree = CoverTree(_matrix(some["vector"]), some["vec_id"].to_numpy(), some["label"].to_numpy())
            vectors, own, label = _matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            windows = asked["windows"].combine_chunks()
            sizes = np.diff(windows.offsets.to_numpy())
            of, number = np.repeat(np.arange(len(own)), sizes), np.concatenate([np.arange(n) for n in sizes])
            low, high = (windows.flatten().field(i).to_numpy() for i in (0, 1))
            for begin in range(0, len(of), QUERIES):
                part = slice(begin, begin + QUERIES)
                query, other, score = tree.best(vectors[of[part]], own[of[part]], label[of[part]], same, low[part], high[part], k)
                query += begin
                found.append((own[of[query]], number[query], other, score.astype(np.int64)))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "number", "vec_id", "score"])

    return run


def _first(rows: DataFrame, keys: list[str], order: list[Column | str], k: int) -> DataFrame:
    """The first k rows of each key with their ``rank``; tasks drop what can't be among them before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def _best(candidates: DataFrame, queries: DataFrame, parts: int, slices: int, same: bool, k: int) -> DataFrame:
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    one = candidates.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("slice", every(slices))
    two = queries.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).withColumn("part", every(parts))
    found = (one.groupBy("part", "slice").cogroup(two.groupBy("part", "slice"))
             .applyInArrow(_search(same, k), "anchor_id bigint, number bigint, vec_id bigint, score bigint"))
    return _first(found, ["anchor_id", "number"], [F.desc("score"), "vec_id"], k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Vectors of other labels that are almost as close to an anchor as its positives.

    ``vectors`` has ``vec_id`` (integer), ``vector`` (array of whole numbers whose products stay below
    2**53) and ``label`` (integer); ``is_anchor`` picks the anchors.  The score of two vectors is their
    inner product; higher ones come first, then smaller ids.  An anchor's positives are the first other
    rows of its label.  For each, the negatives are the first rows of other labels that score at most as
    much as it, and at least ``least_share`` (a fraction) of it; so a negative score has none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows without
    an id or a label, and vectors that are or hold null, take no part.  Of rows with the same id one counts.
    Vectors of different lengths are never compared.

    Every anchor meets every part of the candidates.  Of equal vectors with one label only the first few
    ids are candidates, as no others can be returned; so many copies cost no more than a few.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")))
    rows = written(vectors.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one.alias("one"))
                   .select("vec_id", "one.*").withColumn("dimensions", F.size("vector")))
    candidates = written(_first(rows, ["label", "vector"], ["vec_id"], max(positives + 1, negatives)).drop("rank"))
    anchors = rows.where(is_anchor)
    parts, slices = max(1, candidates.count() // PART), max(1, anchors.count() // SLICE)

    window = "array<struct<low:double,high:double>>"
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))).cast(window)
    near = _best(candidates, anchors.withColumn("windows", everything), parts, slices, True, positives)
    over, under = least_share
    low = F.ceil(F.col("score") * over / under)
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score", low.alias("low")))).alias("positives"))
    asked = written(anchors.join(chosen, "vec_id"))
    windows = F.transform("positives", lambda p: F.struct(p["low"].alias("low"), p["score"].alias("high"))).cast(window)
    far = _best(candidates, asked.withColumn("windows", windows).drop("positives"), parts, slices, False, negatives)
    far = far.select("anchor_id", "number", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    found = far.join(asked.select(F.col("vec_id").alias("anchor_id"), "positives"), "anchor_id")
    positive = F.get("positives", F.col("number").cast("int"))
    return found.select("anchor_id", positive["vec_id"].alias("positive_id"), "rank", "negative_id",
                        positive["score"].alias("positive_score"), "negative_score")
