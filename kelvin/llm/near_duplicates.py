"""Groups of near-duplicate texts by weighted MinHash and exact overlap.

Texts are multisets of word shingles.  BagMinHash draws each signature value
from Poisson processes over the shingles' weights, so that two texts agree in a
value with a probability of exactly their weighted Jaccard similarity.  Texts
that share a band of values are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import Hasher, map_texts, text_buffers, white_space_words
from kelvin.llm.graph import components, cut, local_roots, written
from kelvin.llm.repeated_passages import bit_table, is_set

SHINGLE_WORDS = 5
#: 24 bands of 5 values: texts of similarity 0.8 share one with a probability of 0.9999.
BANDS, BAND_VALUES = 24, 5
#: Texts that one tile of a comparison holds on average.
TILE_TEXTS = 256


def weighted_shingles(hasher: Hasher, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block: (text, hash, count), by text."""
    hashes, doc = hasher.sequences(words, SHINGLE_WORDS, short=True)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return doc[first], hashes[first], np.diff(np.append(first, len(doc)))


def bag_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, values: int) -> np.ndarray:
    """Signatures (n rows of ``values`` numbers) of the weighted sets given as (doc, shingle, weight).

    A shingle's weight axis is cut into (0,1], (1,2], (2,4], (4,8] and so on.
    Each stretch has a Poisson process of its own, whose points carry a time, a
    value number and a place on the axis; points beyond the weight don't count.
    A signature value is the earliest time of its points.  Points are drawn
    until they come later than all values of their text.
    """
    levels = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    row = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width, limit, doc = np.where(level > 0, low, 1.0), weight[row], doc[row]
    state = Hasher.mix(shingle[row] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    time = np.zeros(len(row))
    found = np.full(n * values, np.inf)
    while len(row):
        state = Hasher.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        draw = Hasher.mix(state ^ np.uint64(0xE7037ED1A0B428DB))
        place = low + width * ((draw >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32
        slot = doc * values + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % values
        counts = (place <= limit) & (time < found[slot])
        np.minimum.at(found, slot[counts], time[counts])
        live = time < found.reshape(n, values).max(axis=1)[doc]
        row, doc, state, time = row[live], doc[live], state[live], time[live]
        low, width, limit = low[live], width[live], limit[live]
    return found.reshape(n, values)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    values = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_VALUES)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_VALUES):
        key = Hasher.mix(key * np.uint64(0x9FB21C651E98DF25) + values[:, :, i])
    return key.view(np.int64)


def whole_text_keys(hasher: Hasher, words) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for the word sequence of each text."""
    second = words._replace(hashes=Hasher.mix(words.hashes ^ np.uint64(0x589965CC75374CC3)))
    return tuple(hasher._sums(w.hashes, w.first[:-1], w.first[1:]).view(np.int64) for w in (words, second))


def _sign(docs: DataFrame, columns: list[str]) -> DataFrame:
    def work():
        hasher = Hasher(white_space_words())

        def step(data, offsets, rows):
            words = hasher.words(data, offsets)
            n = rows.num_rows
            keys = band_keys(bag_min_hash(*weighted_shingles(hasher, words), n, BANDS * BAND_VALUES))
            lists = pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32), keys.reshape(-1))
            return [*whole_text_keys(hasher, words), lists, words.counts]

        return step

    return map_texts(docs, columns, "h1 bigint, h2 bigint, bands array<bigint>, n_words bigint", work)


def _similar_pairs(table: pa.Table) -> pa.Table:
    """Links between similar texts in each comparison (group, tile, other) of ``table``."""
    table = table.combine_chunks().sort_by([("group", "ascending"), ("tile", "ascending"), ("other", "ascending"),
                                            ("node", "ascending")])
    hasher = Hasher(white_space_words())
    words = hasher.words(*text_buffers(table.column("text").combine_chunks()))
    node, group, tile, other, own, h1, h2 = (
        table.column(c).to_numpy() for c in ("node", "group", "tile", "other", "own", "h1", "h2"))
    keys = whole_text_keys(hasher, words)
    right = (keys[0] == h1) & (keys[1] == h2)  # another text may carry the same document id
    right[1:] &= ~((node[1:] == node[:-1]) & (group[1:] == group[:-1]) & (tile[1:] == tile[:-1])
                   & (other[1:] == other[:-1]) & right[:-1])
    doc, shingle, count = weighted_shingles(hasher, words)
    size = np.bincount(doc, count, minlength=len(node))
    borders = np.searchsorted(doc, np.arange(len(node) + 1))
    change = (group[1:] != group[:-1]) | (tile[1:] != tile[:-1]) | (other[1:] != other[:-1])
    starts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(node)]])
    links = [np.zeros((0, 2), dtype=np.int64)]
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        part = slice(borders[a], borders[b])
        near = overlaps(doc[part] - a, shingle[part], count[part], b - a)
        both = size[a:b, None] + size[None, a:b]
        similar = (9 * near >= 4 * both) & right[a:b, None] & right[None, a:b]  # near / (both - near) >= 0.8
        if tile[a] != other[a]:
            similar &= own[a:b, None] != own[None, a:b]
        x, y = np.nonzero(np.triu(similar, 1))
        root = local_roots(b - a, x, y)
        moved = np.flatnonzero(root != np.arange(b - a))
        links.append(np.stack([node[a:b][moved], node[a:b][root[moved]]], axis=1))
    a, b = np.concatenate(links).T
    return pa.table({"a": a, "b": b})


def overlaps(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """Sizes of the multiset intersections of n texts: sum over shingles of the smaller count.

    The k-th copy of a shingle is an item of its own, so the sizes are products
    of 0/1 matrices, taken over some thousand items at a time.
    """
    row = np.repeat(np.arange(len(doc)), count)
    copy = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    items = Hasher.mix(shingle[row] + copy.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    _, item, times = np.unique(items, return_inverse=True, return_counts=True)
    shared = times[item] > 1
    number = np.cumsum(times > 1) - 1
    item, row = number[item[shared]], doc[row[shared]]
    order = np.argsort(item, kind="stable")
    item, row = item[order], row[order]
    total = np.zeros((n, n), dtype=np.float64)
    for begin in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, [begin, begin + width])
        x = np.zeros((n, width), dtype=np.float32)
        x[row[a:b], item[a:b] - begin] = 1
        total += x @ x.T
    return total


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc, text)`` of the documents whose id is in ``wanted.doc``, and of a few others.

    All tasks hold one bit for each wanted id, so the other texts don't travel.
    Ids are null or integers; a null one counts as 0.
    """
    number = F.coalesce(F.col("doc").cast("bigint"), F.lit(0)).alias("number")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select(number), "number"))
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("doc").cast(pa.int64()).fill_null(0).to_numpy()
            yield batch.filter(pa.array(is_set(table.value, known)))

    return texts.mapInArrow(run, texts.schema)


def near_duplicates(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Classes of documents whose texts are at least 0.8 similar, directly or through others.

    ``docs`` has ``doc_id`` (integer) and ``text``.  Similarity is the weighted
    Jaccard similarity of the multisets of five consecutive words; a shorter
    text is one shingle.  Returns one row per document: struct ``document`` with
    ``columns``, ``class_id`` (smallest doc_id of its class) and ``kept``, true
    for one row of each class.

    Texts with the same words are one node from the start, so copies cost one
    comparison however many there are.  Texts without words (null, empty) are
    no duplicates of anything: each is a class of its own.  A class whose ids
    are all null has a null id.

    Classes are found on ids and hashes alone; the documents themselves are
    written once.  At the end all tasks hold one bit for each row, set for those
    that aren't kept.  Kept rows carry the id of their class themselves, so only
    the others are joined with it.
    """
    carried = list(dict.fromkeys([*columns, "doc_id"]))
    signed = written(_sign(docs, carried).withColumn("row", F.monotonically_increasing_id()))
    texts = cut(signed.where("n_words > 0").groupBy("h1", "h2")
                .agg(F.min("document.doc_id").alias("doc"), F.first("bands").alias("bands"))
                .withColumn("node", F.monotonically_increasing_id()))

    banded = texts.select("node", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(leads, "band").where("node <> lead").select(
        F.col("node").alias("a"), F.col("lead").alias("b")).distinct()
    groups = cut(components(candidates).select("node", F.col("component").alias("group")))

    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / TILE_TEXTS).alias("tiles"))
    placed = groups.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    tiled = (placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .select("node", "group", "own", F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("other")))
    batches = max(1, tiled.count() // (2 * TILE_TEXTS))
    nodes = written(texts.select("node", "doc", "h1", "h2").join(tiled, "node").withColumn(
        "batch", F.pmod(F.xxhash64("group", "tile", "other"), F.lit(batches))))
    rows = nodes.withColumnRenamed("doc", "of").join(_texts_of(docs, nodes), F.col("of").eqNullSafe(F.col("doc"))).drop("of", "doc")
    links = rows.groupBy("batch").applyInArrow(_similar_pairs, "a bigint, b bigint")

    classes = texts.select("node", "doc", "h1", "h2").join(components(links), "node", "left").withColumn(
        "class", F.coalesce("component", "node"))
    firsts = classes.groupBy("class").agg(F.min("doc").alias("class_id"))
    named = classes.join(firsts, "class").select("h1", "h2", "class", "class_id")
    found = signed.select("row", F.col("document.doc_id").alias("doc_id"), "h1", "h2", "n_words").join(named, ["h1", "h2"], "left")
    first = (found.where("class is not null").groupBy("class")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")))
    dropped = written(found.where("class is not null").join(first, "row", "left_anti").select("row", "class_id"))
    marks = dropped.groupBy(F.shiftright("row", 6).alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, cast(row % 64 as int)))").alias("marks"))
    judged = signed.withColumn("block", F.shiftright("row", 6)).join(F.broadcast(marks), "block", "left").select(
        "row", "document", F.col("document.doc_id").alias("doc_id"),
        (F.getbit(F.coalesce("marks", F.lit(0)), (F.col("row") % 64).cast("int")) == 0).alias("first"))
    document = F.struct(*[F.col(f"document.`{c}`") for c in columns]).alias("document")
    kept = judged.where("first").select(document, F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    others = judged.where("not first").join(dropped, "row").select(document, "class_id", F.lit(False).alias("kept"))
    return kept.union(others)
