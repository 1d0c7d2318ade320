"""Remove passages that an earlier document already has, with super-k-mers.

A window is 50 consecutive words.  Its minimiser is the smallest hash of any ten
consecutive words in it, so equal windows have equal minimisers, and neighbouring
windows mostly share theirs.  Such a run of windows travels as one packed string
to the bucket of its minimiser, where sorting finds equal windows.

Most text is unique.  A first pass finds minimisers that two documents have, and
only runs with one of those travel.  Minimisers of very many documents would
make a bucket too large; their windows are counted one by one instead, which
Spark combines before and splits during the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import (Hasher, Words, expand_texts, map_texts, slices, strings, text_buffers,
                                   white_space_words)
from kelvin.llm.graph import cut

WINDOW, GRAM = 50, 10
#: Bits of the two tables that all tasks hold: 16 MB each at most, however large the input.  Two
#: minimisers with the same bit only make more text travel than needed.
TABLE_BITS = 1 << 27
#: A minimiser of more documents than this is counted window by window; so many runs take about 3 MB.
BUCKET_DOCUMENTS = 5_000


def minimisers(hasher: Hasher, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: (text, minimiser, first window's first word, number of windows)."""
    grams, _ = hasher.sequences(words, GRAM)
    per = np.maximum(words.counts - WINDOW + 1, 0)
    doc = np.repeat(np.arange(len(per)), per)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(per) - per, per)
    gram_counts = np.maximum(words.counts - GRAM + 1, 0)
    least, reach = grams, 1
    while reach < WINDOW - GRAM + 1:  # least[i] covers grams i to i + reach
        step = min(reach, WINDOW - GRAM + 1 - reach)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        reach += step
    value = least[(np.cumsum(gram_counts) - gram_counts)[doc] + within].view(np.int64)
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return doc[first], value[first], words.first[doc[first]] + within[first], np.diff(np.append(first, len(doc)))


def bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """One bit for each value of an integer column, by its remainder."""
    bit = F.pmod(column, F.lit(TABLE_BITS)) + 1  # these functions count from 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for r in rows:
        begin = (r.part - 1) * len(r.bits)
        table[begin : begin + len(r.bits)] = np.frombuffer(r.bits, dtype=np.uint8)[: len(table) - begin]
    return table


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % TABLE_BITS
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _spans(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word spans that windows at ``at`` cover: consecutive windows of a row are one span."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    return row[first], at[first], at[last] + WINDOW


def _windows(hasher: Hasher, batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every window in packed runs."""
    text = batch.column("packed")
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    hashes, row = hasher.sequences(hasher.words(*text_buffers(text)), WINDOW)
    per = np.bincount(row, minlength=batch.num_rows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(per) - per, per)
    return hashes.view(np.int64), row, batch.column("start").to_numpy()[row] + within


REPEATS = "doc_id bigint, text_key bigint, begin bigint, end bigint"


def _bucket_repeats(table: pa.Table) -> pa.Table:
    """Spans of the windows in a batch of buckets that a smaller document has too."""
    hashes, row, at = _windows(Hasher(white_space_words()), table)
    doc = table.column("doc_id").to_numpy()
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.minimum.reduceat(doc[row[order]], np.flatnonzero(new)) if len(order) else order
    repeated = np.sort(order[doc[row[order]] > first[np.cumsum(new) - 1]])
    row, begin, end = _spans(row[repeated], at[repeated])
    return pa.table({"doc_id": doc[row], "text_key": table.column("text_key").to_numpy()[row], "begin": begin, "end": end})


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher(white_space_words())
    for batch in batches:
        hashes, row, at = _windows(hasher, batch)
        own = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
        yield pa.RecordBatch.from_arrays([*own, pa.array(hashes), pa.array(at)], ["doc_id", "text_key", "window", "begin"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans of ``docs`` (``doc_id``, ``text``, ``text_key``) that a document with a smaller id has too.

    Spans of one text may overlap.  Rows without doc_id have no order and are left out.
    """
    known = docs.where("doc_id is not null")

    def list_minimisers():
        hasher = Hasher(white_space_words())

        def step(data, offsets, rows):
            doc, value, _, _ = minimisers(hasher, hasher.words(data, offsets))
            return doc, [value]

        return step

    spread = (expand_texts(known, ["doc_id"], "minimiser bigint", list_minimisers).groupBy("minimiser")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high"))
    spread = cut(spread.select("minimiser", "n"))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(bit_table(spread, "minimiser"))
    crowded = context.broadcast(bit_table(spread.where(F.col("n") > BUCKET_DOCUMENTS), "minimiser"))

    def pack():
        hasher = Hasher(white_space_words())

        def step(data, offsets, rows):
            words = hasher.words(data, offsets)
            run = np.stack(minimisers(hasher, words))
            doc, value, at, count = run[:, is_set(shared.value, run[1])]
            begin, end = words.start[at], words.end[at + count + WINDOW - 2]
            return doc, [value, is_set(crowded.value, value), at - words.first[doc], count,
                         strings(slices(data, begin, end), end - begin)]

        return step

    runs = cut(expand_texts(
        known, ["doc_id", "text_key"], "minimiser bigint, crowded boolean, start bigint, windows bigint, packed string", pack))
    few = runs.where("not crowded")
    batches = max(1, few.count() // 1_000)
    found = (few.withColumn("batch", F.pmod(F.xxhash64("minimiser"), F.lit(batches)))
             .groupBy("batch").applyInArrow(_bucket_repeats, REPEATS))

    # Many documents with one passage mostly send the same run.  All but the first of them lose it whole.
    many = runs.where("crowded")
    many = many.join(many.groupBy("packed").agg(F.min("doc_id").alias("first_doc")), "packed")
    copies = many.where("doc_id > first_doc").select(
        "doc_id", "text_key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    single = (many.where("doc_id = first_doc").select("doc_id", "text_key", "start", "packed")
              .mapInArrow(_single_windows, "doc_id bigint, text_key bigint, window bigint, begin bigint"))
    first = single.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    overlapping = single.join(first, "window").where("doc_id > low").select(
        "doc_id", "text_key", "begin", (F.col("begin") + WINDOW).alias("end"))
    return found.union(copies).union(overlapping)


def remove_repeated_passages(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    ``docs`` has ``doc_id`` (integer) and ``text``; words are separated by white
    space.  A word goes if a window of 50 words that covers it also occurs in a
    document with a smaller id; all windows are judged on the input.  Returns
    struct ``document`` with ``columns``, ``n_words``, ``n_removed`` and ``kept``
    (the other words, joined by single blanks).

    Null and empty texts have no words.  Texts of fewer than 50 words and rows
    without doc_id stay whole.  Repeated rows with one id stay all.
    """
    columns = list(columns)
    keyed = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own"), "doc_id", F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    spans = repeated_spans(keyed).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))

    def work():
        hasher = Hasher(white_space_words())

        def step(data, offsets, rows):
            words = hasher.words(data, offsets)
            found = rows.column(0).field("spans")
            row = np.repeat(np.arange(rows.num_rows), np.nan_to_num(
                found.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            begin, end = (x.to_numpy(zero_copy_only=False) + words.first[row] for x in found.flatten().flatten())
            cover = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, end, -1)
            keep = np.cumsum(cover)[:-1] == 0
            owner = np.repeat(np.arange(rows.num_rows), words.counts)
            start, end, owner_kept = words.start[keep], words.end[keep], owner[keep]
            last = np.ones(len(owner_kept), dtype=bool)
            last[:-1] = owner_kept[1:] != owner_kept[:-1]
            size = end - start + ~last  # a blank after each word but a text's last
            text = slices(np.append(data, np.uint8(32)), start, start + size)
            text[np.cumsum(size)[~last] - 1] = 32
            bytes_ = np.bincount(owner_kept, size, minlength=rows.num_rows).astype(np.int64)
            removed = words.counts - np.bincount(owner_kept, minlength=rows.num_rows)
            return [words.counts, removed, strings(text, bytes_)]

        return step

    joined = keyed.join(spans, ["doc_id", "text_key"], "left").select("own", "text", "spans")
    found = map_texts(joined, ["own", "spans"], "n_words bigint, n_removed bigint, kept string", work)
    return found.select(F.col("document.own").alias("document"), "n_words", "n_removed", "kept")
