"""Whole texts as byte arrays: words and word sequences, hashed without Python strings.

Spark hands a task its rows as Arrow batches.  A batch's text column is one
UTF-8 buffer, so numpy can find and hash all words of many documents at once.
Hashes have 64 bits: two different words or sequences share one with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that are worked on at once; one longer document is a block of its own.
BLOCK_BYTES = 1_500_000

#: In a byte table: no part of any word.
SEPARATOR = -1


def white_space_words() -> np.ndarray:
    """Byte table: words are runs without blanks, tabs and line breaks, taken as they are."""
    table = np.arange(256)
    table[[0x20, *range(0x09, 0x0E)]] = SEPARATOR
    return table


def lower_case(table: np.ndarray) -> np.ndarray:
    """The same byte table with A-Z read as a-z."""
    capitals = np.arange(256)[ord("A") : ord("Z") + 1]
    table = table.copy()
    table[capitals] += 32
    return table


def letter_words() -> np.ndarray:
    """Byte table: words are runs of letters, digits and non-ASCII characters, in lower case."""
    table = lower_case(np.arange(256))
    table[[b for b in range(128) if not chr(b).isalnum()]] = SEPARATOR
    return table


class Words(NamedTuple):
    """Words of a block: hash, first byte and end byte of each; ``first[d]`` is document d's first word."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


class Hasher:
    """Finds and hashes words and word sequences; made once per task."""

    BASE = 0x9E3779B97F4A7C13

    def __init__(self, table: np.ndarray):
        self.table = table
        rng = np.random.Generator(np.random.PCG64(20240229))
        values = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.values = np.where(table == SEPARATOR, np.uint64(0), values[table])
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) <= n:
            size = max(n + 1, 1 << 16)
            inverse = pow(self.BASE, -1, 2**64)
            for name, base in (("powers", self.BASE), ("inverses", inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    @staticmethod
    def mix(x: np.ndarray) -> np.ndarray:
        """Spread every input bit over all 64 bits."""
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    def _sums(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of values[start:end] for each pair of borders."""
        self._grow(len(values))
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        spans = (sums[end] - sums[start]) * self.inverses[start]
        return self.mix(spans + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes data[start:end] for each pair of borders."""
        return self._sums(self.values[data], start, end)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the documents data[offsets[d]:offsets[d + 1]]; no word crosses a border."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = (self.table != SEPARATOR)[data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        joined = borders[inside[borders] & inside[borders + 1]]
        starts[joined] = ends[joined] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        return Words(self.spans(data, start, end), start, end, np.searchsorted(start, offsets))

    def sequences(self, words: Words, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document of every ``length`` consecutive words of one document.

        ``short`` adds one sequence for each document with fewer words, but some.
        """
        n = words.counts
        per = np.maximum(n - length + 1, 0)
        if short:
            per = np.where((per == 0) & (n > 0), 1, per)
        doc = np.repeat(np.arange(len(n)), per)
        begin = words.first[:-1][doc] + np.arange(len(doc)) - np.repeat(np.cumsum(per) - per, per)
        end = np.minimum(begin + length, words.first[1:][doc])
        return self._sums(words.hashes, begin, end), doc


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[tuple]:
    """Cut a batch into runs of rows of about BLOCK_BYTES: (rows, bytes, offsets)."""
    _, offsets = text_buffers(text(batch))
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), batch.num_rows)
        part = batch.slice(row, stop - row)
        yield (part, *text_buffers(text(part)))
        row = stop


def map_texts(docs: DataFrame, columns: list[str], added: str,
              work: Callable[[], Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list]]) -> DataFrame:
    """Add columns computed from whole texts, in one pass and without a shuffle.

    ``work()`` runs once per task and returns a function of a block's bytes,
    row offsets and rows; that function returns one array per added column.
    The result has a struct ``document`` with the given ``columns`` of each row,
    then the columns of the schema string ``added``, so names can't clash.
    """
    names = [F.col(f"`{c}`") for c in columns]
    source = docs.select(F.struct(*names).alias("document"), F.col("text").cast("string").alias("text")
                         if "text" not in columns else F.lit(None).cast("string").alias("text"))
    own = "text" in columns
    at = columns.index("text") if own else -1
    fields = T._parse_datatype_string(added).fields
    schema = T.StructType([source.schema["document"], *fields])

    def read(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(0).flatten()[at] if own else batch.column(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = work()
        for batch in batches:
            for part, data, offsets in blocks(batch, read):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in step(data, offsets, part)]
                yield pa.RecordBatch.from_arrays([part.column(0), *found], ["document", *(f.name for f in fields)])

    return source.mapInArrow(run, schema)


def expand_texts(docs: DataFrame, columns: list[str], schema: str,
                 work: Callable[[], Callable[[np.ndarray, np.ndarray, pa.RecordBatch], tuple[np.ndarray, list]]]) -> DataFrame:
    """Rows made from whole texts: any number for each document.

    As ``map_texts``, but the function of a block returns the row number of each
    new row's document and one array per column of ``schema``.  The result has
    the document's ``columns`` and then those of ``schema``.
    """
    names = [F.col(f"`{c}`") for c in columns]
    source = docs.select((F.struct(*names) if names else F.struct(F.lit(None).alias("none"))).alias("document"),
                         F.col("text").cast("string").alias("text"))
    added = T._parse_datatype_string(schema)
    carried = source.schema["document"].dataType.fields if columns else []
    result = T.StructType([*carried, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = work()
        for batch in batches:
            for part, data, offsets in blocks(batch, lambda b: b.column(1)):
                row, found = step(data, offsets, part)
                own = [c.take(pa.array(row)) for c in part.column(0).flatten()[: len(carried)]]
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in found]
                yield pa.RecordBatch.from_arrays([*own, *found], result.names)

    return source.mapInArrow(run, result)


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of data[start:end] for each pair of borders, one after the other."""
    size = end - start
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]


def strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A string column whose values take ``sizes`` bytes of ``data`` each."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
