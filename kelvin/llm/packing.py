"""Pack tokenised texts into training sequences by vector bin packing.

Every sequence has three limits at once: tokens, segments (pieces of different
texts) and tokens that bear loss.  The next piece of an open sequence is the
one whose demand vector has the largest dot product with the room left.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR_ID = 0
#: The special token of these vocabularies.
END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE vocabularies of this kind cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are packed together; what is left open goes on into the next ones.
TEXTS_AT_ONCE = 1_024


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def byte_pair_encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its token ids, for a file of byte-level BPE ranks.

    ``END_OF_TEXT`` in a text is one id, the one after the last rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return partial(encoding.encode, allowed_special="all")


#: Whole texts are read as one stream of tokens, so short ones may fill a sequence in any number.
TEXT_LIMITS = Limits(segments=1024)


class Packer:
    """Places items into sequences; the last open sequence is kept for later items."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.capacity = limits
        self.unused = first_sequence
        self._open()

    def _new(self) -> int:
        self.unused += 1
        return self.unused - 1

    def _open(self) -> None:
        self.sequence, self.room = self._new(), [float(x) for x in self.capacity]

    def place(self, tokens: np.ndarray, loss: np.ndarray, cut: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (item, start in the item, length, sequence, offset) for each piece.

        ``cut`` allows items to be split; either all or none of an item's tokens
        then bear loss.  Without it, an item over the limits gets a sequence of
        its own, which is longer than the others.
        """
        left, bears = tokens.astype(np.float64), loss.astype(np.float64)
        start = np.zeros(len(tokens), dtype=np.int64)
        if cut:
            most = np.where(loss > 0, min(self.capacity.tokens, self.capacity.loss_tokens), self.capacity.tokens)
            for item in np.flatnonzero(tokens >= most):
                size = int(most[item])
                for begin in range(0, int(tokens[item]) // size * size, size):
                    yield int(item), begin, size, self._new(), 0
                    start[item] += size
            left -= start
            bears = np.where(loss > 0, left, 0.0)
        left[left <= 0] = np.inf  # placed
        for _ in range(int(np.isfinite(left).sum())):
            while True:
                # The share of room left weighs each demand; one segment is the same demand for all.
                fits = (left <= self.room[0]) & (bears <= self.room[2])
                score = np.where(fits, left * (self.room[0] / self.capacity.tokens**2)
                                 + bears * (self.room[2] / self.capacity.loss_tokens**2), -1.0)
                pick = int(score.argmax())
                if fits[pick]:
                    take, borne = left[pick], bears[pick]
                elif self.room[0] == self.capacity.tokens:
                    pick = int(np.isfinite(left).argmax())
                    take, borne = left[pick], bears[pick]
                elif cut and self.room[2] >= 1:
                    pick = int(np.where(np.isfinite(left), left, -1).argmax())
                    take = min(self.room[0], self.room[2] if bears[pick] else np.inf, left[pick])
                    borne = min(bears[pick], take)
                else:
                    self._open()
                    continue
                yield pick, int(start[pick]), int(take), self.sequence, int(self.capacity.tokens - self.room[0])
                for i, used in enumerate((take, 1, borne)):
                    self.room[i] -= used
                start[pick] += int(take)
                left[pick], bears[pick] = left[pick] - take, bears[pick] - borne
                if self.room[0] < 1 or self.room[1] < 1:
                    self._open()
                if not left[pick]:
                    left[pick] = np.inf
                    break


def _first_sequence() -> int:
    """Sequence numbers of one task start here; no other task of the job uses them."""
    return TaskContext.get().partitionId() << 40


PIECES = "start bigint, length bigint, sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, tokenizer: str, columns: list[str], limits: Limits = TEXT_LIMITS,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``limits.tokens`` ids.

    ``tokenizer`` is the path of a file of byte-level BPE ranks.  Each text gets the id
    ``SEPARATOR_ID`` at its end and may be cut anywhere.  Returns one row per
    piece: struct ``document`` with ``columns``, ``start`` (ids of the text
    before the piece), ``length``, ``sequence_id``, ``offset`` (position there),
    ``doc_tokens``, ``ids_crc32`` (of the little-endian 32-bit ids) and, on
    request, ``ids``.

    A null or empty text is just the separator.  Repeated rows are packed as
    often as they occur.  Nothing is shuffled: each task fills its own
    sequences and leaves at most its last one open.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
                         F.col("text").cast("string").alias("text"))
    extra = "doc_tokens bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    added = T._parse_datatype_string(f"{PIECES}, {extra}")
    schema = T.StructType([source.schema["document"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_pair_encoder(tokenizer), Packer(limits, _first_sequence())
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                ids = [np.array([*encode(x or ""), SEPARATOR_ID], dtype="<u4") for x in part.column(1).to_pylist()]
                tokens = np.array([len(x) for x in ids])
                item, start, length, sequence, offset = np.array([*packer.place(tokens, tokens, cut=True)]).T
                pieces = [ids[i][a : a + n] for i, a, n in zip(item, start, length, strict=True)]
                columns_ = [start, length, sequence, offset, tokens[item], [zlib.crc32(x.tobytes()) for x in pieces]]
                arrays = [pa.array(x, pa.int64()) for x in columns_]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(item)), *arrays], schema.names)

    return source.mapInArrow(run, schema)


def pack_examples(examples: DataFrame, columns: list[str], limits: Limits = Limits()) -> DataFrame:
    """Pack instruction examples, which are never cut, into sequences.

    ``examples`` has ``n_tokens`` and ``n_loss_tokens`` (those that the loss is
    taken over, such as the answers).  Returns struct ``document`` with
    ``columns``, and ``start``, ``length``, ``sequence_id`` and ``offset`` as
    ``pack_documents`` does.  Examples without tokens (null or 0) are left out;
    one over the limits gets a sequence of its own.
    """
    source = examples.where("n_tokens > 0").select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), F.col("n_tokens").cast("bigint"),
        F.coalesce(F.col("n_loss_tokens").cast("bigint"), F.lit(0)).alias("n_loss_tokens"))
    schema = T.StructType([source.schema["document"], *T._parse_datatype_string(PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, _first_sequence())
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                tokens, loss = (part.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                item, *rest = np.array([*packer.place(tokens, loss, cut=False)]).T
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(item)), *map(pa.array, rest)],
                                                 schema.names)

    return source.mapInArrow(run, schema)
