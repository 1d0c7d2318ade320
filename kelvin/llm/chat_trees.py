"""Chats as training sequences in which shared beginnings occur once.

Conversations that start with the same turns form a prefix tree.  A sequence
holds such trees depth first: each turn once, with position ids that count from
the start of its conversation, and with the intervals of its ancestors, which
are all that it may attend to besides itself.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.llm.packing import SPLIT_PATTERN

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts bear loss.
LEARNT_ROLE = "assistant"
#: A sequence takes no further conversation once it holds so many tokens or conversations.
MOST_TOKENS, MOST_CONVERSATIONS = 65_536, 4_096

SPAN = "struct<start:int,end:int>"
SEQUENCES = (f"sequence_id bigint, ids array<int>, position_ids array<int>, segments array<struct<start:int,text:int,end:int,"
             f"parent:int,loss:boolean,attends:array<{SPAN}>>>, last array<int>")


def escape(text: str) -> str:
    """The text without any control string: no ``<`` stands directly before ``|`` any more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Codec:
    """Turns as token ids and back, for a file of byte-level BPE ranks; the two marks have ids of their own."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.start, self.end = max(ranks.values()) + 2, max(ranks.values()) + 3  # the one before them ends a document
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={START: self.start, END: self.end})

    def encode(self, role: str, text: str) -> tuple[list[int], int]:
        """Ids of a whole turn, and how many come before its text."""
        head = [self.start, *self.encoding.encode_ordinary(escape_role(role) + "\n")]
        return [*head, *self.encoding.encode_ordinary(escape(text)), self.end], len(head)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()


class Sequence:
    """One training sequence in the making."""

    def __init__(self, number: int):
        self.number, self.size, self.ids, self.positions = number, 0, [], []
        self.segments, self.conversations, self.last = [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the newest conversation and their segments

    def add(self, codec: Codec, conversation, turns: list[tuple[str, str]]) -> None:
        """Append the turns that the conversation doesn't share with the one before."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        attends: list[tuple[int, int]] = []
        for _, segment in self.path:
            attends = self._joined(attends, segment)
        for role, text in turns[shared:]:
            ids, head = codec.encode(role, text)
            position = sum(end - start for start, end in attends)
            parent = self.path[-1][1] if self.path else -1
            self.segments.append((self.size, self.size + head, self.size + len(ids), parent, role == LEARNT_ROLE, attends))
            self.ids.append(np.array(ids, dtype=np.int32))
            self.positions.append(np.arange(position, position + len(ids), dtype=np.int32))
            self.size += len(ids)
            self.path.append(((role, text), len(self.segments) - 1))
            attends = self._joined(attends, len(self.segments) - 1)
        self.conversations.append(conversation)
        self.last.append(self.path[-1][1])

    def _joined(self, spans: list[tuple[int, int]], segment: int) -> list[tuple[int, int]]:
        start, _, end, *_ = self.segments[segment]
        return [*spans[:-1], (spans[-1][0], end)] if spans and spans[-1][1] == start else [*spans, (start, end)]

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        names = ("start", "text", "end", "parent", "loss", "attends")
        segments = [dict(zip(names, s[:5], strict=False)) | {"attends": [{"start": a, "end": b} for a, b in s[5]]}
                    for s in self.segments]
        values = [self.conversations, self.number, np.concatenate(self.ids), np.concatenate(self.positions), segments, self.last]
        return pa.RecordBatch.from_arrays([pa.array([v], type=field.type) for v, field in zip(values, schema, strict=True)],
                                          schema=schema)


def format_conversations(turns: DataFrame, tokenizer: str, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Conversations as token sequences with shared beginnings merged.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokenizer`` is
    the path of a file of byte-level BPE ranks.  Turns follow each other by
    ``turn`` (null first), then by role and text.  A null role or text is empty; a turn
    without a conversation is one of its own.  Repeated turns stay.

    Returns one row per sequence: ``conversations`` (their ids) with the number
    of the ``last`` segment of each; ``ids`` and ``position_ids``; and ``segments``,
    one per turn: tokens ``start`` to ``end``, its text from ``text`` on up to the
    closing mark, its ``parent`` segment (-1: none), whether the text bears
    ``loss``, and the intervals of tokens that it ``attends`` to besides itself.

    Conversations are sorted by the hashes of their turns over all tasks, so a
    first turn that many share is no hot spot; a sequence of ``most_tokens`` ends, and the next
    one repeats the turns that it needs.  One conversation must fit into a task.
    """
    value = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = (turns.select("conv_id", alone.alias("alone"), F.struct("turn", *[v.alias(c) for c, v in value.items()]).alias("one"))
             .groupBy("conv_id", "alone").agg(F.array_sort(F.collect_list("one")).alias("turns")))
    whole = whole.select(F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("order"), "conv_id",
                         F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    ordered = whole.repartitionByRange("order", "conv_id").sortWithinPartitions("order", "conv_id").drop("order")
    schema = T.StructType([T.StructField("conversations", T.ArrayType(turns.schema["conv_id"].dataType)),
                           *T._parse_datatype_string(SEQUENCES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        codec, arrow, number = Codec(tokenizer), to_arrow_schema(schema), TaskContext.get().partitionId() << 40
        open_ = Sequence(number)
        for batch in batches:
            said = batch.column(1)
            roles, texts = (said.flatten().field(i) for i in (0, 1))
            sizes = np.diff(said.offsets.to_numpy())
            begin = 0
            for conversation, size in zip(batch.column(0).to_pylist(), sizes.tolist(), strict=True):
                part = [x.slice(begin, size).to_pylist() for x in (roles, texts)]
                begin += size
                open_.add(codec, conversation, list(zip(*part, strict=True)))
                if open_.size >= most_tokens or len(open_.last) >= MOST_CONVERSATIONS:
                    yield open_.batch(arrow)
                    open_ = Sequence(open_.number + 1)
        if open_.last:
            yield open_.batch(arrow)

    return ordered.mapInArrow(run, schema)


def read_conversations(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """The conversations of ``format_conversations``, decoded from the token ids.

    One row per conversation: ``conv_id``, ``turns`` (``role``, ``text``, ``loss``) and
    ``formatted_chars``, the characters of its turns with all marks.
    """
    schema = T.StructType([T.StructField("conv_id", sequences.schema["conversations"].dataType.elementType),
                           *T._parse_datatype_string("turns array<struct<role:string,text:string,loss:boolean>>, "
                                                     "formatted_chars bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        codec, arrow = Codec(tokenizer), to_arrow_schema(schema)
        for batch in batches:
            for row in range(batch.num_rows):
                conversations, last, segments = (batch.column(c)[row].as_py() for c in ("conversations", "last", "segments"))
                ids = batch.column("ids")[row].values.to_numpy()
                turns, chars = [], []
                for s in segments:
                    head, text = codec.decode(ids[s["start"] : s["text"]]), codec.decode(ids[s["text"] : s["end"] - 1])
                    turns.append({"role": unescape_role(head[len(START) : -1]), "text": unescape(text), "loss": s["loss"]})
                    chars.append(len(head) + len(text) + len(END))
                for begin in range(0, len(last), 256):
                    said, sizes = [], []
                    for end in last[begin : begin + 256]:
                        path = []
                        while end >= 0:
                            path.append(end)
                            end = segments[end]["parent"]
                        said.append([turns[i] for i in reversed(path)])
                        sizes.append(sum(chars[i] for i in path))
                    values = [conversations[begin : begin + 256], said, sizes]
                    yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)],
                                                     schema=arrow)

    return sequences.select("conversations", "last", "segments", "ids").mapInArrow(run, schema)
