"""User functions: scalar, table, per-task map, keyed reduce and window aggregates.

User code plugs in at the narrowest point Spark allows:

* scalar functions are registered for SQL and the DataFrame DSL alike;
* table functions are Python UDTFs, usable with ``LATERAL`` in SQL and with
  ``lateralJoin`` in the DSL;
* a rich map gets one set-up and one tear-down per task (``mapInPandas``);
* a keyed reduce folds each key in arrival order, reading by reading; a function
  that is declared associative also folds ranges of a busy key in parallel;
* a user aggregate (zero / add / merge / result) is folded map-side per
  task and merged per group, so no group is gathered whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from kelvin.functions.text import TWO_31, TWO_32

KEY_HASH_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
    "CASE WHEN s IS NULL THEN NULL ELSE CAST(pmod("
    "CAST(java_method('java.util.Objects', 'hashCode', s) AS BIGINT) * {factor} - {offset} + {two31}, {two32})"
    " - {two31} AS INT) END"
)

SPLIT_PIECES_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING) "
    "RETURNS TABLE (pos INT, word STRING, length INT) RETURN "
    "SELECT pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) / 2 AS INT) AS length FROM ("
    "SELECT posexplode(CASE "
    "WHEN s = '' THEN array('') "
    "WHEN regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), ''), concat('\\\\Q', sep, '\\\\E'), -1) "
    "END) AS (pos, word))"
)


def register_key_hash(spark: SparkSession, name: str = "key_hash", factor: int = 23, offset: int = 10000) -> str:
    """Register ``name(s)``: the 32-bit JVM string hash times ``factor`` minus ``offset``.

    The body is a SQL expression calling the JVM's own string hash through
    ``java_method``; ``kelvin.functions.text.key_hash`` is the same rule for
    the DataFrame DSL.
    """
    spark.sql(KEY_HASH_SQL.format(name=name, factor=factor, offset=offset, two31=TWO_31, two32=TWO_32))
    return name


@udtf(returnType="pos: int, word: string, length: int", useArrow=True)
class SplitPieces:
    """Table function: the pieces of a string split on a literal separator.

    JVM split rule: trailing empty pieces are dropped, leading and inner ones
    kept; an empty string gives one empty piece and a string made only of
    separators gives none.  ``length`` counts UTF-16 code units.
    """

    def eval(self, text: str | None, separator: str):
        if text is None:
            return
        pieces = text.split(separator)
        while pieces and pieces[-1] == "" and text != "":
            pieces.pop()
        for i, piece in enumerate(pieces):
            yield i, piece, len(piece.encode("utf-16-le")) // 2


def register_split_pieces(spark: SparkSession, name: str = "split_pieces", python: bool = False) -> str:
    """Register the split table function for SQL (``LATERAL split_pieces(col, sep)``).

    By default the function body is SQL, so it runs natively; ``python=True``
    registers the Python table function ``SplitPieces`` instead.
    """
    if python:
        spark.udtf.register(name, SplitPieces)
    else:
        spark.sql(SPLIT_PIECES_SQL.format(name=name))
    return name


@dataclass
class RichMap:
    """A user map with set-up and tear-down once per task.

    ``open()`` returns a context passed to ``map(context, batch)``, which maps a
    pandas batch to a pandas batch; ``close(context)`` always runs, also when
    the task fails.
    """

    open: Callable[[], Any]
    map: Callable[[Any, pd.DataFrame], pd.DataFrame]
    close: Callable[[Any], None]


def apply_rich_map(df: DataFrame, fn: RichMap, schema: str) -> DataFrame:
    """Run ``fn`` over every partition with one set-up and one tear-down per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = fn.open()
        try:
            for batch in batches:
                yield fn.map(context, batch)
        finally:
            fn.close(context)

    return df.mapInPandas(run, schema)


def keyed_reduce(df: DataFrame, key: str, order: str, reduce_fn: Callable[[dict, dict], dict],
                 fields: list[str], schema: str, width: int = 0, associative: bool = False) -> DataFrame:
    """Fold each key's rows in ``order`` with ``reduce_fn(acc, row) -> acc``; one row per key.

    Any function gives the plain left-to-right fold: a key streams through one
    task in arrival order, and only the accumulated record is held.  With
    ``associative=True`` rows are cut into (key, order-range) parts of ``width``,
    folded in parallel, and the partial results (one per part) are folded in
    range order, so that a busy key isn't one task.
    """
    if not associative:
        width = 0
    bucket = F.floor(F.col(order) / F.lit(width)) if width else F.lit(0).cast("bigint")
    cols = [key] + [c for c in fields if c != key]
    d = (df.select(*cols, order).withColumn("_b", bucket)
         .repartition(key, "_b").sortWithinPartitions(key, "_b", order))
    part_schema = f"{schema}, _b bigint"

    def fold_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        cur = None
        out: list[dict] = []
        for batch in batches:
            parts = zip(batch[key].tolist(), batch["_b"].tolist())
            for part, values in zip(parts, batch[cols].to_dict("records")):
                if part != cur:
                    if acc is not None:
                        out.append({**acc, "_b": cur[1]})
                    cur, acc = part, values
                else:
                    acc = reduce_fn(acc, values)
            if out:
                yield pd.DataFrame(out)
                out = []
        if acc is not None:
            yield pd.DataFrame([{**acc, "_b": cur[1]}])

    parts = d.mapInPandas(fold_parts, part_schema)
    return sorted_group_stream(parts, [key], ["_b"], lambda pdf: _fold_frame(pdf, reduce_fn), schema)


def _fold_frame(pdf: pd.DataFrame, reduce_fn) -> pd.DataFrame:
    """Fold the partial records of each key (already in range order)."""
    out = []
    cols = [c for c in pdf.columns if c != "_b"]
    for _, rows in pdf.groupby(cols[0], sort=False, dropna=False):
        recs = rows[cols].to_dict("records")
        acc = recs[0]
        for row in recs[1:]:
            acc = reduce_fn(acc, row)
        out.append(acc)
    return pd.DataFrame(out, columns=cols)


def sorted_group_stream(df: DataFrame, keys: list[str], order: list[str],
                        combine: Callable[[pd.DataFrame], pd.DataFrame], schema: str, placed: bool = False) -> DataFrame:
    """Apply ``combine`` to whole groups of ``keys`` while streaming sorted partitions.

    Rows are hash-partitioned by ``keys`` and sorted within each partition, so
    a group's rows are contiguous.  Each Arrow batch is combined except its
    last group, whose rows are carried into the next batch; memory holds one
    batch plus one open group, never a whole partition.  ``combine`` works on
    many groups at once (vectorised), avoiding a Python call per group.
    ``placed=True`` is for rows that ``repartition(*keys)`` has just dealt out.
    """
    sorted_df = (df if placed else df.repartition(*keys)).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[keys].iloc[-1]
            is_last = pd.Series(True, index=batch.index)
            for k in keys:
                col = batch[k]
                is_last &= (col == last[k]) | (col.isna() & pd.isna(last[k]))
            carry = batch[is_last]
            done = batch[~is_last]
            if not done.empty:
                yield combine(done)
        if carry is not None and not carry.empty:
            yield combine(carry)

    return sorted_df.mapInPandas(run, schema)


@dataclass
class UserAggregate:
    """A user aggregate written over many groups at once (pandas, vectorised).

    * ``partial(rows, keys)``: rows of any number of groups -> one accumulator
      row per group (keys + accumulator columns);
    * ``merge(accs, keys)``: accumulator rows -> one merged row per group;
    * ``finish(accs)``: merged accumulators -> result columns (keys kept).

    ``acc_schema`` is the DDL of the accumulator columns.
    """

    partial: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.DataFrame]
    acc_schema: str


def aggregate_groups(df: DataFrame, keys: list[str], agg: UserAggregate, result_schema: str,
                     window_fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Apply a user aggregate per group with map-side combine.

    Each task folds every Arrow batch into accumulators per group (a partial
    aggregate); partials are shuffled by group and merged while streaming
    key-sorted partitions, so a group is never gathered whole.
    ``window_fn(results)`` may add columns, e.g. the window bounds.
    """
    key_types = dict(df.dtypes)
    key_schema = ", ".join(f"{k} {key_types[k]}" for k in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                yield agg.partial(batch, keys)

    def final(accs: pd.DataFrame) -> pd.DataFrame:
        res = agg.finish(agg.merge(accs, keys))
        return window_fn(res) if window_fn is not None else res

    parts = df.mapInPandas(partial, f"{key_schema}, {agg.acc_schema}")
    return sorted_group_stream(parts, keys, [], final, result_schema)
