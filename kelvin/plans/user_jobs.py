"""Jobs that run user functions over the readings and text lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import user
from kelvin.functions.text import key_hash
from kelvin.operators import text
from kelvin.plans.common import arrivals, complete_arrivals, seq_width
from kelvin.session import ensure_conf
from kelvin.sources import tables
from kelvin.plans.duckdb_text import jvm_split, utf16_length


def udf_key_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with ``key_hash(id)``: JVM string hash * 23 - 10000, 32-bit wrap, from SQL."""
    ensure_conf(spark)
    user.register_key_hash(spark, "key_hash", factor=23)
    tables.readings(spark, folder, "seq", "id").createOrReplaceTempView("readings_for_hash")
    return spark.sql("SELECT seq, id, key_hash(id) AS hash_code FROM readings_for_hash")


def udf_key_hash_dsl(spark: SparkSession, folder: str) -> DataFrame:
    """The table-DSL form of ``udf_key_hash``."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id")
    return d.select("seq", "id", key_hash("id", 23).alias("hash_code"))


def udtf_split(spark: SparkSession, folder: str) -> DataFrame:
    """A registered table function splitting each line on ' ', applied from SQL."""
    ensure_conf(spark)
    user.register_split_pieces(spark, "split_pieces")
    tables.word_lines(spark, folder, "line_id", "value").createOrReplaceTempView("lines_for_split")
    return spark.sql(
        "SELECT l.line_id, p.pos, p.word, p.length "
        "FROM lines_for_split l, LATERAL split_pieces(l.value, ' ') p")


def udtf_split_dsl(spark: SparkSession, folder: str) -> DataFrame:
    """The table-DSL form of ``udtf_split`` (same table function, lateral join)."""
    ensure_conf(spark)
    lines = tables.word_lines(spark, folder, "line_id", "value")
    pieces = user.SplitPieces(F.col("value").outer(), F.lit(" "))
    return lines.lateralJoin(pieces).select("line_id", "pos", "word", "length")


def lateral_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined laterally with the '_'-separated pieces of its id and their lengths."""
    d = arrivals(spark, folder, "seq", "id")
    return text.split_pieces(d, "id", "_", keep=("seq", "id"))


def _label_open():
    return {"rows": 0}


def _label_map(context, batch: pd.DataFrame) -> pd.DataFrame:
    context["rows"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "label": batch["id"] + " temperature"})


def _label_close(context) -> None:
    context["closed"] = True


LABEL_MAP = user.RichMap(_label_open, _label_map, _label_close)


def udf_rich_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user map with per-task set-up and tear-down: ``id + ' temperature'`` per reading."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id")
    return user.apply_rich_map(d, LABEL_MAP, "seq long, label string")


def keep_lower(acc: dict, row: dict) -> dict:
    """User reduce: the latest reading's ts with the lower of the two temperatures."""
    return {"id": row["id"], "ts": row["ts"], "temperature": min(acc["temperature"], row["temperature"])}


def udf_keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor folded in arrival order with ``keep_lower``; the final record per sensor."""
    d = complete_arrivals(spark, folder, "seq", "id", "ts", "temperature")
    folded = user.keyed_reduce(d, "id", "seq", keep_lower, ["id", "ts", "temperature"],
                               "id string, ts long, temperature double", width=seq_width(spark, folder), associative=True)
    return folded.select("id", F.col("ts").alias("last_ts"), F.col("temperature").alias("min_temp"))


def _stats_partial(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    g = rows.groupby(keys, sort=False, dropna=False)
    return g.agg(n=("temperature", "size"), total=("temperature", "sum"),
                 top=("temperature", "max")).reset_index()


def _stats_merge(accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    g = accs.groupby(keys, sort=False, dropna=False)
    return g.agg(n=("n", "sum"), total=("total", "sum"), top=("top", "max")).reset_index()


def _stats_finish(accs: pd.DataFrame) -> pd.DataFrame:
    return accs.assign(avg_temp=accs["total"] / accs["n"], max_temp=accs["top"]).drop(columns=["total", "top"])


COUNT_AVG_MAX = user.UserAggregate(
    partial=_stats_partial, merge=_stats_merge, finish=_stats_finish,
    acc_schema="n long, total double, top double",
)
"""User aggregate: count, sum and maximum; result n, avg_temp, max_temp."""


def with_bounds(size: int):
    """User window function: add ``window_end`` from each result's ``window_start``."""

    def fn(results: pd.DataFrame) -> pd.DataFrame:
        return results.assign(window_end=results["window_start"] + size)

    return fn


def udf_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """A user aggregate (count, average, maximum) per sensor and 10 s event-time window."""
    d = complete_arrivals(spark, folder, "seq", "id", "ts", "temperature")
    keyed = d.select("id", (F.floor(F.col("ts") / 10) * 10).alias("window_start"), "temperature")
    out = user.aggregate_groups(
        keyed, ["id", "window_start"], COUNT_AVG_MAX,
        "id string, window_start long, n long, avg_temp double, max_temp double, window_end long",
        window_fn=with_bounds(10))
    return out.select("id", "window_start", "window_end", "n", "avg_temp", "max_temp")


# Check SQL (DuckDB, over the raw tables registered under their names).


_COMPLETE = ("SELECT * FROM (SELECT DISTINCT seq, id, ts, temperature FROM sensor_readings) "
             "WHERE id IS NOT NULL AND temperature IS NOT NULL")

LINE_PIECES_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, {utf16_length('word')} AS length
FROM (SELECT line_id, unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos
      FROM (SELECT line_id, {jvm_split('value', ' ')} AS t FROM word_lines))
"""

ID_PIECES_SQL = f"""
SELECT seq, id, CAST(pos AS INTEGER) AS pos, word, {utf16_length('word')} AS length
FROM (SELECT seq, id, unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos
      FROM (SELECT seq, id, {jvm_split('id', '_')} AS t
            FROM (SELECT DISTINCT seq, id FROM sensor_readings) WHERE id IS NOT NULL))
"""

RICH_MAP_LABEL_SQL = "SELECT seq, id || ' temperature' AS label FROM sensor_readings"

KEYED_REDUCE_SQL = f"""
SELECT id, arg_max(ts, seq) AS last_ts, min(temperature) AS min_temp FROM ({_COMPLETE}) GROUP BY id
"""

WINDOW_STATS_SQL = f"""
SELECT id, w AS window_start, w + 10 AS window_end, count(*) AS n,
       CAST(sum(CAST(temperature AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS avg_temp, max(temperature) AS max_temp
FROM (SELECT *, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS w FROM ({_COMPLETE})) GROUP BY id, w
"""
