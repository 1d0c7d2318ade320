"""Jobs over text lines (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.operators import text
from kelvin.operators.scan import bucket_width
from kelvin.session import ensure_conf
from kelvin.sources import tables
from kelvin.plans.duckdb_text import jvm_split


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    ensure_conf(spark)
    return tables.word_lines(spark, folder, "line_id", "value")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every space-separated token (empty tokens included) over all lines."""
    return text.word_count(_lines(spark, folder))


def stream_word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For each non-empty word occurrence, the count of that word so far (line, position order).

    Word occurrences are cut into line-id ranges so that a very common word is
    counted by many tasks (see ``kelvin.operators.scan``).
    """
    lines = _lines(spark, folder)
    width = bucket_width(text.non_empty_tokens(lines), "line_id")
    return text.running_word_count(lines, width=width)


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent non-empty words with their counts."""
    return text.top_words(_lines(spark, folder), k=20)


def hourly_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour, the ten words whose use rose most against the hour before."""
    ensure_conf(spark)
    return text.rising_words(tables.word_lines(spark, folder, "value", "received_at"), "received_at", k=10)


# Check SQL (DuckDB, over the raw tables registered under their names).


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({jvm_split('value', ' ')}) AS word FROM word_lines) GROUP BY word
"""

RUNNING_WORD_COUNTS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM (SELECT line_id, unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos
      FROM (SELECT line_id, list_filter({jvm_split('value', ' ')}, lambda x: x <> '') AS t FROM word_lines))
"""

TRENDING_WORDS_SQL = """
WITH w AS (SELECT CAST(floor(epoch(received_at) / 3600) AS BIGINT) * 3600 AS hour, unnest(string_split(value, ' ')) AS word
           FROM word_lines),
c AS (SELECT hour, word, count(*) AS n FROM w WHERE word <> '' GROUP BY hour, word),
r AS (SELECT c.hour, c.word, c.n AS count, coalesce(p.n, 0) AS prev_count
      FROM c LEFT JOIN c p ON p.word = c.word AND p.hour = c.hour - 3600)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY count - prev_count DESC, word) AS rank, word, count, prev_count
FROM r WHERE count > prev_count QUALIFY rank <= 10
"""
