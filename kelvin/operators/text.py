"""Word counting over text lines, batch and running.

Lines are split on a single space the JVM way (trailing empty tokens dropped);
tabs, carriage returns and punctuation stay inside tokens and words compare
exactly.  Counting is a plain aggregate, combined map-side, so a very common
word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.functions.text import jvm_split, utf16_length
from kelvin.operators.scan import Agg, keyed_scan


def tokens(df: DataFrame, value: str = "value", separator: str = " ") -> DataFrame:
    """One row per token, empty tokens included (JVM split rule)."""
    return df.select(F.explode(jvm_split(value, separator)).alias("word"))


def word_count(df: DataFrame, value: str = "value") -> DataFrame:
    """Count of every token over all lines."""
    return tokens(df, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def non_empty_tokens(df: DataFrame, line: str = "line_id", value: str = "value") -> DataFrame:
    """``line, pos, word`` for every non-empty token; ``pos`` counts non-empty tokens only."""
    words = F.filter(jvm_split(value, " "), lambda w: w != F.lit(""))
    return df.select(line, F.posexplode(words).alias("pos", "word"))


def running_word_count(df: DataFrame, line: str = "line_id", value: str = "value", width: int = 0) -> DataFrame:
    """For each word occurrence, the count of that word so far in (line, pos) order."""
    occ = non_empty_tokens(df, line, value)
    counted = keyed_scan(occ, ["word"], [line, "pos"], {"count": Agg("count", F.lit(1))}, width)
    return counted.select(line, "pos", "word", "count")


def top_words(df: DataFrame, k: int = 20, value: str = "value") -> DataFrame:
    """The ``k`` most frequent non-empty words with their counts.

    Counts are exact (an exact count is within any error bound); the
    aggregate combines map-side and the top-k keeps ``k`` rows per task.
    """
    words = df.select(F.explode(F.filter(jvm_split(value, " "), lambda w: w != F.lit(""))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def rising_words(df: DataFrame, time: str, k: int = 10, value: str = "value") -> DataFrame:
    """Per UTC hour of ``time``, the ``k`` non-empty words whose count rose most against the hour directly before.

    Returns ``hour`` (epoch seconds), ``rank``, ``word``, ``count`` and ``prev_count``; equal rises are
    ranked by word in code point order.  Each hourly count also stands as the next
    hour's previous one, so one aggregate compares them without a join.  Tasks send on
    only their own first ``k`` words of an hour, so a busy hour is no hot spot.
    """
    hour = F.floor(F.unix_seconds(time) / 3600) * 3600
    words = df.select(hour.alias("hour"), F.explode(F.filter(jvm_split(value, " "), lambda w: w != F.lit(""))).alias("word"))
    counts = words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    both = counts.select("word", F.inline(F.array(
        F.struct("hour", F.col("n").alias("count"), none.alias("prev_count")),
        F.struct((F.col("hour") + 3600).alias("hour"), none.alias("count"), F.col("n").alias("prev_count")))))
    compared = both.groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("prev_count").alias("prev_count"))
    first = Window.partitionBy("hour").orderBy(F.desc(F.col("count") - F.col("prev_count")), "word")
    ranked = compared.where(F.col("count") > F.col("prev_count")).withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "word", "count", "prev_count")


def split_pieces(df: DataFrame, col: str, separator: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lateral split: one row per piece of ``col`` with its position and UTF-16 length."""
    return (df.select(*keep, F.posexplode(jvm_split(col, separator)).alias("pos", "word"))
            .withColumn("length", utf16_length("word")))
