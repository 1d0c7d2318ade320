"""Parse raw sensor lines ``id,timestamp,temperature`` into typed readings.

Lines come from landed files and from topic messages.  A line is split on
commas with trailing empty fields dropped (the JVM ``split`` rule); it is valid
when at least three fields remain, field 2 is an integer written as digits with
an optional leading minus, and field 3 is a decimal number once blanks, tabs
and carriage returns around it are trimmed.  Field 1 is the id, unchanged.

Everything is a native column expression, so parsing stays inside generated
code and a rejected line never needs a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.functions.text import jvm_split

# \z is the very end; $ would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
EDGE_BLANKS = r"^[ \t\r]+|[ \t\r]+\z"


def parse_lines(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                exact_fields: bool = False, keep_value: bool = False) -> DataFrame:
    """Every line as ``keep + (valid, id, ts, temperature, reason)``.

    Rejected lines keep a null id, ts and temperature and a short reason.
    ``exact_fields=True`` applies the CSV-table rule: exactly three
    comma-separated fields, counting empty ones.  The work is staged in
    successive projections so the split and every regular expression run
    once per line (Spark does not merge a projection into the next when that
    would repeat an expensive expression).
    """
    v = F.col(value_col)
    value_out = [v.alias("value")] if keep_value else []
    staged = df.select(*keep, *value_out, v.alias("_v"), jvm_split(v, ",").alias("_f"))
    count_ok = (F.size(F.split("_v", ",", -1)) == F.lit(3)) if exact_fields else (F.size("_f") >= F.lit(3))
    staged = staged.select(
        *keep, *value_out, "_v", count_ok.alias("_count_ok"),
        F.get("_f", 0).alias("_f1"), F.get("_f", 1).alias("_f2"),
        F.regexp_replace(F.get("_f", 2), EDGE_BLANKS, "").alias("_f3"))
    staged = staged.select(
        *keep, *value_out, "_v", "_count_ok", "_f1",
        F.col("_f2").rlike(INTEGER_TEXT).alias("_ts_ok"), F.col("_f2").try_cast("bigint").alias("_ts"),
        F.col("_f3").rlike(DECIMAL_TEXT).alias("_temp_ok"), F.col("_f3").try_cast("double").alias("_temp"))
    count_reason = "not exactly three fields" if exact_fields else "fewer than three fields"
    reason = (
        F.when(F.col("_v").isNull(), F.lit("null value"))
        .when(F.col("_v") == F.lit(""), F.lit("empty line"))
        .when(~F.col("_count_ok"), F.lit(count_reason))
        .when(~F.col("_ts_ok"), F.lit("timestamp is not an integer"))
        .when(F.col("_ts").isNull(), F.lit("timestamp out of range"))
        .when(~F.col("_temp_ok"), F.lit("temperature is not a decimal number"))
        .when(F.col("_temp").isNull(), F.lit("temperature out of range"))
    )
    staged = staged.select(*keep, *value_out, "_f1", "_ts", "_temp", reason.alias("reason"))
    valid = F.col("reason").isNull()
    # The parsed record leaves through a one-row generator: a filter on
    # validity then stays above it instead of being pushed down and
    # re-evaluating the whole parse at the scan.
    record = F.struct(
        valid.alias("valid"),
        F.when(valid, F.col("_f1")).alias("id"),
        F.when(valid, F.col("_ts")).alias("ts"),
        F.when(valid, F.col("_temp")).alias("temperature"),
        F.col("reason").alias("reason"),
    )
    return staged.select(*keep, *value_out, F.inline(F.array(record)))


def valid_readings(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                   exact_fields: bool = False) -> DataFrame:
    """Only the lines that parse, as ``keep + (id, ts, temperature)``."""
    parsed = parse_lines(df, value_col, keep, exact_fields)
    return parsed.where(F.col("valid")).select(*keep, "id", "ts", "temperature")


def rejected_lines(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                   exact_fields: bool = False) -> DataFrame:
    """Only the lines that do not parse, as ``keep + (value, reason)``."""
    parsed = parse_lines(df, value_col, keep, exact_fields, keep_value=True)
    return parsed.where(~F.col("valid")).select(*keep, "value", "reason")


def strict(parsed: DataFrame) -> DataFrame:
    """Fail the job on the first rejected line (strict mode).

    ``raise_error`` runs inside the executors, so no line is pulled to the
    driver to decide.
    """
    return parsed.withColumn(
        "valid",
        F.when(F.col("valid"), F.col("valid")).otherwise(
            F.raise_error(F.concat(F.lit("rejected line: "), F.coalesce(F.col("reason"), F.lit("?"))))
        ),
    )
