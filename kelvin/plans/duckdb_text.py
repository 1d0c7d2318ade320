"""Shared DuckDB SQL fragments for the check SQL of the jobs.

The check SQL restates each job's rules in plain SQL for DuckDB over the
raw tables, as an independent check of the Spark plans.
"""

# Distinct arrivals: copies of a delivery are equal in every column.
ARRIVALS = "SELECT DISTINCT seq, id, ts, temperature, arrival_ts FROM sensor_readings"

# Line fields after the JVM comma split (trailing empty fields dropped).
FIELDS = "string_split(regexp_replace({v}, ',+$', ''), ',')"

# Field 3 with blanks, tabs and carriage returns trimmed at both ends.
FIELD3 = r"regexp_replace({f}[3], '^[ \t\r]+|[ \t\r]+$', '', 'g')"

INTEGER_RE = "'-?[0-9]+'"
DECIMAL_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def parsed_lines(table: str, keep: str, exact_fields: bool = False, value: str = "value") -> str:
    """SELECT keep, value, id, ts, temperature, valid, reason for every line of ``table``."""
    f = "f"
    count_ok = f"len(string_split({value}, ',')) = 3" if exact_fields else f"len({f}) >= 3"
    count_reason = "'not exactly three fields'" if exact_fields else "'fewer than three fields'"
    f3 = FIELD3.format(f=f)
    return f"""
SELECT {keep}, {value} AS value, reason, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN {f}[1] END AS id,
       CASE WHEN reason IS NULL THEN TRY_CAST({f}[2] AS BIGINT) END AS ts,
       CASE WHEN reason IS NULL THEN TRY_CAST({f3} AS DOUBLE) END AS temperature
FROM (
  SELECT *, CASE
      WHEN {value} IS NULL THEN 'null value'
      WHEN {value} = '' THEN 'empty line'
      WHEN NOT ({count_ok}) THEN {count_reason}
      WHEN NOT regexp_full_match({f}[2], {INTEGER_RE}) THEN 'timestamp is not an integer'
      WHEN TRY_CAST({f}[2] AS BIGINT) IS NULL THEN 'timestamp out of range'
      WHEN NOT regexp_full_match({f3}, {DECIMAL_RE}) THEN 'temperature is not a decimal number'
      WHEN TRY_CAST({f3} AS DOUBLE) IS NULL THEN 'temperature out of range'
    END AS reason
  FROM (SELECT *, {FIELDS.format(v=value)} AS {f} FROM {table})
)"""


def jvm_double_text(x: str) -> str:
    """A DuckDB expression printing a double as the JVM does, for values below 1e16.

    Plain decimal text from 1e-3 up to 1e7, scientific ``d.dddE<n>`` from 1e7 on.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({s}, '.', 1)"
    digits = f"rtrim({ip} || split_part({s}, '.', 2), '0')"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
           f"(CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) || 'E' || "
           f"CAST(length({ip}) - 1 AS VARCHAR)")
    return f"(CASE WHEN abs({x}) >= 1e7 THEN {sci} ELSE CAST({x} AS VARCHAR) END)"


def jvm_split(x: str, sep: str) -> str:
    """A DuckDB list expression splitting ``x`` on ``sep`` with the JVM rule."""
    return (f"(CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, '{sep}') = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE string_split(rtrim({x}, '{sep}'), '{sep}') END)")


def utf16_length(x: str) -> str:
    """UTF-16 code units of ``x``: characters plus one for each outside the basic plane."""
    return f"CAST(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)"
