"""String expressions with JVM semantics, built from native Spark functions.

Sensor tools written for the JVM split, measure and hash strings the JVM way.
These helpers reproduce those rules with built-in expressions so they stay in
whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32
TWO_31 = 1 << 31


def jvm_split(col: Column | str, separator: str) -> Column:
    """Split like ``String.split(separator)`` on the JVM, for a literal separator.

    Leading and inner empty pieces are kept, trailing empty pieces are dropped,
    an empty string gives one empty piece, and a string made only of separators
    gives none.
    """
    c = F.col(col) if isinstance(col, str) else col
    sep = re.escape(separator)
    stripped = F.regexp_replace(c, rf"(?:{sep})+\z", "")
    return F.when(c.isNull(), F.lit(None)).when(
        (c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, sep, -1))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as the JVM counts it (an emoji counts 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def java_double_text(col: Column | str) -> Column:
    """A double as the JVM prints it: ``32.0``, ``-273.15``, ``1.0E7``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("string")


def jvm_string_hash(col: Column | str) -> Column:
    """``String.hashCode`` of the JVM as a signed 32-bit integer (null for null).

    Calls the JVM's own hash through ``java_method`` (a built-in SQL
    function), so the UTF-16 code-unit rule and the 32-bit wrap-around are
    the JVM's by construction.
    """
    c = F.col(col) if isinstance(col, str) else col
    h = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), c).cast("bigint")
    return F.when(c.isNull(), F.lit(None)).otherwise(wrap_int32(h))


def jvm_string_hash_folded(col: Column | str) -> Column:
    """The same hash as a fold over UTF-16 code units, for engines without ``java_method``.

    ``h = 31 * h + unit`` is kept modulo 2^32 in BIGINT, so no step can overflow.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit(".{4}"), 0),
        lambda u: F.conv(u, 16, 10).cast("bigint"),
    )
    folded = F.aggregate(units, F.lit(0).cast("bigint"), lambda h, u: F.pmod(h * 31 + u, F.lit(TWO_32)))
    return F.when(c.isNull(), F.lit(None)).otherwise(wrap_int32(folded))


def wrap_int32(value: Column) -> Column:
    """Wrap a BIGINT to the signed 32-bit range, as JVM int arithmetic does."""
    return (F.pmod(value + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)).cast("int")


def key_hash(col: Column | str, factor: int = 23, offset: int = 10000) -> Column:
    """``hashCode(id) * factor - offset`` with 32-bit wrap-around."""
    h = jvm_string_hash(col).cast("bigint")
    return wrap_int32(h * F.lit(factor) - F.lit(offset))
