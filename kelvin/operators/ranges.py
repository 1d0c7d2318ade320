"""Borders that cut a numeric column into ranges of about equally many rows.

Operators that follow a key over time split it into such ranges, so that one
busy key is not one task.  Borders come from quantiles of the column: a single
wrong clock then leaves all other rows spread as they were, which ranges of equal
width would not.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
#: Bounds the list of borders that every task holds and the sketch that finds them.
MOST_RANGES = 1 << 14


@dataclass(frozen=True)
class Borders:
    """Ascending values of type ``kind``; range i begins at the i-th of them, range 0 before the first."""

    values: tuple[float, ...]
    kind: str = "bigint"

    def number(self, column: Column) -> Column:
        """The range that a value falls into (null: 0), by binary search inside generated code."""
        if not self.values:
            return F.lit(0)
        borders = F.split(F.lit(",".join(map(repr, self.values))), ",").cast(f"array<{self.kind}>")
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.values).bit_length()))])

        def step(at: Column, width: Column) -> Column:
            return F.when(F.try_element_at(borders, at + width) <= column, at + width).otherwise(at)

        return F.aggregate(steps, F.lit(0), step)


def borders(df: DataFrame, column: str, rows_per_range: int = ROWS_PER_RANGE) -> Borders:
    """Borders of ``column`` so that a range holds about ``rows_per_range`` rows of ``df``.

    One pass counts the rows; a second one, with a quantile sketch, runs only if one range doesn't
    suffice.  The borders are exact values of the column, so equal values share a range.
    """
    kind = dict(df.dtypes)[column]
    ranges = min(MOST_RANGES, math.ceil(df.count() / rows_per_range))
    if ranges <= 1:
        return Borders((), kind)
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, shares, max(10_000, 4 * ranges)).alias("at")).first()["at"]
    return Borders(tuple(sorted({v for v in found or () if not math.isnan(v)})), kind)


def range_number(column: Column, ranges: int | Borders) -> Column:
    """The range of a value: ranges of equal width if ``ranges`` is a number, else those between borders."""
    return ranges.number(column) if isinstance(ranges, Borders) else F.floor(column / F.lit(ranges))
