"""Drop repeated deliveries.

A delivery repeated by the transport carries the same arrival position
(``seq``) and equal values in every column, so one copy per ``seq`` is kept.

``distinct_arrivals`` relies on that: copies are equal rows, so a plain
``distinct`` over the selected columns keeps one per ``seq``.  It is a hash
aggregate without buffers (no sort), it combines copies map-side before the
shuffle (a heavily repeated delivery costs one row per task), and because
its grouping keys cannot be pruned, every branch of a plan that reads the
same arrivals shares one shuffle.  ``one_per_key`` is the general form for
inputs whose copies may differ outside the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_arrivals(df: DataFrame) -> DataFrame:
    """One row per delivery, for inputs whose copies are equal in every column."""
    return df.distinct()


def one_per_key(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per distinct ``key`` (any one of its copies)."""
    return df.dropDuplicates([key])
