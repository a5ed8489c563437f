"""Guarded ratios: a rate whose denominator is not positive is undefined (NULL)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL unless the denominator is > 0."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as a bigint (0 on empty input)."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint"),
                      F.lit(0).cast("bigint"))
