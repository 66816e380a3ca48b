"""Window operators over aggregated series.

The windows here order whole series (months, days, cohort months). Callers
apply them after aggregation, so a window partition holds one row per
period, never fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def trailing_mean(value: str | Column, order_by: str, periods: int, partition_by: Sequence[str] = ()) -> Column:
    """Mean of ``value`` over this row and up to ``periods - 1`` earlier rows."""
    if periods < 1:
        raise ValueError("periods must be at least 1")
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(-(periods - 1), 0)
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(v.cast("double")).over(w)


def lag_by_rows(value: str, order_by: str, offset: int, partition_by: Sequence[str] = ()) -> Column:
    """Value ``offset`` rows back in ``order_by`` order (rows, not calendar)."""
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    return F.lag(value, offset).over(w)
