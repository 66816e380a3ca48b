"""Join helpers: size-checked broadcast and match flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast only when its size was checked to be small.

    Without the mark Spark still broadcasts by its own size estimate
    (``spark.sql.autoBroadcastJoinThreshold``) and otherwise shuffles both
    sides, so an unexpectedly large side degrades to a sort-merge join rather
    than exhausting executor memory.
    """
    return F.broadcast(df) if small else df


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True if ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def flag_matches(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Add a boolean ``flag``: does the row have any match in ``keys``?

    ``keys`` is reduced to distinct key values first, so a key repeated in
    ``keys`` never multiplies rows of ``df``.
    """
    on = list(on)
    distinct_keys = keys.select(*on).distinct().withColumn(flag, F.lit(True))
    return df.join(distinct_keys, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
