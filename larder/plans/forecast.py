"""Monthly sales forecast, overall and per category.

Each series (the store total and every category) is one group of monthly
totals, one row per month. A pandas function fits the same model to every
series, however short: a level, a yearly trend and an effect of each month of
the year. Trend and effects are shrunk towards zero, so they count for little
until the history supports them. Spark reduces the fact to monthly totals
first, so a group never holds more rows than months of history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import month_end

TOTAL_SERIES = "All"
SCHEMA = (
    "series string, month date, forecast_sales double, lower_sales double, upper_sales double, "
    "method string, history_months int"
)


#: How strongly a yearly trend and the months' effects are shrunk, in months of evidence.
SHRINKAGE = 1.0


def _design(months: np.ndarray, last: int) -> np.ndarray:
    """Level, years since the last month of history, and month of the year."""
    return np.column_stack([np.ones(len(months)), (months - last) / 12, (months % 12)[:, None] == np.arange(12)])


def _fit(horizon: int):
    def run(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("month")
        dates = pd.DatetimeIndex(history["month"])
        months = (dates.year * 12 + dates.month - 1).to_numpy()
        sales = history["sales"].to_numpy(float)
        known = _design(months, months[-1])
        penalty = SHRINKAGE * np.eye(known.shape[1])
        penalty[0, 0] = 0
        solve = np.linalg.solve(known.T @ known + penalty, known.T)
        weights = solve @ sales
        freedom = max(len(sales) - np.trace(known @ solve), 1)
        spread = 1.96 * np.sqrt(np.sum((sales - known @ weights) ** 2) / freedom)
        ahead = months[-1] + 1 + np.arange(horizon)
        expected = _design(ahead, months[-1]) @ weights
        return pd.DataFrame(
            {
                "series": history["series"].iloc[0],
                "month": pd.date_range(dates[-1] + pd.offsets.MonthEnd(1), periods=horizon, freq="ME").date,
                "forecast_sales": expected,
                "lower_sales": expected - spread,
                "upper_sales": expected + spread,
                "method": "shrunken trend and season",
                "history_months": len(sales),
            }
        )

    return run


def monthly_series(E: DataFrame) -> DataFrame:
    """``series, month, sales``: store total and per-category monthly sales."""
    g = (
        E.where(F.col("order_date").isNotNull())
        .groupBy(F.col("category").alias("series"), month_end("order_date").alias("month"))
        .agg(F.sum("sale_amount").alias("sales"))
    )
    by_category = g.where(F.col("series").isNotNull())
    total = g.groupBy("month").agg(F.sum("sales").alias("sales")).select(
        F.lit(TOTAL_SERIES).alias("series"), "month", "sales"
    )
    return by_category.unionByName(total)


def forecast(series: DataFrame, horizon: int = 6) -> DataFrame:
    """The next ``horizon`` months of every ``series`` of monthly ``sales``, with a 95% band."""
    sales = series.where("sales is not null").withColumn("sales", F.col("sales").cast("double"))
    return sales.groupBy("series").applyInPandas(_fit(horizon), SCHEMA)


def sales_forecast(E: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months of sales, for the store and each category."""
    return forecast(monthly_series(E), horizon)
