"""Falls from earlier highs, and shifts to new price levels, per series.

A daily series holds at most one bar per calendar day, so one task can take it whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def largest_drawdown(bars: DataFrame) -> DataFrame:
    """The deepest fall of each ``symbol`` from its highest close so far.

    Returns ``drawdown`` (a share of the high), ``peak_date`` and ``trough_date``, and
    ``recovered_date``, the first day after it that closed at the old high again, null if
    none did. Of equally deep falls the first counts. Only closes above 0 count. A series
    that never falls has drawdown 0 and its first day as peak and trough.

    The highs, the deepest fall and the dates around it are aggregates over one sorted
    partitioning by symbol, so the history is shuffled once.
    """
    series = Window.partitionBy("symbol")
    so_far = series.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    falls = (
        bars.where(F.col("close") > 0).select("symbol", "date", "close")
        .withColumn("high", F.max("close").over(so_far))
        .withColumn("fall", 1 - F.col("close") / F.col("high"))
    )
    worst = F.max(F.struct("fall", (-F.unix_date("date")).alias("first"), "high")).over(series)
    day, trough, high = F.unix_date("date"), -F.col("worst.first"), F.col("worst.high")
    found = falls.withColumn("worst", worst).groupBy("symbol").agg(
        F.max("worst.fall").alias("drawdown"),
        F.max(F.when((day <= trough) & (F.col("close") == high), F.col("date"))).alias("peak_date"),
        F.date_from_unix_date(F.max(trough)).alias("trough_date"),
        F.min(F.when((day > trough) & (F.col("close") >= high), F.col("date"))).alias("recovered_date"),
    )
    return found.withColumn("recovered_date", F.when(F.col("drawdown") > 0, F.col("recovered_date")))


def cut_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where levels begin in the cheapest cut of ``values``.

    Each level costs ``penalty`` plus the squared differences to its mean. For every end
    the best last level is chosen given the best cuts before it. A beginning that could not
    catch up any more, even without a penalty, is never tried again.
    """
    n = len(values)
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred * centred)])
    best, levels, before = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    begins = np.zeros(1, int)
    for end in range(1, n + 1):
        total = sums[end] - sums[begins]
        spread = np.maximum(squares[end] - squares[begins] - total * total / (end - begins), 0.0)
        cost = best[begins] + spread
        # Costs that differ only by rounding count as equal; then fewer levels win.
        tied = begins[cost <= cost.min() + 1e-9]
        before[end] = tied[np.argmin(levels[tied])]
        best[end], levels[end] = cost.min() + penalty, levels[before[end]] + 1
        begins = np.append(begins[cost <= best[end] + 1e-9], end)
    starts, end = [], n
    while end:
        end = before[end]
        starts.append(int(end))
    return starts[::-1]


def level_shifts(bars: DataFrame, penalty: float = 1.0) -> DataFrame:
    """The price levels of each ``symbol``: runs of bars around one mean of the log close.

    Returns one row per level with ``start_date, end_date``, the number of ``bars``, the
    ``level`` (geometric mean of its closes) and the ``change`` from the level before, null
    for the first. ``penalty`` is what a further level has to save in squared log differences.
    Only closes above 0 count.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        logs, dates = np.log(series["close"].to_numpy()), series["date"].to_numpy()
        starts = cut_levels(logs, penalty)
        ends = [*starts[1:], len(logs)]
        levels = np.exp([logs[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "symbol": series["symbol"].iloc[0], "start_date": dates[starts], "end_date": dates[np.array(ends) - 1],
            "bars": np.subtract(ends, starts), "level": levels,
            "change": [None, *(levels[1:] / levels[:-1] - 1)]})

    return bars.where(F.col("close") > 0).select("symbol", "date", "close").groupBy("symbol").applyInPandas(
        cut, "symbol string, start_date date, end_date date, bars long, level double, change double")
