"""Checking polled snapshot prices against the daily bars of the same series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_date


def _hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def reconcile_days(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Per series and day, the snapshot prices beside the bar.

    ``snapshots`` holds ``symbol``, ``timestamp`` and ``price_usd``, each (symbol,
    timestamp) once; ``bars`` one bar per (symbol, date), for the days to compare. A day
    is ``both``, ``bar_only`` or ``snapshot_only``. ``outside`` counts the snapshots above
    the bar's high or below its low; a missing bound is never crossed. ``difference`` is
    the last snapshot price relative to the close, null without one or with a close of 0.

    One series may hold a large share of all snapshots, so snapshots meet the bars by the
    hour, each day's bar standing ready for all 24, and the hours are added up afterwards.
    """
    by_hour = snapshots.select(
        "symbol", utc_date(F.col("timestamp")).alias("date"), _hour(F.col("timestamp")).alias("_hour"),
        "timestamp", "price_usd",
    )
    ready = bars.select(
        "symbol", "date", "high", "low", "close", F.lit(True).alias("_bar"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour"),
    )
    price = F.col("price_usd")
    days = by_hour.join(ready, ["symbol", "date", "_hour"], "full").groupBy("symbol", "date").agg(
        F.count(price).alias("snapshots"),
        F.max_by(price, "timestamp").alias("snapshot_close"),
        F.max("close").alias("bar_close"),
        F.max("_bar").alias("_bar"),
        F.count_if((price > F.col("high")) | (price < F.col("low"))).alias("outside"),
    )
    polled = F.max("snapshots").over(Window.partitionBy("symbol")) > 0
    status = (
        F.when(F.col("_bar").isNull(), "snapshot_only")
        .when(F.col("snapshots") == 0, "bar_only")
        .otherwise("both")
    )
    difference = F.when(F.col("bar_close") != 0, F.col("snapshot_close") / F.col("bar_close") - 1)
    return days.withColumn("_polled", polled).where("_polled").select(
        "symbol", "date", status.alias("status"), "snapshots", "snapshot_close", "bar_close",
        difference.alias("difference"), "outside",
    )
