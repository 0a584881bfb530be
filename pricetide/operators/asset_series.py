"""Linking polled assets to the landed bar series of the same asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_timestamp
from pricetide.functions.snapshot_payloads import OK, with_snapshot_payload


def asset_series(snapshots: DataFrame, bars: DataFrame, quote: str = "USD") -> DataFrame:
    """Each polled asset with its latest symbol and the bar series of that name.

    ``bar_symbol`` is null unless ``bars`` holds a series called ``<symbol>-<quote>``,
    letter for letter. The latest symbol is that of the latest poll that names one.
    """
    ok = with_snapshot_payload(snapshots).where(F.col("status") == OK)
    asset = F.col("_snap.data.Asset")
    polls = ok.select(asset["id"].alias("id"), asset["symbol"].alias("asset_symbol"),
                      F.struct(utc_timestamp(F.col("_snap.status.timestamp")), "msg_id").alias("poll"))
    named = F.when(F.col("asset_symbol").isNotNull(), F.col("poll"))
    assets = polls.groupBy("id").agg(F.max_by("asset_symbol", named).alias("asset_symbol"))
    series = bars.select(F.col("symbol").alias("bar_symbol")).distinct()
    return assets.join(series, F.concat("asset_symbol", F.lit(f"-{quote}")) == F.col("bar_symbol"), "left")
