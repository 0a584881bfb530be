"""Views that put predictions and forecasts next to the actual series, in price units.

They accept any prediction or forecast table, so the same views serve the trained
forecaster and any other predictor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prediction_overlay(
    series: DataFrame, predictions: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Every series row with its close and the train or test prediction on its row.

    ``predictions`` holds ``split``, ``idx`` and ``predicted_close``; a prediction
    sits on the row of its label, and rows without one hold nulls.
    """
    p = predictions.select(
        *keys,
        "idx",
        F.when(F.col("split") == "train", F.col("predicted_close")).alias("train_predicted_close"),
        F.when(F.col("split") == "test", F.col("predicted_close")).alias("test_predicted_close"),
    )
    return series.select(*keys, "idx", "date", F.col("close").alias("original_close")).join(
        p, [*keys, "idx"], "left"
    )


def recent_vs_forecast(
    series: DataFrame,
    forecast: DataFrame,
    n: int = 15,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """The last ``n`` actual closes (positions 1..k) followed by the forecast steps
    (positions k+1..), as two separate columns; only series with a forecast.

    Only the last ``n`` rows of each series and the forecast rows travel to the
    per-series numbering, so its partitions hold at most ``n`` + horizon rows.
    """
    recent = series.where(F.col("idx") >= F.col("n") - n).select(
        *keys,
        F.lit(0).alias("_kind"),
        F.col("idx").alias("_order"),
        F.col("close").alias("actual"),
        F.lit(None).cast("double").alias("forecast"),
    )
    ahead = forecast.select(
        *keys,
        F.lit(1).alias("_kind"),
        F.col("step").cast("bigint").alias("_order"),
        F.lit(None).cast("double").alias("actual"),
        F.col("predicted_close").alias("forecast"),
    )
    per_series = Window.partitionBy(*keys)
    both = recent.unionByName(ahead).withColumns(
        {
            "position": F.row_number()
            .over(per_series.orderBy("_kind", "_order"))
            .cast("int"),
            "_has_forecast": F.max("_kind").over(per_series),
        }
    )
    return both.where(F.col("_has_forecast") == 1).select(*keys, "position", "actual", "forecast")


def series_with_forecast(
    series: DataFrame, forecast: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """The modelling series followed by its forecast: ``n`` + horizon rows per series.

    Forecast step k gets ``idx = last_idx + k``. Only series with a forecast appear.
    """
    actual = series.join(forecast.select(*keys).distinct(), list(keys), "left_semi").select(
        *keys, "idx", "date", "close", F.lit(False).alias("is_forecast")
    )
    ahead = forecast.select(
        *keys,
        (F.col("last_idx") + F.col("step")).cast("bigint").alias("idx"),
        "date",
        F.col("predicted_close").alias("close"),
        F.lit(True).alias("is_forecast"),
    )
    return actual.unionByName(ahead)
