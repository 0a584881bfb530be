"""One linear forecasting model for all series, fitted in a single aggregation.

The least-squares fit needs only sums of products over the training windows. Spark adds
them up in parallel, and one row of sums gives the model, however many series there are.
Scaled values make the series comparable, so the model also serves those too new to have
a training window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.scaling import unscale_value

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("windows", T.LongType()),
    ]
)


def fit_shared_model(windows: DataFrame, time_step: int = 15, penalty: float = 1.0) -> DataFrame:
    """The ``intercept`` and ``weights`` that fit ``label`` to ``features`` best over all rows.

    Minimises the squared errors plus ``penalty`` times the squared weights; the intercept is
    free. Returns one row, or none without windows.
    """
    inputs = [F.lit(1.0), *(F.get("features", F.lit(i)) for i in range(time_step)), F.col("label")]
    pairs = [(i, j) for i in range(len(inputs)) for j in range(i, len(inputs))]
    sums = windows.agg(*(F.sum(inputs[i] * inputs[j]).alias(f"s{i}_{j}") for i, j in pairs)).first()
    if sums[0] is None:
        return windows.sparkSession.createDataFrame([], MODEL_SCHEMA)
    products = np.zeros((len(inputs), len(inputs)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    normal = products[:-1, :-1] + penalty * np.diag([0.0] + [1.0] * time_step)
    solved = np.linalg.solve(normal, products[:-1, -1]).tolist()
    return windows.sparkSession.createDataFrame([(solved[0], solved[1:], int(sums[0]))], MODEL_SCHEMA)


def _predicted(features: Column, intercept: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), intercept, lambda total, x: total + x)


def predict_windows(windows: DataFrame, model: DataFrame) -> DataFrame:
    """Adds the ``prediction`` for each row's ``features``, in scaled units."""
    one = F.broadcast(model.select("intercept", "weights"))
    return windows.join(one).withColumn("prediction", _predicted(
        F.col("features"), F.col("intercept"), F.col("weights"))).drop("intercept", "weights")


def forecast_series(seeds: DataFrame, model: DataFrame, horizon: int = 7, time_step: int = 15) -> DataFrame:
    """``symbol, step, date, predicted_close`` for the days after each complete seed.

    Every step predicts from the latest ``time_step`` values, its own predictions included.
    """
    complete = seeds.where(~F.exists("seed", lambda x: x.isNull()))
    known = complete.join(F.broadcast(model.select("intercept", "weights")))

    def further(values: Column, _: Column) -> Column:
        latest = F.slice(values, -time_step, time_step)
        return F.concat(values, F.array(_predicted(latest, F.col("intercept"), F.col("weights"))))

    rolled = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("seed"), further)
    steps = known.select("symbol", "last_date", "data_min", "data_max", F.posexplode(
        F.slice(rolled, -horizon, horizon)).alias("place", "prediction"))
    step = F.col("place") + 1
    return steps.select(
        "symbol", step.alias("step"), F.date_add("last_date", step).alias("date"),
        unscale_value(F.col("prediction"), F.col("data_min"), F.col("data_max")).alias("predicted_close"))
