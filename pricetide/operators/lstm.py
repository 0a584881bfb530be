"""Per-series LSTM forecasting as Spark jobs: fit, score, forecast, loss history.

Parallelism comes from the number of series: each series is one group, fitted in a
Python worker from its own windows (at most one window per day of its modelling
period, so a group is bounded by the calendar, never by the table size). Models
are plain rows of weight arrays. Fitting is expensive, so callers write the model
table once and score and forecast from the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.scaling import scale_value, unscale_value
from pricetide.operators import lstm_cell

# Workers receive the NumPy model code with the task, so they need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(lstm_cell)

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("time_step", T.IntegerType()),
    T.StructField("kernel", T.ArrayType(T.DoubleType())),
    T.StructField("recurrent", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("dense", T.ArrayType(T.DoubleType())),
    T.StructField("dense_bias", T.DoubleType()),
    T.StructField("loss", T.ArrayType(T.DoubleType())),
    T.StructField("val_loss", T.ArrayType(T.DoubleType())),
]


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def lstm_fit(
    windows: DataFrame,
    series_keys: DataFrame | None = None,
    units: int = 10,
    epochs: int = 200,
    batch_size: int = 32,
    learning_rate: float = 0.001,
    seed: int = 0,
    time_step: int = 15,
    keys: Sequence[str] = ("symbol",),
    series_per_fit: int = 64,
) -> DataFrame:
    """One model row per series, trained on its train windows, validated on its test
    windows.

    ``series_keys`` lists every series that must get a row; a series without a train
    or a test window gets status 'too_short' and null arrays, and a fit whose loss
    stops being finite gets 'diverged'. Seeds derive from ``seed`` and the series
    key, so a retried task reproduces the same weights, and a series gets the same
    weights whichever other series share its task.
    """
    w = windows.select(*keys, "split", "idx", "features", "label")
    if series_keys is not None:
        marker = series_keys.select(*keys).distinct().select(
            *keys,
            F.lit(None).cast("string").alias("split"),
            F.lit(None).cast("bigint").alias("idx"),
            F.lit(None).cast("array<double>").alias("features"),
            F.lit(None).cast("double").alias("label"),
        )
        w = w.unionByName(marker)
    schema = T.StructType(_key_fields(windows, keys) + MODEL_FIELDS)
    fit = lstm_cell.fit_partitions(
        list(keys), time_step, units, epochs, batch_size, learning_rate, seed, series_per_fit
    )
    # Each fit costs seconds of CPU while its input is tiny, so adaptive execution would
    # coalesce the shuffle into a few partitions and fit the series one after another.
    # An explicit partition count keeps every core busy; within a task, the series of
    # the partition are fitted together in bounded chunks.
    spread = w.repartition(training_partitions(windows.sparkSession), *keys)
    ordered = spread.sortWithinPartitions(*keys, "split", "idx")
    return ordered.mapInPandas(fit, schema)


def training_partitions(spark, per_core: int = 2) -> int:
    """Partitions for per-series fitting: a few per core, so that the scheduler can
    even out hash buckets that drew more series than others."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return per_core * max(shuffle, spark.sparkContext.defaultParallelism)


def loss_history(models: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Training and validation loss per 0-based epoch for every fitted ('ok') model."""
    return models.where(F.col("status") == "ok").select(
        *keys,
        F.posexplode(F.arrays_zip("loss", "val_loss")).alias("epoch", "_l"),
    ).select(
        *keys,
        F.col("epoch").cast("int"),
        F.col("_l.loss").alias("loss"),
        F.col("_l.val_loss").alias("val_loss"),
    )


def lstm_predict(windows: DataFrame, models: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """One-step prediction (scaled) for every window of every series with an 'ok' model.

    Windows and models are co-grouped by series, so each model row meets only its
    own windows instead of being copied onto every window.
    """
    w = windows.select(*keys, "split", "idx", "date", "features", "label")
    m = models.where(F.col("status") == "ok")
    schema = T.StructType(
        _key_fields(windows, keys)
        + [
            T.StructField("split", T.StringType()),
            T.StructField("idx", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("prediction", T.DoubleType()),
        ]
    )
    score = lstm_cell.predict_group(list(keys))
    return w.groupBy(*keys).cogroup(m.groupBy(*keys)).applyInPandas(score, schema)


def with_predicted_close(predictions: DataFrame, scaler: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Adds ``predicted_close``: the scaled prediction mapped back to price units."""
    p = predictions.join(scaler.select(*keys, "data_min", "data_max"), list(keys), "inner")
    return p.withColumn(
        "predicted_close", unscale_value(F.col("prediction"), F.col("data_min"), F.col("data_max"))
    ).drop("data_min", "data_max")


def recursive_forecast(
    seeds: DataFrame, models: DataFrame, horizon: int = 7, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Multi-step forecast per series: predict, append, drop the oldest input, repeat.

    ``seeds`` carries the last inputs (``seed``), ``last_idx``, ``last_date`` and the
    scaler; only complete seeds (no null) of series with an 'ok' model are rolled.
    Step k is dated ``last_date + k`` days.
    """
    complete = seeds.where(~F.exists("seed", lambda x: x.isNull()))
    m = models.where(F.col("status") == "ok").select(
        *keys, "units", "kernel", "recurrent", "bias", "dense", "dense_bias"
    )
    joined = complete.select(*keys, "last_idx", "last_date", "seed", "data_min", "data_max").join(
        m, list(keys), "inner"
    )
    out_schema = T.StructType(
        _key_fields(seeds, keys)
        + [
            T.StructField("last_idx", T.LongType()),
            T.StructField("last_date", T.DateType()),
            T.StructField("data_min", T.DoubleType()),
            T.StructField("data_max", T.DoubleType()),
            T.StructField("predictions", T.ArrayType(T.DoubleType())),
        ]
    )
    rolled = joined.mapInPandas(lstm_cell.forecast_batches(horizon), out_schema)
    steps = rolled.select(
        *keys, "last_idx", "last_date", "data_min", "data_max",
        F.posexplode("predictions").alias("_pos", "prediction"),
    )
    return steps.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("step"),
        F.date_add("last_date", (F.col("_pos") + 1).cast("int")).alias("date"),
        "prediction",
        unscale_value(F.col("prediction"), F.col("data_min"), F.col("data_max")).alias(
            "predicted_close"
        ),
        "last_idx",
    )


def inputs_since(
    bars: DataFrame, scaler: DataFrame, since, time_step: int = 15, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """What a stored model needs to go on: the windows of the days after ``since``, and the
    latest closes of each series.

    ``features`` holds the ``time_step`` scaled closes before the row and ``seed`` those up
    to the row, set on a series' last row only. Either is null where a close is missing.
    The scaler is taken as stored, so values beyond its range leave [0, 1].
    """
    series = Window.partitionBy(*keys).orderBy("date")
    before = F.collect_list("close").over(series.rowsBetween(-time_step, -1))
    latest = F.collect_list("close").over(series.rowsBetween(1 - time_step, 0))
    rows = bars.select(
        *keys, "date", "close",
        (F.row_number().over(series) - 1).cast("bigint").alias("idx"),
        before.alias("features"),
        F.when(F.lead("date").over(series).isNull(), latest).alias("seed"),
    ).where((F.col("date") > F.lit(since).cast("date")) | F.col("seed").isNotNull())
    known = rows.join(scaler.select(*keys, "data_min", "data_max"), list(keys), "inner")

    def scaled(name):
        values = F.transform(name, lambda x: scale_value(x, F.col("data_min"), F.col("data_max")))
        return F.when(F.size(name) == time_step, values)

    return known.withColumns({"features": scaled("features"), "seed": scaled("seed")})
