"""Forecasting jobs: per-series model fitting, its loss history and the whole pipeline.

The pipeline writes each stage as a table under one run folder (scaler, series,
windows, models, loss history, predictions, metrics, overlay, forecast, status).
Later stages read the written tables, so a lost executor never triggers a refit and
each stage is computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import bar_payloads, scaling
from pricetide.operators import forecast_views, lstm, metrics, shared_model, windows
from pricetide.plans.modelling import modelling_series, write_training_tables
from pricetide.plans.tables import bar_messages, bars, write_table
from pricetide.workspace import run_folder

MODEL_COLUMNS = [
    "symbol", "status", "units", "time_step", "kernel", "recurrent", "bias", "dense",
    "dense_bias", "loss", "val_loss",
]


def fit_models(spark: SparkSession, tables_dir: str, folder: str, **fit_args) -> dict[str, DataFrame]:
    """Prepares the training tables and writes one fitted model row per symbol."""
    tables = write_training_tables(modelling_series(spark, tables_dir), folder)
    models = lstm.lstm_fit(tables["windows"], series_keys=tables["series"], **fit_args)
    tables["models"] = write_table(models.select(*MODEL_COLUMNS), f"{folder}/models")
    return tables


def lstm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models table: one LSTM (10 units, 200 epochs) per symbol with its status."""
    return fit_models(spark, tables_dir, run_folder(spark, "lstm_fit"))["models"]


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation loss per epoch of every fitted symbol model."""
    folder = run_folder(spark, "loss_history")
    models = fit_models(spark, tables_dir, folder)["models"]
    return write_table(lstm.loss_history(models), f"{folder}/loss_history")


def run_forecast_pipeline(spark: SparkSession, tables_dir: str, folder: str, horizon: int = 7,
                          **fit_args) -> dict[str, DataFrame]:
    """Select, scale, split, window, fit, predict, score, overlay and forecast."""
    t = fit_models(spark, tables_dir, folder, **fit_args)
    models, series, scaler = t["models"], t["series"], t["scaler"]
    t["loss_history"] = write_table(lstm.loss_history(models), f"{folder}/loss_history")
    predicted = lstm.with_predicted_close(lstm.lstm_predict(t["windows"], models), scaler)
    t["predictions"] = write_table(predicted, f"{folder}/predictions")
    # Metrics are reported in price units: labels are unscaled like the predictions.
    price_units = scaling.minmax_inverse(
        t["predictions"].join(scaler, "symbol"), {"label": "label"}
    ).select("symbol", "split", "label", F.col("predicted_close").alias("prediction"))
    t["metrics"] = write_table(metrics.regression_metrics(price_units), f"{folder}/metrics")
    t["overlay"] = write_table(
        forecast_views.prediction_overlay(series, t["predictions"]), f"{folder}/overlay"
    )
    seeds = windows.forecast_seed(series)
    t["forecast"] = write_table(
        lstm.recursive_forecast(seeds, models, horizon=horizon), f"{folder}/forecast"
    )
    has_forecast = t["forecast"].select("symbol").distinct().withColumn("_f", F.lit(True))
    t["status"] = write_table(
        models.select("symbol", "status")
        .join(has_forecast, "symbol", "left")
        .select(
            "symbol",
            F.when((F.col("status") == "ok") & F.col("_f").isNull(), F.lit("incomplete_seed"))
            .otherwise(F.col("status"))
            .alias("status"),
        ),
        f"{folder}/status",
    )
    return t


def lstm_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole forecasting job; returns the seven-day forecast in price units."""
    t = run_forecast_pipeline(spark, tables_dir, run_folder(spark, "lstm_forecast_job"))
    return t["forecast"].select("symbol", "step", "date", "predicted_close")


def lstm_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day LSTM forecast from the landed history next to the closes that the
    bar feed later delivered for those days; the whole pipeline's tables are written."""
    t = run_forecast_pipeline(spark, tables_dir, run_folder(spark, "lstm_backtest"))
    arrived = bar_payloads.latest_feed_bars(bar_messages(spark, tables_dir)).where(
        F.col("close").isNotNull()
    )
    both = t["forecast"].join(arrived.select("symbol", "date", "close"), ["symbol", "date"], "inner")
    return both.select(
        "symbol", "step", "date", "predicted_close",
        F.col("close").alias("actual_close"),
        (F.col("close") - F.col("predicted_close")).alias("error"),
    )


def forecast_with_stored_models(
    spark: SparkSession, tables_dir: str, model_folder: str, since, target: str, horizon: int = 7
) -> DataFrame:
    """The daily forecasting run: nothing is trained and no scaler is fitted again.

    Reads the ``models`` and ``scaler`` tables that :func:`fit_models` left in
    ``model_folder``, predicts every day after ``since`` from the closes before it, and
    then the ``horizon`` days after each series' last bar. The result replaces ``target``.
    """
    models = spark.read.parquet(f"{model_folder}/models")
    scaler = spark.read.parquet(f"{model_folder}/scaler")
    inputs = write_table(lstm.inputs_since(bars(spark, tables_dir), scaler, since), f"{target}/inputs")
    new_days = inputs.where((F.col("date") > F.lit(since).cast("date")) & F.col("features").isNotNull())
    scored = lstm.lstm_predict(
        new_days.withColumn("split", F.lit("new")).withColumn("label", F.col("close")), models
    )
    past = lstm.with_predicted_close(scored, scaler).select(
        "symbol", "date", F.lit(False).alias("is_forecast"), F.col("label").alias("close"), "predicted_close"
    )
    seeds = inputs.where(F.col("seed").isNotNull()).withColumnsRenamed({"idx": "last_idx", "date": "last_date"})
    ahead = lstm.recursive_forecast(seeds, models, horizon=horizon).select(
        "symbol", "date", F.lit(True).alias("is_forecast"), F.lit(None).cast("double").alias("close"),
        "predicted_close",
    )
    return write_table(past.unionByName(ahead), f"{target}/forecast")


def run_shared_model(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """Fits one model on the windows of all series, scores it and forecasts seven days.

    Writes the scalers, the model, the seven metrics per series and split, and the forecast.
    """
    t = write_training_tables(modelling_series(spark, tables_dir), folder)
    t["model"] = write_table(shared_model.fit_shared_model(t["windows"].where("split = 'train'")), f"{folder}/model")
    scored = shared_model.predict_windows(t["windows"].drop("data_min", "data_max"), t["model"]).join(t["scaler"], "symbol")
    price_units = scaling.minmax_inverse(scored, ["label", "prediction"])
    t["metrics"] = write_table(metrics.regression_metrics(price_units), f"{folder}/metrics")
    ahead = shared_model.forecast_series(windows.forecast_seed(t["series"]), t["model"])
    t["forecast"] = write_table(ahead, f"{folder}/forecast")
    return t


def shared_model_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven days for every series, newly listed ones included, from one model for all."""
    return run_shared_model(spark, tables_dir, run_folder(spark, "shared_model_forecast_job"))["forecast"]
