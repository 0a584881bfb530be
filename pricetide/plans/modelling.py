"""Jobs that prepare the modelling period for the per-series forecaster.

Each job takes a session and the folder holding the input tables. The ``*_SQL``
constants state in plain SQL what the job returns; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import scaling
from pricetide.operators import windows
from pricetide.plans.tables import bars, with_bars, write_table
from pricetide.workspace import run_folder


def modelling_series(spark: SparkSession, tables_dir: str, fit_on: str = "all") -> DataFrame:
    """The scaled, split modelling series of every symbol (after 2021-12-31)."""
    return windows.modelling_series(bars(spark, tables_dir), fit_on=fit_on)


# The modelling series in SQL: positions, size, split, scaler and scaled close.
SERIES_SQL = """
numbered AS (
  SELECT symbol, date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx,
         count(*) OVER (PARTITION BY symbol) AS n,
         min(close) OVER (PARTITION BY symbol) AS data_min,
         max(close) OVER (PARTITION BY symbol) AS data_max
  FROM bars WHERE date > DATE '2021-12-31'
),
series AS (
  SELECT *, CASE WHEN idx < floor(n * 0.6) THEN 'train' ELSE 'test' END AS split,
         (close - data_min)
           / CASE WHEN data_max - data_min = 0 THEN 1.0 ELSE data_max - data_min END AS scaled
  FROM numbered
)
"""

# Sliding windows of 15 values within each split, labels at split positions 15..m-2.
WINDOWS_SQL = """
framed AS (
  SELECT *,
         row_number() OVER (PARTITION BY symbol, split ORDER BY idx) - 1 AS j,
         count(*) OVER (PARTITION BY symbol, split) AS m,
         list(scaled) OVER (PARTITION BY symbol, split ORDER BY idx
                            ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS features,
         count(scaled) OVER (PARTITION BY symbol, split ORDER BY idx
                             ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS present
  FROM series
),
windows AS (
  SELECT symbol, split, idx, date, features, scaled AS label, data_min, data_max
  FROM framed WHERE j >= 15 AND j <= m - 2 AND present = 15 AND scaled IS NOT NULL
)
"""


def minmax_fit(spark: SparkSession, tables_dir: str, fit_on: str = "all") -> DataFrame:
    """Per-symbol min and max close over the modelling period (all rows by default)."""
    s = modelling_series(spark, tables_dir)
    if fit_on == "train":
        s = s.where(F.col("split") == "train")
    return scaling.minmax_fit(s)


MINMAX_FIT_SQL = with_bars(
    SERIES_SQL
    + """
SELECT symbol, min(close) AS data_min, max(close) AS data_max
FROM series WHERE close IS NOT NULL GROUP BY symbol
"""
)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's modelling closes scaled into [0, 1] by its own fit."""
    return modelling_series(spark, tables_dir).select("symbol", "date", "idx", "close", "scaled")


MINMAX_SCALE_SQL = with_bars(
    SERIES_SQL + "SELECT symbol, date, idx, close, scaled FROM series"
)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 60% of each symbol's modelling rows train, the rest test."""
    return windows.chronological_split(modelling_series(spark, tables_dir))


CHRONOLOGICAL_SPLIT_SQL = with_bars(
    SERIES_SQL + "SELECT symbol, date, idx, n, split FROM series"
)


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-value training windows per symbol and split."""
    w = windows.sliding_windows(modelling_series(spark, tables_dir))
    return w.select("symbol", "split", "idx", "date", "features", "label")


SLIDING_WINDOWS_SQL = with_bars(
    SERIES_SQL + ",\n" + WINDOWS_SQL
    + "SELECT symbol, split, idx, date, features, label FROM windows"
)


def forecast_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fifteen scaled values of each symbol, oldest first."""
    seed = windows.forecast_seed(modelling_series(spark, tables_dir))
    return seed.select("symbol", "last_idx", "last_date", "seed")


FORECAST_SEED_SQL = with_bars(
    SERIES_SQL
    + """,
tails AS (
  SELECT *, list(scaled) OVER (PARTITION BY symbol ORDER BY idx
                               ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS seed
  FROM series
)
SELECT symbol, idx AS last_idx, date AS last_date, seed
FROM tails WHERE idx = n - 1 AND n >= 15
"""
)


def scaled_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the scaler, scaled series and windows tables; returns the windows table.

    The series is computed once and written; the scaler and the windows are read from
    that table, so neither recomputes the de-duplication or the series windows.
    """
    folder = run_folder(spark, "scaled_training_windows")
    return write_training_tables(modelling_series(spark, tables_dir), folder)["windows"]


def write_training_tables(series: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Writes ``series``, ``scaler`` and ``windows`` tables under ``folder``."""
    written = write_table(series, f"{folder}/series")
    scaler = written.select("symbol", "data_min", "data_max").where(
        F.col("data_min").isNotNull()
    ).dropDuplicates(["symbol"])
    return {
        "series": written,
        "scaler": write_table(scaler, f"{folder}/scaler"),
        "windows": write_table(windows.sliding_windows(written), f"{folder}/windows"),
    }


SCALED_TRAINING_WINDOWS_SQL = with_bars(
    SERIES_SQL + ",\n" + WINDOWS_SQL + "SELECT * FROM windows"
)
