"""Profiling and slicing jobs over the landed daily history.

Each job takes a session and the folder holding the input tables. The ``*_SQL``
constants state in plain SQL what the job returns; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import profile, series
from pricetide.plans.tables import BARS_SQL, bars, landed_bars, table_path, with_bars
from pricetide.schemas import BAR_COLUMNS
from pricetide.sources.landed import history_scan as scan_history
from pricetide.sources.landed import latest_bars


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of every symbol from 2014-09-17 up to, not including, 2023-01-10."""
    return scan_history(spark, table_path(tables_dir, "daily_bars"))


HISTORY_SCAN_SQL = with_bars(
    """
SELECT * FROM bars WHERE date >= DATE '2014-09-17' AND date < DATE '2023-01-10'
"""
)


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of 2022: from 2022-01-01 up to, not including, 2023-01-01."""
    return series.date_range_filter(
        bars(spark, tables_dir), dt.date(2022, 1, 1), dt.date(2023, 1, 1)
    ).select(*BAR_COLUMNS)


DATE_RANGE_FILTER_SQL = with_bars(
    "SELECT * FROM bars WHERE date >= DATE '2022-01-01' AND date < DATE '2023-01-01'"
)


def ohlc_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close per symbol and day."""
    return series.ohlc_series(bars(spark, tables_dir))


OHLC_SERIES_SQL = with_bars("SELECT symbol, date, open, high, low, close FROM bars")


def close_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and close per symbol after 2021-12-31, the modelling period."""
    return series.close_series(bars(spark, tables_dir))


CLOSE_SERIES_SQL = with_bars(
    "SELECT symbol, date, close FROM bars WHERE date > DATE '2021-12-31'"
)


def rows_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at 0-based positions 0, 5 and 100 of each series."""
    picked = series.rows_by_position(bars(spark, tables_dir), [0, 5, 100])
    return picked.select("symbol", "position", "date", "close")


ROWS_BY_POSITION_SQL = with_bars(
    """
SELECT symbol, position, date, close FROM (
  SELECT symbol, date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS position
  FROM bars)
WHERE position IN (0, 5, 100)
"""
)


def series_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest bars of each series."""
    return series.series_head(bars(spark, tables_dir), n=5)


SERIES_HEAD_SQL = with_bars(
    """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS rank
  FROM bars)
WHERE rank <= 5
"""
)


def series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest bars of each series."""
    return series.series_tail(bars(spark, tables_dir), n=5)


SERIES_TAIL_SQL = with_bars(
    """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank
  FROM bars)
WHERE rank <= 5
"""
)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing calendar days inside each symbol's history."""
    return series.series_gaps(bars(spark, tables_dir).select("symbol", "date"))


SERIES_GAPS_SQL = with_bars(
    """
steps AS (
  SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bars
)
SELECT symbol, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM steps WHERE date - prev > 1
"""
)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the landed bar table."""
    return profile.table_shape(landed_bars(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM daily_bars"


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and present-value count of each landed column."""
    return profile.column_info(landed_bars(spark, tables_dir))


def _present(col: str, double: bool) -> str:
    if double:
        return f"count(*) FILTER (WHERE {col} IS NOT NULL AND lower(CAST({col} AS VARCHAR)) NOT IN ('nan', '-nan'))"
    return f"count({col})"


_LANDED = [
    ("symbol", "string", False),
    ("date", "date", False),
    ("open", "double", True),
    ("high", "double", True),
    ("low", "double", True),
    ("close", "double", True),
    ("adj_close", "double", True),
    ("volume", "double", True),
    ("source_file", "string", False),
]

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS name, '{kind}' AS data_type, "
    f"{_present(name, double)} AS non_null FROM daily_bars"
    for i, (name, kind, double) in enumerate(_LANDED)
)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-symbol summary of the six numeric bar columns."""
    return profile.describe_numeric(bars(spark, tables_dir))


DESCRIBE_NUMERIC_SQL = with_bars(
    "\nUNION ALL\n".join(
        f"""SELECT symbol, '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM bars GROUP BY symbol"""
        for c in ["open", "high", "low", "close", "adj_close", "volume"]
    )
)


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol summary with sketch quartiles, for very many long series."""
    return profile.describe_numeric_approx(bars(spark, tables_dir))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per symbol over the landed rows, repeats counted each time."""
    return profile.null_audit(landed_bars(spark, tables_dir))


def _missing(col: str, double: bool) -> str:
    if double:
        return f"count(*) FILTER (WHERE {col} IS NULL OR lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))"
    return f"count(*) FILTER (WHERE {col} IS NULL)"


NULL_AUDIT_SQL = f"""
SELECT symbol, missing_cells, missing_cells > 0 AS has_missing FROM (
  SELECT symbol, {' + '.join(_missing(n, d) for n, _, d in _LANDED)} AS missing_cells
  FROM daily_bars GROUP BY symbol)
"""


def date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last bar date per symbol."""
    return profile.date_span(bars(spark, tables_dir))


DATE_SPAN_SQL = with_bars(
    "SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol"
)


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per symbol: landed rows, bars, span, gaps and modelling rows."""
    canonical = latest_bars(landed_bars(spark, tables_dir), count_copies=True)
    return profile.series_profile(canonical)


SERIES_PROFILE_SQL = (
    "WITH "
    + BARS_SQL.strip()
    + f""",
raw AS (SELECT symbol, count(*) AS raw_rows FROM daily_bars GROUP BY symbol),
prof AS (
  SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         {' + '.join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in BAR_COLUMNS)} AS missing_cells,
         count(*) FILTER (WHERE date > DATE '2021-12-31') AS modelling_rows
  FROM bars GROUP BY symbol)
SELECT p.symbol, r.raw_rows, p.bars, p.first_date, p.last_date, p.null_close,
       p.missing_cells, p.modelling_rows
FROM prof p JOIN raw r USING (symbol)
"""
)
