"""Exploration jobs over the landed daily history: profiles and calendar summaries.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. The ``*_SQL`` constants state in plain SQL what the job returns, over the
same tables registered as views; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import calendar
from pricetide.plans.tables import bars, with_bars, write_table
from pricetide.workspace import run_folder


def monthly_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean open and close per series, year and month, twelve months per year."""
    return calendar.monthly_open_close(bars(spark, tables_dir))


_YEAR_GRID_SQL = """
years AS (SELECT DISTINCT symbol, CAST(year(date) AS INTEGER) AS year FROM bars),
grid AS (
  SELECT y.symbol, y.year, CAST(g.month AS INTEGER) AS month,
         monthname(make_date(2000, CAST(g.month AS INTEGER), 1)) AS month_name
  FROM years y CROSS JOIN range(1, 13) AS g(month)
),
"""

MONTHLY_OPEN_CLOSE_SQL = with_bars(
    _YEAR_GRID_SQL
    + """
m AS (
  SELECT symbol, year(date) AS year, month(date) AS month,
         avg(open) AS mean_open, avg(close) AS mean_close
  FROM bars GROUP BY ALL
)
SELECT g.symbol, g.year, g.month, g.month_name, m.mean_open, m.mean_close
FROM grid g LEFT JOIN m USING (symbol, year, month)
"""
)


def monthly_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest high and lowest low per series, year and month."""
    return calendar.monthly_high_low(bars(spark, tables_dir))


MONTHLY_HIGH_LOW_SQL = with_bars(
    _YEAR_GRID_SQL
    + """
m AS (
  SELECT symbol, year(date) AS year, month(date) AS month,
         max(high) AS max_high, min(low) AS min_low
  FROM bars GROUP BY ALL
)
SELECT g.symbol, g.year, g.month, g.month_name, m.max_high, m.min_low
FROM grid g LEFT JOIN m USING (symbol, year, month)
"""
)


def yearly_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All years' monthly open/close means and high/low, written as a report table."""
    report = calendar.yearly_month_report(bars(spark, tables_dir))
    return write_table(report, run_folder(spark, "yearly_month_report"), partition_by=["year"])


YEARLY_MONTH_REPORT_SQL = with_bars(
    _YEAR_GRID_SQL
    + """
m AS (
  SELECT symbol, year(date) AS year, month(date) AS month,
         avg(open) AS mean_open, avg(close) AS mean_close,
         max(high) AS max_high, min(low) AS min_low
  FROM bars GROUP BY ALL
)
SELECT g.symbol, g.year, g.month, g.month_name,
       m.mean_open, m.mean_close, m.max_high, m.min_low
FROM grid g LEFT JOIN m USING (symbol, year, month)
"""
)


def month_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars per series and month on a full twelve-month grid of each year."""
    counts = calendar.monthly_day_counts(bars(spark, tables_dir))
    return calendar.month_reindex(counts.drop("month_name"), keys=["symbol", "year"])


MONTH_REINDEX_SQL = with_bars(
    _YEAR_GRID_SQL
    + """
m AS (SELECT symbol, year(date) AS year, month(date) AS month, count(*) AS days
      FROM bars GROUP BY ALL)
SELECT g.symbol, g.year, g.month, g.month_name, m.days
FROM grid g LEFT JOIN m USING (symbol, year, month)
"""
)


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month number and full month name of every bar."""
    return calendar.month_label(bars(spark, tables_dir).select("symbol", "date"))


MONTH_LABEL_SQL = with_bars(
    """
SELECT symbol, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name
FROM bars
"""
)


def seasonal_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean open and close per calendar month pooled over 2014-09-17..2022-12-30."""
    return calendar.seasonal_open_close(bars(spark, tables_dir))


SEASONAL_OPEN_CLOSE_SQL = with_bars(
    """
period AS (SELECT * FROM bars WHERE date BETWEEN DATE '2014-09-17' AND DATE '2022-12-30'),
syms AS (SELECT DISTINCT symbol FROM period),
m AS (SELECT symbol, month(date) AS month, avg(open) AS mean_open, avg(close) AS mean_close
      FROM period GROUP BY ALL)
SELECT s.symbol, CAST(g.month AS INTEGER) AS month,
       monthname(make_date(2000, CAST(g.month AS INTEGER), 1)) AS month_name,
       m.mean_open, m.mean_close
FROM syms s CROSS JOIN range(1, 13) AS g(month)
LEFT JOIN m ON m.symbol = s.symbol AND m.month = g.month
"""
)


def time_bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min, max, first and last close per series and calendar month."""
    return calendar.time_bucket_summary(bars(spark, tables_dir), interval="month")


TIME_BUCKET_SUMMARY_SQL = with_bars(
    """
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS bucket_start,
       count(close) AS n, avg(close) AS mean_close, min(close) AS min_close,
       max(close) AS max_close,
       arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS last_close
FROM bars GROUP BY ALL
"""
)
