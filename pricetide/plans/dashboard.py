"""Dashboard jobs over the daily history: anomaly flags and the 14-day trend forecast.

Each job takes a session and the folder holding the input tables. The ``*_SQL``
constants state in plain SQL what the job returns; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import bar_payloads
from pricetide.operators import dashboard
from pricetide.plans.messages import BAR_PAYLOAD_SQL
from pricetide.plans.tables import bar_messages, bars, with_bars


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes flagged by z-score against the 30 preceding bars (threshold 3)."""
    return dashboard.price_anomalies(bars(spark, tables_dir))


PRICE_ANOMALIES_SQL = with_bars(
    """
framed AS (
  SELECT symbol, date, close,
         count(*) OVER w AS rows_before, count(close) OVER w AS vals,
         avg(close) OVER w AS mean, stddev_samp(close) OVER w AS std
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT symbol, date, close,
         CASE WHEN rows_before >= 30 AND vals >= 2 AND std <> 0 THEN (close - mean) / std END AS z
  FROM framed WHERE close IS NOT NULL
)
SELECT symbol, date, close, z, coalesce(abs(z) > 3.0, false) AS is_anomaly FROM scored
"""
)


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend over the last 90 closes, projected 14 days with a residual band."""
    return dashboard.trend_forecast(bars(spark, tables_dir))


# The trend fit and its 14 steps, as CTEs ending in ``trend``.
TREND_SQL = """
recent AS (
  SELECT * FROM (
    SELECT symbol, date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r
    FROM bars WHERE close IS NOT NULL)
  WHERE r <= 90
),
pts AS (
  SELECT symbol, date, close, min(date) OVER (PARTITION BY symbol) AS start,
         CAST(date - min(date) OVER (PARTITION BY symbol) AS DOUBLE) AS x
  FROM recent
),
fit AS (
  SELECT symbol, count(*) AS m, min(start) AS start, max(date) AS last,
         regr_slope(close, x) AS b, regr_intercept(close, x) AS a,
         sqrt(greatest(regr_syy(close, x) - regr_sxy(close, x) * regr_sxy(close, x)
                       / regr_sxx(close, x), 0) / (count(*) - 2)) AS s
  FROM pts GROUP BY symbol HAVING count(*) >= 3
),
steps AS (
  SELECT symbol, CAST(k AS INTEGER) AS step, CAST(last + CAST(k AS INTEGER) AS DATE) AS date,
         a + b * CAST((last + CAST(k AS INTEGER)) - start AS DOUBLE) AS prediction, s
  FROM fit CROSS JOIN range(1, 15) AS g(k)
),
trend AS (
  SELECT symbol, step, date, prediction, prediction - 2 * s AS lower, prediction + 2 * s AS upper
  FROM steps
)
"""

TREND_FORECAST_SQL = with_bars(TREND_SQL + "SELECT * FROM trend")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-day trend forecast from the landed history, scored against the closes
    that the bar feed later delivered for the forecast days."""
    forecast = dashboard.trend_forecast(bars(spark, tables_dir))
    arrived = bar_payloads.latest_feed_bars(bar_messages(spark, tables_dir))
    return dashboard.forecast_backtest(forecast, arrived)


FORECAST_BACKTEST_SQL = with_bars(
    TREND_SQL + ",\n" + BAR_PAYLOAD_SQL.strip()
    + """,
arrived AS (
  SELECT symbol, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY published_at DESC, kafka_partition DESC,
                                          kafka_offset DESC) AS rn
    FROM bp WHERE status = 'ok' AND date IS NOT NULL)
  WHERE rn = 1 AND close IS NOT NULL
)
SELECT t.symbol, t.step, t.date, t.prediction, t.lower, t.upper, a.close AS actual_close,
       a.close - t.prediction AS error, a.close BETWEEN t.lower AND t.upper AS inside_band
FROM trend t JOIN arrived a USING (symbol, date)
"""
)


def forecast_accuracy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and band of the 14-day trend forecast at each step, had it been made on
    every day of every series' history."""
    return dashboard.trend_accuracy(bars(spark, tables_dir))


FORECAST_ACCURACY_HISTORY_SQL = with_bars(
    """
closes AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS r
  FROM bars WHERE close IS NOT NULL
),
fits AS (
  SELECT o.symbol, o.date, any_value(o.close) AS last_close, count(*) AS m,
         regr_slope(p.close, p.date - o.date) AS b, regr_intercept(p.close, p.date - o.date) AS a,
         regr_syy(p.close, p.date - o.date) AS syy, regr_sxy(p.close, p.date - o.date) AS sxy
  FROM closes o JOIN closes p ON p.symbol = o.symbol AND p.r BETWEEN o.r - 89 AND o.r
  GROUP BY o.symbol, o.date HAVING count(*) >= 3
),
errors AS (
  SELECT f.symbol, CAST(c.date - f.date AS INTEGER) AS step, c.close, abs(c.close - f.last_close) AS naive,
         abs(c.close - (a + b * (c.date - f.date))) AS e, sqrt(greatest(syy - b * sxy, 0) / (m - 2)) AS s
  FROM fits f JOIN closes c ON c.symbol = f.symbol AND c.date - f.date BETWEEN 1 AND 14
),
settled AS (SELECT *, CASE WHEN e < 1e-9 * abs(close) THEN 0 ELSE e END AS error FROM errors)
SELECT symbol, step, count(*) AS n, avg(error) AS mae, avg(naive) AS naive_mae,
       avg(CASE WHEN error <= 2 * s THEN 1.0 ELSE 0.0 END) AS in_band
FROM settled GROUP BY ALL
"""
)
