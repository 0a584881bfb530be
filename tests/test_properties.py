import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import assert_rows_match

from pricetide.functions import scaling
from pricetide.operators import dashboard, profile, windows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
prices = st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False))
bar_rows = st.lists(
    st.tuples(
        st.sampled_from(["A-USD", "B-USD", "C-USD"]),
        st.dates(min_value=dt.date(2014, 1, 1), max_value=dt.date(2023, 12, 31)),
        prices, prices, prices, prices, prices, prices,
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)
BAR_DDL = ("symbol string, date date, open double, high double, low double, close double, "
           "adj_close double, volume double")


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_scaling_inverts(spark, values):
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)], "symbol string, idx long, close double")
    fit = scaling.minmax_fit(df)
    scaled = scaling.minmax_scale(df, fit)
    back = scaling.minmax_inverse(scaled, {"scaled": "back"}).collect()
    for r in back:
        assert 0.0 <= r.scaled <= 1.0
        assert math.isclose(r.back, r.close, rel_tol=1e-9, abs_tol=1e-6)


def _expected_windows(n, k=15):
    t = math.floor(0.6 * n)
    return max(0, t - k - 1) + max(0, (n - t) - k - 1)


def test_window_counts_follow_the_split_arithmetic(spark):
    lengths = list(range(0, 90)) + [375, 400]
    rows = [
        (f"S{n:03d}", dt.date(2022, 1, 1) + dt.timedelta(days=i), 1.0 + (i * 7919 % 13))
        for n in lengths
        for i in range(n)
    ]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    counts = {r.symbol: r["count"] for r in windows.sliding_windows(windows.modelling_series(bars, after=None))
              .groupBy("symbol").count().collect()}
    for n in lengths:
        assert counts.get(f"S{n:03d}", 0) == _expected_windows(n), n


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_DDL)


@SETTINGS
@given(rows=bar_rows, parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    one = _bars(spark, rows).coalesce(1)
    many = _bars(spark, rows).repartition(parts)
    for op in [
        lambda b: windows.sliding_windows(windows.modelling_series(b, after=None), time_step=2),
        lambda b: dashboard.price_anomalies(b, lookback=3),
        lambda b: profile.describe_numeric(b),
    ]:
        a, b = op(one), op(many)
        # Partial sums merge in a different order, so means may differ in the last bits.
        assert_rows_match(a.columns, a.collect(), b.columns, b.collect(), rtol=1e-9, atol=1e-6)


@SETTINGS
@given(rows=bar_rows)
def test_one_series_never_affects_another(spark, rows):
    every = _bars(spark, rows)
    alone = every.where("symbol = 'A-USD'")
    for op in [
        lambda b: windows.forecast_seed(windows.modelling_series(b, after=None), time_step=3),
        lambda b: dashboard.trend_forecast(b, horizon=2, lookback=5),
        lambda b: profile.null_audit(b),
    ]:
        mixed, single = op(every).where("symbol = 'A-USD'"), op(alone)
        assert_rows_match(mixed.columns, mixed.collect(), single.columns, single.collect(), rtol=1e-9, atol=1e-6)
