import datetime as dt
import math

import pytest
from support import assert_matches_sql, plan_text, tables_dir

from pricetide.operators import profile, series
from pricetide.plans import profiling

CASES = [
    (profiling.history_scan, profiling.HISTORY_SCAN_SQL, ["symbol", "date"]),
    (profiling.date_range_filter, profiling.DATE_RANGE_FILTER_SQL, ["symbol", "date"]),
    (profiling.ohlc_series, profiling.OHLC_SERIES_SQL, ["symbol", "date"]),
    (profiling.close_series, profiling.CLOSE_SERIES_SQL, ["symbol", "date"]),
    (profiling.rows_by_position, profiling.ROWS_BY_POSITION_SQL, ["symbol", "position"]),
    (profiling.series_head, profiling.SERIES_HEAD_SQL, ["symbol", "rank"]),
    (profiling.series_tail, profiling.SERIES_TAIL_SQL, ["symbol", "rank"]),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL, None),
    (profiling.column_info, profiling.COLUMN_INFO_SQL, ["position"]),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL, ["symbol", "column"]),
    (profiling.null_audit, profiling.NULL_AUDIT_SQL, ["symbol"]),
    (profiling.date_span, profiling.DATE_SPAN_SQL, ["symbol"]),
    (profiling.series_profile, profiling.SERIES_PROFILE_SQL, ["symbol"]),
    (profiling.series_gaps, profiling.SERIES_GAPS_SQL, ["symbol", "gap_start"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key=key)


def test_approx_quartiles_stay_within_rank_bound(spark):
    folder = tables_dir("sf0.01")
    approx = {(r.symbol, r.column): r for r in profiling.describe_numeric_approx(spark, folder).collect()}
    exact = {(r.symbol, r.column): r for r in profiling.describe_numeric(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    for r in profiling.bars(spark, folder).collect():
        for c in ["open", "high", "low", "close", "adj_close", "volume"]:
            if r[c] is not None:
                values.setdefault((r.symbol, c), []).append(r[c])
    for k, a in approx.items():
        e = exact[k]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"]) if e["mean"] is not None else a["mean"] is None
        vals = sorted(values.get(k, []))
        n = len(vals)
        for p, q in [(0.25, a.q25), (0.5, a.q50), (0.75, a.q75)]:
            if n == 0:
                assert q is None
                continue
            ranks = [i for i, v in enumerate(vals, start=1) if v == q]
            assert ranks, (k, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_quartiles_interpolate_like_pandas(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [1, 2, 3, 4]], "symbol string, open double")
    r = profile.describe_numeric(df, columns=["open"]).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(r.std, 1.290994, rel_tol=1e-6) and r.mean == 2.5


def test_null_audit_counts_nan_and_null(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", float("nan")), ("A", None)], "symbol string, open double")
    r = profile.null_audit(df).collect()[0]
    assert r.missing_cells == 2 and r.has_missing


def test_date_range_inclusive_both(spark):
    df = spark.createDataFrame([("A", dt.date(2022, 1, d)) for d in (1, 2, 3)], "symbol string, date date")
    assert series.date_range_filter(df, "2022-01-01", "2022-01-03").count() == 2
    assert series.date_range_filter(df, "2022-01-01", "2022-01-03", inclusive="both").count() == 3


def test_history_scan_pushes_filters_to_scan(spark):
    from pricetide.sources.landed import history_scan

    path = tables_dir("sf0.01") + "/daily_bars.parquet"
    df = history_scan(spark, path, symbols=["OKBCA-USD", "KZDBA-USD"], start="2022-01-01", end="2022-02-01")
    plan = plan_text(df)
    assert "In(symbol, [KZDBA-USD,OKBCA-USD])" in plan
    assert "GreaterThanOrEqual(date,2022-01-01)" in plan and "LessThan(date,2022-02-01)" in plan
    rows = df.collect()
    assert rows and {r.symbol for r in rows} <= {"OKBCA-USD", "KZDBA-USD"}


def test_series_gaps_example(spark):
    days = [1, 2, 5, 6, 10]
    df = spark.createDataFrame([("A", dt.date(2022, 1, d)) for d in days], "symbol string, date date")
    got = [(r.gap_start.day, r.gap_end.day, r.missing_days) for r in series.series_gaps(df).orderBy("gap_start").collect()]
    assert got == [(3, 4, 2), (7, 9, 3)]
