import datetime as dt

import pytest
from support import assert_matches_sql, plan_text, tables_dir

from pricetide.operators import windows
from pricetide.plans import modelling

CASES = [
    (modelling.minmax_fit, modelling.MINMAX_FIT_SQL, ["symbol"]),
    (modelling.minmax_scale, modelling.MINMAX_SCALE_SQL, ["symbol", "date"]),
    (modelling.chronological_split, modelling.CHRONOLOGICAL_SPLIT_SQL, ["symbol", "date"]),
    (modelling.sliding_windows, modelling.SLIDING_WINDOWS_SQL, ["symbol", "idx"]),
    (modelling.forecast_seed, modelling.FORECAST_SEED_SQL, ["symbol"]),
    (modelling.scaled_training_windows, modelling.SCALED_TRAINING_WINDOWS_SQL, ["symbol", "idx"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key=key)


def _series(spark, values, symbol="A", start=dt.date(2022, 1, 1)):
    rows = [(symbol, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    return windows.modelling_series(bars, after=None)


def test_375_rows_split_and_window_counts(spark):
    s = _series(spark, [float(i % 50 + 1) for i in range(375)])
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 225, "test": 150}
    w = {r.split: r["count"] for r in windows.sliding_windows(s).groupBy("split").count().collect()}
    assert w == {"train": 209, "test": 134}
    labels = sorted(r.idx for r in windows.sliding_windows(s).collect())
    assert labels[0] == 15 and labels[208] == 223 and labels[209] == 240 and labels[-1] == 373


def test_scaling_examples(spark):
    assert [r.scaled for r in _series(spark, [10.0, 20.0, 30.0]).orderBy("idx").collect()] == [0, 0.5, 1]
    assert [r.scaled for r in _series(spark, [5.0, 5.0]).orderBy("idx").collect()] == [0, 0]


def test_window_example_and_drop_last(spark):
    s = _series(spark, [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0, 5.0, 5.0]).withColumn("split", windows.F.lit("train"))
    s = s.withColumn("scaled", s.close)
    got = [(r.features, r.label) for r in windows.sliding_windows(s, time_step=3).orderBy("idx").collect()]
    assert got[:2] == [([0.0, 1.0, 2.0], 3.0), ([1.0, 2.0, 3.0], 4.0)]
    assert len(got) == 6
    assert len(windows.sliding_windows(s, time_step=3, drop_last=False).collect()) == 7


def test_windows_with_a_null_are_dropped(spark):
    values = [float(i) for i in range(40)]
    values[20] = None
    s = _series(spark, values)
    idx = {r.idx for r in windows.sliding_windows(s).collect()}
    assert not any(20 <= i <= 35 for i in idx)


def test_fit_on_train_uses_train_rows_only(spark):
    s = _series(spark, [1.0, 2.0, 3.0, 4.0, 100.0], symbol="B")
    r = s.where("idx = 0").collect()[0]
    assert r.data_max == 100.0
    t = windows.modelling_series(
        spark.createDataFrame([("B", dt.date(2022, 1, i + 1), v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])],
                              "symbol string, date date, close double"), after=None, fit_on="train")
    assert t.where("idx = 0").collect()[0].data_max == 3.0


def test_preparation_shuffles_once(spark):
    w = modelling.sliding_windows(spark, tables_dir("sf0.01"))
    plan = plan_text(w)
    exchanges = [l for l in plan.splitlines() if l.startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 2, exchanges  # de-duplication, then one series partitioning
