"""Price history jobs against SQL, and against plain computations on small made-up series."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest

from pricetide.operators.price_levels import cut_levels, largest_drawdown
from pricetide.sources.topics import Topic
from pricetide.streaming import outages
from pricetide.streaming.sinks import run_to_completion


def bars_of(spark, closes):
    rows = [(symbol, dt.date(2022, 1, 1) + dt.timedelta(days=i), float(c) if c is not None else None)
            for symbol, series in closes.items() for i, c in enumerate(series)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_drawdowns_worked_by_hand(spark):
    found = largest_drawdown(bars_of(spark, {
        "up": [1, 2, 2, 3], "open": [5, 10, 8, 10, 4, 9], "good": [10, 10, 5, 20, 10, 20, 1e-9, 0, None, 30], "none": [0, None]}))
    days = {r.symbol: (round(r.drawdown, 6), r.peak_date.day, r.trough_date.day, r.recovered_date and r.recovered_date.day)
            for r in found.collect()}
    assert days == {"up": (0, 1, 1, None), "open": (0.6, 4, 5, None), "good": (1, 6, 7, 10)}


def test_levels_are_the_cheapest_cut():
    rng = random.Random(2)

    def cost(values, starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return len(parts) + sum(((p - p.mean()) ** 2).sum() for p in parts)

    for n in [1, 2, 3, *[11] * 25]:
        values = np.cumsum([rng.choice([0, 0, 0, rng.gauss(0, 1.5)]) for _ in range(n)]) + 9
        cuts = [(0, *c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(cost(values, c) for c in cuts)
        found = cut_levels(values, 1.0)
        assert cost(values, found) == pytest.approx(least)
        assert len(found) == min(len(c) for c in cuts if cost(values, c) < least + 1e-9)


def test_outages_with_late_rows_repeats_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, start = Topic("snaps", path=f"{root}/topic"), dt.datetime(2023, 1, 10)

    def deliver(*polls):
        rows = [(i, '{"status":{"timestamp":"%s"},"data":{"Asset":{"id":"%s"}}}' % ((start + dt.timedelta(hours=h)).isoformat() + "Z", a))
                for i, (a, h) in enumerate(polls)]
        spark.createDataFrame(rows, "msg_id long, value string").selectExpr(
            "msg_id", "'t' topic", "0 kafka_partition", "msg_id kafka_offset", "value",
            "timestamp_ntz'2023-01-10 12:00:00' published_at").coalesce(1).write.mode("append").parquet(f"{root}/topic")
        run_to_completion(outages.watch_polls(spark, topic, f"{root}/polls", f"{root}/state"))
        hours = lambda t: t and (t - start).total_seconds() / 3600
        return {(r.id, hours(r.outage_start), hours(r.outage_end)) for r in outages.polling_outages(spark, f"{root}/polls").collect()}

    assert deliver(("a", 0), ("a", 3), ("a", 20), ("b", 19.9), ("c", 2)) == {("a", 3, 20), ("c", 2, None)}
    assert deliver(("a", 10), ("a", 3), ("c", 21), ("b", 23)) == {("a", 3, 10), ("a", 10, 20), ("c", 2, 21), ("b", 19.9, 23)}
    assert deliver(("a", 6), ("a", 9), ("a", 9), ("a", 12.5), ("a", 15), ("a", 17)) == {("c", 2, 21), ("b", 19.9, 23)}
    assert os.path.isdir(f"{root}/state")
