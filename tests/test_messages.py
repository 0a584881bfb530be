import json

import pytest
from pyspark.sql import functions as F

from pricetide.functions import snapshot_payloads


def _messages(spark, values, keys=None):
    keys = keys or [None] * len(values)
    return spark.createDataFrame(
        [(i, k, v) for i, (k, v) in enumerate(zip(keys, values))], "msg_id long, msg_key string, value string"
    )


def test_snapshot_flatten_sample(spark):
    # A made-up response in the feed's layout.
    sample = json.dumps({
        "status": {"timestamp": "2023-01-10T12:00:00.123456789Z"},
        "data": {"Asset": {"id": "asset-1", "name": " Alpha "},
                 "market_data": {"price_usd": 100.5, "price_btc": 1, "price_eth": 12.5,
                                 "volume_last_24_hours": 5000.0,
                                 "percent_change_usd_last_1_hour": 0.1,
                                 "percent_change_eth_last_24_hours": None}}})
    lower = sample.replace('"Asset"', '"asset"')
    error = '{"status": {"timestamp": "2023-01-10T12:00:00Z", "error_code": 429}}'
    df = _messages(spark, [sample, lower, error, '{"status": '])
    flat = snapshot_payloads.snapshot_flatten(df).collect()
    assert len(flat) == 1 and len(flat[0]) == 16
    r = flat[0]
    assert r.name == " Alpha " and r.price_btc == 1.0 and r.percent_change_usd_last_1_hour is None
    assert r.timestamp.microsecond == 123456
    hourly = snapshot_payloads.snapshot_flatten(df, include_hourly=True).collect()[0]
    assert hourly.percent_change_usd_last_1_hour == 0.1
    reasons = [r.reason for r in snapshot_payloads.snapshot_quarantine(df).orderBy("msg_id").collect()]
    assert reasons == ["missing_field", "error_response", "malformed"]


def test_zone_less_text_is_read_as_utc_in_any_session_zone(spark):
    from pricetide.functions import dates

    df = spark.createDataFrame(
        [("2022-10-18",), ("2022-10-18 00:00:00",), ("2022-10-18T05:00:00+05:30",),
         ("2023-01-15T10:02:56.095703999Z",), ("garbage",)], "raw string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = dates.parse_dates(df, "raw").select(
            F.unix_micros("ts").alias("us"), F.col("day").cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day0 = 1666051200 * 1_000_000  # 2022-10-18T00:00:00Z
    assert [r.us for r in rows[:3]] == [day0, day0, day0 - 1_800_000_000]
    assert rows[3].us % 1_000_000 == 95703 and rows[4].us is None
    assert [r.day for r in rows[:3]] == ["2022-10-18", "2022-10-18", "2022-10-17"]
