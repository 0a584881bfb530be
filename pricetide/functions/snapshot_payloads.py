"""Market snapshot payloads: validate and flatten nested responses, as column expressions.

A response is parsed once with the declared nested schema; unknown keys are
skipped by the parser, and key names match case-sensitively, so an ``asset`` object
spelled in lower case is not read. A value of the wrong type nulls only that field. Only
text that gives no object is read a second time, to tell broken JSON from other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_timestamp
from pricetide.functions.json_objects import is_json, json_object, parsed_once
from pricetide.schemas import HOURLY_MEASURES, SNAPSHOT_MEASURES, SNAPSHOT_PAYLOAD_SCHEMA

OK = "ok"
MALFORMED = "malformed"
ERROR_RESPONSE = "error_response"
MISSING_FIELD = "missing_field"


def parse_snapshot_payload(value: Column) -> Column:
    """The response under the declared schema; null unless ``value`` is one JSON object."""
    return json_object(value, SNAPSHOT_PAYLOAD_SCHEMA.simpleString())


def snapshot_status(parsed: Column, value: Column) -> Column:
    """'malformed', 'error_response', 'missing_field' or 'ok'.

    A response is ok when it holds non-null ``status.timestamp`` and
    ``data.Asset.id``. Of the others, an error response has a ``status.error_code``, be it
    null; malformed is only what is no valid JSON at all.
    """
    ok = parsed["status"]["timestamp"].isNotNull() & parsed["data"]["Asset"]["id"].isNotNull()
    return (
        F.when(ok, F.lit(OK))
        .when(F.map_contains_key(parsed["status"], "error_code"), F.lit(ERROR_RESPONSE))
        .when(parsed.isNotNull() | is_json(value), F.lit(MISSING_FIELD))
        .otherwise(F.lit(MALFORMED))
    )


def with_snapshot_payload(messages: DataFrame) -> DataFrame:
    """Adds the parsed response ``_snap`` and its ``status``."""
    parsed = messages.select("*", parsed_once(parse_snapshot_payload(F.col("value"))).alias("_snap"))
    status = parsed_once(snapshot_status(F.col("_snap"), F.col("value")))
    return parsed.select("*", status.alias("status"))


def snapshot_record(parsed: Column, include_hourly: bool = False) -> list[Column]:
    """The flat record's columns after msg_id: timestamp, asset id and name, measures."""
    md = parsed["data"]["market_data"]
    measures = []
    for m in SNAPSHOT_MEASURES:
        if m in HOURLY_MEASURES and not include_hourly:
            measures.append(F.lit(None).cast("double").alias(m))
        else:
            measures.append(F.nanvl(md[m], F.lit(None).cast("double")).alias(m))
    return [
        utc_timestamp(parsed["status"]["timestamp"]).alias("timestamp"),
        parsed["data"]["Asset"]["id"].alias("id"),
        parsed["data"]["Asset"]["name"].alias("name"),
        *measures,
    ]


def snapshot_flatten(messages: DataFrame, include_hourly: bool = False) -> DataFrame:
    """The 16-column snapshot record (msg_id first) of every ok response.

    The three hourly changes are declared by the record but left null unless
    ``include_hourly`` reads them from ``market_data``.
    """
    ok = with_snapshot_payload(messages).where(F.col("status") == OK)
    return ok.select("msg_id", *snapshot_record(F.col("_snap"), include_hourly))


def snapshot_quarantine(messages: DataFrame) -> DataFrame:
    """Every response that cannot be flattened, with its raw value and the reason."""
    bad = with_snapshot_payload(messages).where(F.col("status") != OK)
    return bad.select("msg_id", "value", F.col("status").alias("reason"))


def snapshot_presence_status(messages: DataFrame) -> DataFrame:
    """``messages`` with a ``status`` by key presence: 'malformed', 'missing_field' or 'ok'.

    Required keys are ``status.timestamp``, ``data.Asset.id`` and ``data.market_data``;
    a key present with a null value counts as present, and error responses (which
    lack ``data``) are 'missing_field'. Anything but one JSON object is malformed.
    """
    members = json_object(F.col("value"), "struct<status:map<string,string>,data:map<string,string>>")
    parsed = messages.select("*", parsed_once(members).alias("_members"))
    data = F.col("_members.data")
    asset = F.from_json(F.try_element_at(data, F.lit("Asset")), "map<string,string>")
    present = (
        F.map_contains_key("_members.status", "timestamp")
        & F.map_contains_key(data, "market_data")
        & F.map_contains_key(asset, "id")
    )
    status = F.when(F.col("_members").isNull(), F.lit(MALFORMED)).when(present, F.lit(OK)).otherwise(F.lit(MISSING_FIELD))
    return parsed.withColumn("status", status).drop("_members")
