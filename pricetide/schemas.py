"""Declared schemas of the landed inputs and of the tables the jobs write.

Every reader in the package applies one of these instead of inferring types, so a
file with a drifted column type fails loudly or is cast, never silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six numeric fields of a daily bar, in table order.
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

# A daily bar as the serving table and every bar-shaped output hold it.
BAR_COLUMNS = ["symbol", "date", *PRICE_COLUMNS]

BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
)

# Landed history downloads: a bar plus the file it came from.
LANDED_BAR_SCHEMA = T.StructType(
    BAR_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)

# Wire names of the bar payload keys, paired with our column names.
BAR_WIRE_FIELDS = [
    ("Open", "open"),
    ("High", "high"),
    ("Low", "low"),
    ("Close", "close"),
    ("Adj Close", "adj_close"),
    ("Volume", "volume"),
]
# Keys a bar payload must hold (a null value counts as present).
BAR_REQUIRED_KEYS = ["Date", *[wire for wire, _ in BAR_WIRE_FIELDS]]

# Series used when a bar message names no symbol at all.
DEFAULT_BAR_SYMBOL = "QZV-USD"

# Archived topic records, one row per message as a Kafka source delivers it.
BAR_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)
SNAPSHOT_MESSAGE_SCHEMA = T.StructType(
    [f for f in BAR_MESSAGE_SCHEMA.fields if f.name != "msg_key"]
)

# Market-data measures of a snapshot, in record order. The three hourly changes are
# declared by the record but only filled on request.
SNAPSHOT_MEASURES = [
    "price_usd",
    "price_btc",
    "price_eth",
    "volume_last_24_hours",
    "real_volume_last_24_hours",
    "volume_last_24_hours_overstatement_multiple",
    "percent_change_usd_last_1_hour",
    "percent_change_btc_last_1_hour",
    "percent_change_eth_last_1_hour",
    "percent_change_usd_last_24_hours",
    "percent_change_btc_last_24_hours",
    "percent_change_eth_last_24_hours",
]
HOURLY_MEASURES = [m for m in SNAPSHOT_MEASURES if m.endswith("_last_1_hour")]

# The flat snapshot record written to the snapshots table.
SNAPSHOT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in SNAPSHOT_MEASURES]
)

# The nested response as parsed from the wire. Unknown keys are ignored; key names
# are matched case-sensitively, so a lower-case "asset" object is not read.
# The status is a map, which tells an absent error code from a null one.
SNAPSHOT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("status", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "Asset",
                        T.StructType(
                            [
                                T.StructField("id", T.StringType()),
                                T.StructField("symbol", T.StringType()),
                                T.StructField("name", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "market_data",
                        T.StructType(
                            [T.StructField(m, T.DoubleType()) for m in SNAPSHOT_MEASURES]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Kafka-shaped record as the subscribe side exposes it (key and value as text).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` under ``schema``: declared column order and types, absent columns null.

    Values that do not convert become null instead of failing, and columns the schema
    does not declare are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (
                F.col(f.name).try_cast(f.dataType)
                if f.name in present
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in schema.fields
        ]
    )
