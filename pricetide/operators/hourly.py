"""Asset prices on one grid of full hours, and a forecast of the coming day from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_timestamp
from pricetide.functions.snapshot_payloads import OK, with_snapshot_payload

HOUR = 3600


def last_price_by_hour(messages: DataFrame) -> DataFrame:
    """The last price polled up to each full hour and after the hour before it.

    Returns ``id, hour`` (seconds since 1970), ``price_usd, priced_at``. Resent and late
    messages are placed by their poll time; of equal poll times the greatest ``msg_id``
    counts. Messages combine before the shuffle, so a much polled asset stays small.
    """
    polls = with_snapshot_payload(messages).where(F.col("status") == OK).select(
        F.col("_snap.data.Asset.id").alias("id"),
        utc_timestamp(F.col("_snap.status.timestamp")).alias("priced_at"),
        F.nanvl("_snap.data.market_data.price_usd", F.lit(None).cast("double")).alias("price_usd"),
        "msg_id",
    ).where(F.col("priced_at").isNotNull() & F.col("price_usd").isNotNull())
    hour = -F.floor(-F.unix_micros("priced_at") / (HOUR * 1_000_000)) * HOUR
    return polls.groupBy("id", hour.alias("hour")).agg(
        F.max_by(F.struct("price_usd", "priced_at"), F.struct("priced_at", "msg_id")).alias("last")
    ).select("id", "hour", "last.price_usd", "last.priced_at")


def on_every_hour(prices: DataFrame, latest: dt.datetime) -> DataFrame:
    """Carries the prices of :func:`last_price_by_hour` over the hours without a poll.

    The grid of each asset begins with its first price and ends with the last full hour at
    or before ``latest``. Every price fills the hours up to the next one.
    """
    last = F.floor(F.unix_micros(F.lit(latest).cast("timestamp")) / (HOUR * 1_000_000)) * HOUR
    known = prices.where(F.col("hour") <= last)
    until = F.lead("hour").over(Window.partitionBy("id").orderBy("hour")) - HOUR
    held = known.withColumn("until", F.coalesce(until, last))
    hours = F.sequence(F.col("hour"), F.col("until"), F.lit(HOUR).cast("long"))
    return held.select("id", F.explode(hours).alias("hour"), "price_usd", "priced_at")


def with_daily_change(grid: DataFrame) -> DataFrame:
    """Adds ``change_24h``, the change in per cent from the row 24 hours earlier."""
    before = F.lag("price_usd", 24).over(Window.partitionBy("id").orderBy("hour"))
    change = F.when(before != 0, 100 * (F.col("price_usd") / before - 1))
    return grid.select("id", F.timestamp_seconds("hour").alias("hour"), "price_usd", "priced_at", change.alias("change_24h"))


def forecast_next_day(
    grid: DataFrame, horizon: int = 24, level_rate: float = 0.5, slope_rate: float = 0.05, season_rate: float = 0.1
) -> DataFrame:
    """Prices of the next ``horizon`` hours from smoothed level, slope and hour of day.

    At each hour the error of the forecast made one hour before corrects the level, the slope
    and the hour's season, each by its own rate. The state runs through the asset's hours in
    one expression, which the calendar bounds. Returns ``id, step, hour, predicted_price``.
    """
    hours = F.sort_array(F.collect_list(F.struct("hour", "price_usd")))
    series = grid.groupBy("id").agg(hours.alias("hours"))

    def of_day(hour: Column) -> Column:
        return F.pmod(hour / HOUR, F.lit(24)).cast("int")

    def learn(state: Column, at: Column) -> Column:
        now = of_day(at["hour"])
        error = at["price_usd"] - (state["level"] + state["slope"] + F.get(state["season"], now))
        return F.struct(
            (state["level"] + state["slope"] + level_rate * error).alias("level"),
            (state["slope"] + slope_rate * error).alias("slope"),
            F.transform(state["season"], lambda s, i: F.when(i == now, s + season_rate * error).otherwise(s)).alias("season"))

    start = F.struct(F.get("hours", F.lit(0))["price_usd"].alias("level"), F.lit(0.0).alias("slope"),
                     F.array_repeat(F.lit(0.0), 24).alias("season"))
    later = F.slice("hours", F.lit(2), F.size("hours"))
    fitted = series.select("id", F.element_at("hours", -1)["hour"].alias("last"),
                           F.explode(F.array(F.aggregate(later, start, learn))).alias("state"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    hour = F.col("last") + F.col("step") * HOUR
    return steps.select(
        "id", "step", F.timestamp_seconds(hour).alias("hour"),
        (F.col("state.level") + F.col("step") * F.col("state.slope") + F.get("state.season", of_day(hour)))
        .alias("predicted_price"))
