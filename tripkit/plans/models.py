"""Statistical views of the trip fact: duration quantiles, a fare model and a
demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.columns import ntz_literal
from tripkit.operators.estimators import approx_quantiles, least_squares_2
from tripkit.plans import star_schema as ss


def approx_zone_duration_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per pickup zone."""
    return approx_quantiles(ss.fact_from_root(spark, root), ["pu_location_id"], "trip_duration",
                            {"p50_seconds": 0.5, "p90_seconds": 0.9}, accuracy)


def plausible_trips(fact: DataFrame) -> DataFrame:
    """Rows fit for a fare model: non-negative total, 0-100 miles, 1 minute to 3 hours."""
    return fact.where((F.col("total_amount") >= 0) & (F.col("trip_distance") > 0)
                      & (F.col("trip_distance") <= 100) & (F.col("trip_duration") >= 60)
                      & (F.col("trip_duration") <= 10800))


def fare_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of total amount on distance and minutes over plausible trips."""
    rows = plausible_trips(ss.fact_from_root(spark, root)).select(
        F.col("total_amount").cast("double").alias("y"), F.col("trip_distance").alias("x1"),
        (F.col("trip_duration") / 60.0).alias("x2"))
    return least_squares_2(rows, "y", "x1", "x2")


def demand_forecast(fact: DataFrame, forecast_start: dt.datetime, weeks: int = 4,
                    last_day: dt.date | None = None) -> DataFrame:
    """Hourly pickups per zone for the week from ``forecast_start``.

    Each hour of the coming week is forecast as the mean pickups of the same
    weekday and hour over the previous ``weeks`` weeks. An hour without trips
    in the history counts as zero, but days after ``last_day`` (default: none)
    are not covered yet and do not count;
    zone-hours with no history at all are forecast as zero and omitted.
    """
    history_start = forecast_start - dt.timedelta(weeks=weeks)
    ts = F.col("pickup_datetime")
    history = fact.where((ts >= ntz_literal(history_start)) & (ts < ntz_literal(forecast_start)))
    offset = F.timestamp_diff("HOUR", ntz_literal(history_start), ts) % (7 * 24)
    slot = history.select("pu_location_id", offset.cast("int").alias("hour_of_week"))
    counts = slot.groupBy("pu_location_id", "hour_of_week").agg(F.count(F.lit(1)).alias("n"))
    last_day = last_day or (forecast_start - dt.timedelta(days=1)).date()
    missing = (forecast_start.date() - last_day).days - 1
    covered = F.lit(weeks) - F.when(F.col("hour_of_week") >= 24 * (7 - missing), 1).otherwise(0)
    return counts.select(
        "pu_location_id",
        (ntz_literal(forecast_start)
         + F.make_dt_interval(hours=F.col("hour_of_week"))).alias("forecast_hour"),
        F.try_divide(F.col("n").cast("double"), covered).alias("expected_pickups"),
        F.lit(weeks).alias("history_weeks"))


def last_covered_day(fact: DataFrame) -> dt.date | None:
    """The last day with a usual number of pickups.

    Stray dates far in the future hold a few trips each: a day counts from a
    twentieth of the median of the hundred busiest days on.
    """
    days = fact.groupBy(F.to_date("pickup_datetime").alias("day")).count().where("day is not null")
    usual = days.orderBy(F.desc("count")).limit(100).agg(F.median("count")).first()[0]
    if usual is None:
        return None
    return days.where(F.col("count") >= usual / 20).agg(F.max("day")).first()[0]


def zone_demand_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Forecast next week's hourly pickups per zone from the trip history.

    The forecast week starts at the first Monday after the last covered day.
    """
    fact = ss.fact_from_root(spark, root)
    last = last_covered_day(fact)
    if last is None:
        return demand_forecast(fact.limit(0), dt.datetime(1970, 1, 5), weeks)
    monday = last + dt.timedelta(days=7 - last.weekday())
    return demand_forecast(fact, dt.datetime.combine(monday, dt.time(0)), weeks, last)
