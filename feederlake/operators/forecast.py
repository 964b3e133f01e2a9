"""Day-ahead forecast of each feeder's hourly load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .monitoring import date_lit, day_start, ts_lit

LEARNED_DAYS = 7


def _hour() -> Column:
    return F.date_trunc("hour", "meter_ts")


def hourly_load(readings: DataFrame, day: dt.date) -> DataFrame:
    """(meter_id, hour, load) of the days that a forecast for ``day`` learns from: means of
    the readings that had been taken and had arrived before it."""
    start = day_start(day)
    return (readings.where(F.col("active_power").isNotNull() & (F.col("meter_ts") < ts_lit(start))
                           & (F.col("received_ts") < ts_lit(start))
                           & (F.col("meter_ts") >= ts_lit(start - dt.timedelta(days=LEARNED_DAYS))))
            .groupBy("meter_id", _hour().alias("hour")).agg(F.avg("active_power").alias("load")))


def _hours_of(meters: DataFrame, day: dt.date) -> DataFrame:
    return meters.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))


def forecast_feeder_load(hourly: DataFrame, day: dt.date) -> DataFrame:
    """Expected mean power for each hour of ``day``, per meter in ``hourly``.

    The median of the same hour over the days before: it misses least on absolute error, and
    an outage on one day doesn't lower it.  An hour that no day has gets the meter's median hour.
    """
    same_hour = hourly.groupBy("meter_id", F.hour("hour").alias("of_day")).agg(F.median("load").alias("load"))
    overall = hourly.groupBy("meter_id").agg(F.median("load").alias("overall"))
    return _hours_of(overall, day).join(same_hour, ["meter_id", "of_day"], "left").select(
        "meter_id", _at_hour(day).alias("hour"), F.coalesce("load", "overall").alias("forecast_power"))


def repeated_load(hourly: DataFrame, day: dt.date) -> DataFrame:
    """The plain forecast to beat: the same hour of the day before, or the meter's mean hour."""
    before = hourly.where(F.to_date("hour") == date_lit(day - dt.timedelta(days=1))).select(
        "meter_id", F.hour("hour").alias("of_day"), "load")
    overall = hourly.groupBy("meter_id").agg(F.avg("load").alias("overall"))
    return _hours_of(overall, day).join(before, ["meter_id", "of_day"], "left").select(
        "meter_id", _at_hour(day).alias("hour"), F.coalesce("load", "overall").alias("forecast_power"))


def _at_hour(day: dt.date) -> Column:
    return ts_lit(day_start(day)) + F.make_dt_interval(hours=F.col("of_day"))


def forecast_error(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """One row (meters, error): the mean over meters of the mean miss by hour, relative to
    the meter's mean load.  Hours without readings and meters without load are left out."""
    actual = readings.where("active_power is not null").groupBy("meter_id", _hour().alias("hour")) \
        .agg(F.avg("active_power").alias("actual"))
    miss = F.avg(F.abs(F.col("forecast_power") - F.col("actual")))
    return (forecast.join(actual, ["meter_id", "hour"]).groupBy("meter_id")
            .agg((miss / F.nullif(F.avg(F.abs("actual")), F.lit(0.0))).alias("error"))
            .agg(F.count("error").alias("meters"), F.avg("error").alias("error")))
