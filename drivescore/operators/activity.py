"""Calendar and activity reports: daily summaries, night driving, hourly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.functions.calendar import date_key, hour_of_day, minute_of_hour, time_key
from drivescore.operators.sequence import with_previous
from drivescore.operators.trajectory import counted_seconds, with_gaps
from drivescore.schema import DEFAULT_TZ, KEY, UPLOAD_SEQ


def calendar_keys(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local minute key, date key, hour and minute of every fix."""
    return fixes.select(*KEY, "TIME",
                        time_key("TIME", tz).alias("time_key"),
                        date_key("TIME", tz).alias("date_key"),
                        hour_of_day("TIME", tz).alias("hour"),
                        minute_of_hour("TIME", tz).alias("minute"))


def driver_daily_summary(dedup: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per driver and local day: fixes, trips, driving minutes, top speed, phone fixes.

    A gap counts on the later row's day.
    """
    gaps = with_gaps(dedup).withColumn("date_key", date_key("TIME", tz))
    return gaps.groupBy(*KEY, "date_key").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.countDistinct("TRIP_ID").alias("trips"),
        (F.sum(counted_seconds()).cast("double") / 60.0).alias("driving_minutes"),
        F.max("SPEED").alias("max_speed"),
        F.count_if(F.col("CALLSTATE") > 0).alias("phone_fixes"))


def night_driving_share(dedup: DataFrame, tz: str = DEFAULT_TZ, first_hour: int = 0,
                        last_hour: int = 5) -> DataFrame:
    """Driving minutes whose later row falls in local hours first_hour..last_hour."""
    gaps = with_gaps(dedup).withColumn("_counted", counted_seconds())
    night = hour_of_day("TIME", tz).between(first_hour, last_hour)
    per = gaps.groupBy(*KEY).agg(
        (F.sum("_counted").cast("double") / 60.0).alias("dri_time"),
        (F.sum(F.when(night, F.col("_counted")).otherwise(F.lit(0))).cast("double") / 60.0)
        .alias("night_minutes"))
    return per.withColumn("night_share", F.try_divide(F.col("night_minutes"), F.col("dri_time")))


def hourly_activity_profile(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per population and local hour: fixes, distinct drivers, mean speed, phone share."""
    hourly = fixes.withColumn("hour", hour_of_day("TIME", tz))
    return hourly.groupBy("split", "hour").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.countDistinct("TERMINALNO").alias("drivers"),
        F.avg("SPEED").alias("mean_speed"),
        F.try_divide(F.count_if(F.col("CALLSTATE") > 0).cast("double"),
                     F.count_if(F.col("CALLSTATE") >= 0).cast("double")).alias("phone_share"))


def driver_activity_span(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per driver: first and last fix, fixes, active local days and fixes per day."""
    dated = fixes.withColumn("date_key", date_key("TIME", tz))
    per = dated.groupBy(*KEY).agg(
        F.min("TIME").alias("first_time"), F.max("TIME").alias("last_time"),
        F.count(F.lit(1)).alias("fixes"), F.countDistinct("date_key").alias("active_days"))
    return per.withColumn("fixes_per_day",
                          F.try_divide(F.col("fixes").cast("double"), F.col("active_days")))


def phone_use_while_moving(dedup: DataFrame) -> DataFrame:
    moving = F.col("SPEED") > 0
    per = dedup.groupBy(*KEY).agg(
        F.count_if(moving).alias("moving_fixes"),
        F.count_if(moving & (F.col("CALLSTATE") > 0)).alias("phone_moving"))
    return per.withColumn("phone_moving_share",
                          F.try_divide(F.col("phone_moving").cast("double"), F.col("moving_fixes")))


def gap_histogram(dedup: DataFrame, short_seconds: int = 20,
                  break_seconds: int = 1200) -> DataFrame:
    """Counts and total seconds of gaps below 20 s, below 20 min, and breaks."""
    stepped = with_previous(dedup.select(*KEY, "TIME", UPLOAD_SEQ), KEY, ["TIME", UPLOAD_SEQ],
                            ["TIME"]).filter(F.col("has_prev"))
    gap = F.col("TIME") - F.col("prev_TIME")
    bucket = (F.when(gap < short_seconds, F.lit("under_20s"))
              .when(gap < break_seconds, F.lit("under_20min")).otherwise(F.lit("break")))
    return stepped.groupBy("split", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps"), F.sum(gap).cast("long").alias("total_seconds"))
