"""Reports by calendar period: activity with subtotals, active drivers, longest trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.functions.calendar import date_key, hour_of_day
from drivescore.operators.trajectory import trip_totals, without_positions
from drivescore.schema import DEFAULT_TZ, KEY

# Registers of a driver sketch, as a power of two: a standard error of 0.8%.
SKETCH_BITS = 14
LONGEST_TRIPS = 10


def activity_subtotals(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Fixes and distinct drivers by population and hour, day, month and in all.

    Fixes are summed by driver and hour first.  Grouping sets then make each
    driver distinct in every period, and count drivers for each population
    ('all' for both together).
    """
    hour = (date_key("TIME", tz).cast("long") * 100 + hour_of_day("TIME", tz)).alias("hour")
    hourly = fixes.groupBy(*KEY, hour).agg(F.count(F.lit(1)).alias("n"))
    hourly = hourly.select("*", F.expr("hour div 100").alias("day"), F.expr("hour div 10000").alias("month"))
    periods = [[*KEY, "hour"], [*KEY, "day"], [*KEY, "month"], KEY]
    drivers = hourly.groupingSets(periods, *KEY, "hour", "day", "month").agg(F.sum("n").alias("n"))
    named = drivers.select("split", "n", F.coalesce(
        *[F.col(c).cast("string") for c in ("hour", "day", "month")], F.lit("all")).alias("period"))
    return (named.groupingSets([["split", "period"], ["period"]], "split", "period")
            .agg(F.sum("n").alias("fixes"), F.count(F.lit(1)).alias("drivers"))
            .select(F.coalesce("split", F.lit("all")).alias("split"), "period", "fixes", "drivers"))


def daily_driver_sketches(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per population and local day: its fixes, and a sketch that counts distinct drivers."""
    return fixes.groupBy("split", date_key("TIME", tz).alias("date_key")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.hll_sketch_agg("TERMINALNO", SKETCH_BITS).alias("drivers"))


def active_drivers_by_period(sketches: DataFrame) -> DataFrame:
    """Weeks (from Monday) and months with their fixes and about how many drivers, from daily sketches."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("start")) for p in ("week", "month")]))
    return (sketches.select("split", "fixes", "drivers", starts.alias("p"))
            .groupBy("split", "p.period", F.date_format("p.start", "yyyyMMdd").cast("int").alias("start_key"))
            .agg(F.sum("fixes").alias("fixes"),
                 F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers_approx")))


def longest_trips_per_day(fixes: DataFrame, places: int = LONGEST_TRIPS, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``places`` longest trips by time driven of each day they started on, ties included.

    Spark limits each task's trips by rank before it exchanges them.
    """
    trips = trip_totals(without_positions(fixes)).filter("times > 0 and seconds > 0")
    by_length = Window.partitionBy("date_key").orderBy(F.desc("driven_seconds"))
    ranked = trips.select(date_key("start", tz).alias("date_key"), *KEY, "TRIP_ID",
                          F.col("seconds").alias("driven_seconds"))
    return (ranked.withColumn("place", F.rank().over(by_length)).filter(F.col("place") <= places)
            .select("date_key", F.col("place").cast("long").alias("place"), *KEY, "TRIP_ID",
                    "driven_seconds"))
