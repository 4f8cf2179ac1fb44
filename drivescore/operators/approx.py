"""Approximate statistics for very large drivers and tables.

Quantiles use Spark's mergeable Greenwald-Khanna summaries
(``percentile_approx``), which return an actual input value within the
requested rank error and combine map-side, so no task buffers a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.functions.calendar import date_key
from drivescore.operators.statistics import SPD, distinct_values
from drivescore.schema import DEFAULT_TZ, KEY

# percentile_approx accuracy: rank error is at most 1 / accuracy.
ACCURACY = 1000


def approx_speed_median(fixes: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per driver, an approximate median of the distinct speeds (missing counts as one 0)."""
    values = distinct_values(fixes, (SPD,))
    return values.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("value", 0.5, accuracy).alias("sp_50_approx"))


def daily_active_drivers(fixes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct drivers and fixes per (population, local day).

    Counted with a two-stage aggregate: (population, day, driver) first, then
    per day.  Both stages combine map-side and the intermediate table has one
    row per driver-day, so the count is exact at the cost of one extra small
    shuffle, well inside any approximate-count tolerance.
    """
    dated = fixes.select("split", "TERMINALNO", date_key("TIME", tz).alias("date_key"))
    per_driver = dated.groupBy("split", "date_key", "TERMINALNO").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_driver.groupBy("split", "date_key").agg(
        F.count(F.lit(1)).alias("drivers_approx"), F.sum("_n").alias("fixes"))


def approx_km_deciles(trips: DataFrame, accuracy: int = 10 * ACCURACY) -> DataFrame:
    """Approximate deciles of trip km (rank error 1/accuracy) with the exact trip count."""
    probs = [d / 10 for d in range(1, 10)]
    summary = trips.agg(F.percentile_approx("km", probs, accuracy).alias("_q"),
                        F.count(F.lit(1)).alias("trips"))
    return summary.select(F.posexplode("_q").alias("_i", "km_approx"), "trips") \
        .select((F.col("_i") + 1).cast("int").alias("decile"), "km_approx", "trips")
