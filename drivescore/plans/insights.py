"""Named jobs on places, recent readings, periods and likeness of drivers; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.operators import drift, labels, neighbours, periods, places, recent
from drivescore.plans import features
from drivescore.schema import FINAL_FEATURES, TEST, TRAIN
from drivescore.session import output_dir, replaced
from drivescore.sources.fixes import FixTables, read_fix_table, read_fixes

CITY = "city"
# Comparable labelled drivers given for each driver to score.
SIMILAR_DRIVERS = 5


def _fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fixes(spark, FixTables.in_folder(data_dir))


def _city(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fix_table(spark, FixTables.in_folder(data_dir).city, CITY)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per final feature, how far the drivers to score differ from the labelled ones."""
    scaled = features.features_final(_fixes(spark, data_dir))
    found = drift.distribution_distance(scaled, FINAL_FEATURES, F.col("split") == TRAIN)
    return found.toDF("feature", "train_drivers", "test_drivers", "drift")


def similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each driver to score, the labelled drivers nearest in the final features, with their labels."""
    fixes = _fixes(spark, data_dir)
    drivers = features.features_final(fixes).select(
        "split", F.col("TERMINALNO").alias("id"), F.array(*FINAL_FEATURES).alias("values"))
    found = neighbours.nearest_rows(drivers.filter(F.col("split") == TEST).drop("split"),
                                    drivers.filter(F.col("split") == TRAIN).drop("split"), SIMILAR_DRIVERS)
    mean_labels = (labels.driver_labels(fixes.filter(F.col("split") == TRAIN))
                   .groupBy(F.col("TERMINALNO").alias("nearest_id")).agg(F.avg("Y").alias("mean_label")))
    return found.join(mean_labels, "nearest_id", "left").select(
        F.col("id").alias("Id"), "place", F.col("nearest_id").alias("similar_id"), "distance", "mean_label")


def unrecorded_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.unrecorded_travel(_fixes(spark, data_dir))


def territory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.territory_risk(read_fix_table(spark, FixTables.in_folder(data_dir).train, TRAIN))


def drivers_met(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.drivers_met(_city(spark, data_dir))


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.stay_points(_city(spark, data_dir))


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.filled_readings(_fixes(spark, data_dir))


def recent_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.recent_speed(_fixes(spark, data_dir))


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.activity_subtotals(_fixes(spark, data_dir))


def active_drivers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each day's drivers, then count weeks and months from these alone."""
    daily = replaced(periods.daily_driver_sketches(_fixes(spark, data_dir)),
                     f"{output_dir(spark, 'active_drivers_by_period', data_dir)}/daily")
    return periods.active_drivers_by_period(daily)


def longest_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.longest_trips_per_day(_fixes(spark, data_dir))
