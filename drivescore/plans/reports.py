"""Named batch jobs over a folder of fix tables; each takes (spark, data_dir).

``data_dir`` holds ``fixes_train.parquet``, ``fixes_test.parquet``,
``upload_lines.parquet`` and ``boost_settings.parquet``.  Each function
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.operators import activity, approx, cleaning, labels, quality, statistics
from drivescore.operators import trajectory
from drivescore.plans import features
from drivescore.schema import FINAL_FEATURES, FIX_COLUMNS, KEY, TEST, TRAIN, UPLOAD_SEQ
from drivescore.session import case_sensitive, output_dir, replaced, run_dir
from drivescore.sources.fixes import FixTables, read_fix_table, read_fixes
from drivescore.sources.store import FixStore


def _fixes(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    return read_fixes(spark, FixTables.in_folder(data_dir), nan_as_null=nan_as_null)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fix_table(spark, FixTables.in_folder(data_dir).train, TRAIN)


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fix_table(spark, FixTables.in_folder(data_dir).test, TEST)


def _dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_fixes(_fixes(spark, data_dir))


# Cleaning and populations -------------------------------------------------

def union_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.union_populations(_train(spark, data_dir), _test(spark, data_dir)) \
        .select("split", *FIX_COLUMNS)


def dedup_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir).select("split", *FIX_COLUMNS)


def first_fix_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_fix_per_driver(_fixes(spark, data_dir)).select("split", *FIX_COLUMNS)


def offset_test_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.offset_test_ids(_train(spark, data_dir), _test(spark, data_dir))


def validate_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable fixes and the others to tables of their own; returns the others with a reason."""
    out_dir, fixes = output_dir(spark, "validate_fixes", data_dir), _fixes(spark, data_dir)
    cleaning.clean_fixes(fixes).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return replaced(cleaning.quarantined_fixes(fixes), f"{out_dir}/quarantine")


def shared_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.shared_driver_ids(_train(spark, data_dir), _test(spark, data_dir))


def driver_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.driver_labels(_train(spark, data_dir))


# Per-driver statistics ------------------------------------------------------

def trip_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.trip_max(_dedup(spark, data_dir))


def _measure_stats(spark: SparkSession, data_dir: str, measure: statistics.Measure) -> DataFrame:
    return statistics.distinct_value_stats(_fixes(spark, data_dir), (measure,))


def longitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_stats(spark, data_dir, statistics.LON)


def latitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_stats(spark, data_dir, statistics.LAT)


def height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_stats(spark, data_dir, statistics.HEG)


def speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_stats(spark, data_dir, statistics.SPD)


def row_weighted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.row_weighted_stats(_fixes(spark, data_dir))


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = statistics.with_spans(statistics.row_weighted_stats(_fixes(spark, data_dir)))
    return spans.select(*KEY, "lon", "lat", "heg", "vol")


def call_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.call_state_counts(_fixes(spark, data_dir))


# Trajectories -----------------------------------------------------------------

def path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    out = trajectory.driver_totals(_fixes(spark, data_dir))
    return trajectory.per_trip(out, "dis", "avg_dis").select(*KEY, "dis", "avg_dis")


def _driving(spark: SparkSession, data_dir: str, unit_seconds: int = 60) -> DataFrame:
    times = trajectory.without_positions(_fixes(spark, data_dir))
    return trajectory.per_trip(trajectory.driver_totals(times, unit_seconds=unit_seconds),
                               "dri_time", "ave_dri_time")


def driving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driving(spark, data_dir).select(*KEY, "dri_time", "ave_dri_time")


def driving_time_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driving(spark, data_dir, unit_seconds=1).select(*KEY, "dri_time", "ave_dri_time")


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectory.trip_durations(_fixes(spark, data_dir))


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driving(spark, data_dir).select(*KEY, "dri_time_trip_max")


def daily_great_circle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectory.daily_great_circle_km(_fixes(spark, data_dir))


def total_great_circle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectory.total_great_circle_km(_fixes(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectory.trip_summary(_dedup(spark, data_dir))


# Feature profiles -------------------------------------------------------------

def features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled final features, and beside them the bounds they were scaled by."""
    out_dir = output_dir(spark, "features_final", data_dir)
    scaled, bounds = features.scaled(features.final_unscaled(_fixes(spark, data_dir)),
                                     FINAL_FEATURES)
    bounds.to_frame(spark).write.mode("overwrite").parquet(f"{out_dir}/bounds")
    return replaced(scaled, f"{out_dir}/features")


def features_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_v4(_fixes(spark, data_dir))


def features_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_v3(_fixes(spark, data_dir))


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_v2(_fixes(spark, data_dir))


def features_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.explore_features(_fixes(spark, data_dir))


def feature_scaling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.final_bounds(_fixes(spark, data_dir)).to_frame(spark)


# Labels -------------------------------------------------------------------------

def boxcox_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    lam, n, loglik = labels.boxcox_lambda(labels.driver_labels(_train(spark, data_dir)))
    return spark.createDataFrame([(lam, n, loglik)], "lambda double, n bigint, log_likelihood double")


def transformed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label with its target; ``Y`` and ``y`` differ by case alone."""
    spark = case_sensitive(spark)
    lab = labels.driver_labels(_train(spark, data_dir))
    lam, _, _ = labels.boxcox_lambda(lab)
    return labels.transformed_labels(lab, lam).select("TERMINALNO", "Y", "y_floored",
                                                      "y_boxcox", F.col("target").alias("y"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _train(spark, data_dir).select("TERMINALNO", "Y").distinct()
    return labels.with_holdout(pairs, ["TERMINALNO", "Y"])


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_summary(_train(spark, data_dir))


# Quality reports --------------------------------------------------------------

def fix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fix_quality_report(_fixes(spark, data_dir, nan_as_null=False))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = FixTables.in_folder(data_dir)
    return quality.table_profile({
        "fixes_train": spark.read.parquet(t.train),
        "fixes_test": spark.read.parquet(t.test)})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(_train(spark, data_dir))


def sort_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sort_trajectories(_fixes(spark, data_dir))


def out_of_order_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_order_fixes(_fixes(spark, data_dir))


def conflicting_time_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_time_copies(_fixes(spark, data_dir, nan_as_null=False))


# Calendar and activity ---------------------------------------------------------

def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.calendar_keys(_fixes(spark, data_dir))


def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.driver_daily_summary(_dedup(spark, data_dir))


def night_driving_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.night_driving_share(_dedup(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_activity_profile(_fixes(spark, data_dir))


def driver_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.driver_activity_span(_fixes(spark, data_dir))


def phone_use_while_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.phone_use_while_moving(_dedup(spark, data_dir))


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.gap_histogram(_dedup(spark, data_dir))


# Approximate statistics -----------------------------------------------------------

def approx_speed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_speed_median(_fixes(spark, data_dir))


def approx_daily_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_active_drivers(_fixes(spark, data_dir))


def approx_trip_length_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_km_deciles(trajectory.trip_summary(_dedup(spark, data_dir)))


# Raw CSV uploads ---------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from drivescore.sources.uploads import read_upload_lines
    return read_upload_lines(spark, FixTables.in_folder(data_dir).uploads)


def _ingest(spark: SparkSession, data_dir: str, job: str, by_name: bool) -> DataFrame:
    """Write good lines as typed fixes and bad ones with a reason; returns the fixes.

    Lines are parsed once, into one table in a folder per kind: ``kind=good`` and ``kind=bad``.
    """
    from drivescore.sources.uploads import classify, good_rows, write_outcomes
    parsed = classify(_lines(spark, data_dir), by_name)
    return good_rows(write_outcomes(parsed, f"{output_dir(spark, job, data_dir)}/lines"))


def ingest_upload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "ingest_upload_csv", by_name=True)


def ingest_upload_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "ingest_upload_csv_positional", by_name=False)


def update_fix_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fix history by local date, merge the uploads into it, and return what it holds.

    Each run builds a store of its own.  Malformed lines are set aside as in ``ingest_upload_csv``.
    """
    store = FixStore(f"{run_dir(spark, 'update_fix_store')}/fixes")
    store.merge(_fixes(spark, data_dir))
    uploads = _ingest(spark, data_dir, "update_fix_store", by_name=True)
    store.merge(uploads.withColumn(UPLOAD_SEQ, F.struct("upload_file", "line_no")))
    return store.read(spark)


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from drivescore.sources.uploads import upload_file_audit as audit
    return audit(_lines(spark, data_dir))
