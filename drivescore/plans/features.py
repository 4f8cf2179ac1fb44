"""Feature profiles: one row per driver (split, TERMINALNO).

Five profiles give different values to features with the same names:

* ``final``   22 features over distinct values, dedup'd time series, min-max scaled;
* ``v4``      ``final`` without the four standard deviations;
* ``v3``      ``v4`` with driving time in seconds under a 20-second break rule,
              plus the longest trip;
* ``v2``      17 features from time-de-duplicated rows: row statistics, spans,
              volume, a minute-ordered path and driving time;
* ``explore`` 16 unscaled features from raw rows.

All per-driver blocks are grouped aggregates keyed by the driver, so they are
joined on co-partitioned keys; scaling bounds are one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.operators.scaling import MinMaxBounds, min_max_scale
from drivescore.operators.statistics import (call_state_aggs, distinct_value_stats,
                                             row_weighted_aggs, with_call_ratios, with_spans)
from drivescore.operators.trajectory import driver_totals, first_fix_totals, per_trip
from drivescore.session import ensure_checkpoint_dir
from drivescore.schema import (EXPLORE_FEATURES, FINAL_FEATURES, KEY, V2_FEATURES,
                               V3_FEATURES, V4_FEATURES)


def _trips_and_values(fixes: DataFrame, columns: list[str], unit_seconds: int = 60) -> DataFrame:
    """Trip, driving and path totals beside the statistics of distinct values."""
    blocks = driver_totals(fixes, unit_seconds=unit_seconds).join(
        distinct_value_stats(fixes), KEY, "left")
    blocks = per_trip(per_trip(blocks, "dis", "avg_dis"), "dri_time", "ave_dri_time")
    return blocks.select(*KEY, *[F.col(c).cast("double").alias(c) for c in columns])


def final_unscaled(fixes: DataFrame) -> DataFrame:
    """The 22 final features before scaling."""
    return _trips_and_values(fixes, FINAL_FEATURES)


def v3_unscaled(fixes: DataFrame) -> DataFrame:
    return _trips_and_values(fixes, V3_FEATURES, unit_seconds=1)


def v2_unscaled(fixes: DataFrame) -> DataFrame:
    blocks = per_trip(with_spans(first_fix_totals(fixes)), "dri_time", "ave_dri_time")
    return blocks.select(*KEY, *[F.col(c).cast("double").alias(c) for c in V2_FEATURES])


def explore_features(fixes: DataFrame) -> DataFrame:
    """The 16 unscaled exploratory features over raw rows, in one aggregate."""
    stats = fixes.groupBy(*KEY).agg(F.max("TRIP_ID").alias("trip_max"), *row_weighted_aggs(),
                                    *call_state_aggs())
    out = with_call_ratios(with_spans(stats))
    return out.select(*KEY, *EXPLORE_FEATURES)


def saved(per_driver: DataFrame) -> DataFrame:
    """The per-driver table checkpointed to the shared folder.

    Jobs that fit a parameter on it and then transform it would otherwise run
    the whole plan over the fix tables twice; the saved table has one row per
    driver.
    """
    ensure_checkpoint_dir(per_driver.sparkSession)
    return per_driver.checkpoint(eager=True)


def scaled(unscaled: DataFrame, columns: list[str]) -> tuple[DataFrame, MinMaxBounds]:
    """Min-max scale ``columns`` over all drivers of both populations."""
    return min_max_scale(saved(unscaled), columns)


def features_final(fixes: DataFrame) -> DataFrame:
    return scaled(final_unscaled(fixes), FINAL_FEATURES)[0]


def features_v4(fixes: DataFrame) -> DataFrame:
    return features_final(fixes).select(*KEY, *V4_FEATURES)


def features_v3(fixes: DataFrame) -> DataFrame:
    return scaled(v3_unscaled(fixes), V3_FEATURES)[0]


def features_v2(fixes: DataFrame) -> DataFrame:
    return scaled(v2_unscaled(fixes), V2_FEATURES)[0]


def final_bounds(fixes: DataFrame) -> MinMaxBounds:
    return MinMaxBounds.fit(final_unscaled(fixes), FINAL_FEATURES)

