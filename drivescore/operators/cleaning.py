"""Population handling, de-duplication and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.schema import KEY, UPLOAD_SEQ


def union_populations(train: DataFrame, test: DataFrame) -> DataFrame:
    """Append unlabelled fixes to labelled ones by column name; duplicates stay."""
    return train.unionByName(test, allowMissingColumns=True)


def first_rows(fixes: DataFrame, keys: list[str]) -> DataFrame:
    """The first row in upload order of each ``keys`` group, all columns kept.

    A hash aggregate of ``min_by`` per column, partially combined before the
    shuffle; groups are never sorted or buffered whole.
    """
    others = [c for c in fixes.columns if c not in keys and c != UPLOAD_SEQ]
    return fixes.groupBy(*keys).agg(
        *[F.min_by(c, UPLOAD_SEQ).alias(c) for c in others],
        F.min(UPLOAD_SEQ).alias(UPLOAD_SEQ),
    ).select(*[c for c in fixes.columns])


def dedup_fixes(fixes: DataFrame) -> DataFrame:
    """Keep the first fix in upload order per driver and timestamp."""
    return first_rows(fixes, KEY + ["TIME"])


def first_fix_per_driver(fixes: DataFrame) -> DataFrame:
    """Each driver's first row in upload order (not necessarily its earliest)."""
    return first_rows(fixes, KEY)


def offset_test_ids(train: DataFrame, test: DataFrame, margin: int = 10) -> DataFrame:
    """Shift unlabelled ids past the largest labelled id plus ``margin``.

    Returns (TERMINALNO, shifted_id) per distinct unlabelled id.  The offset is
    a scalar subquery over the labelled table.
    """
    offset = train.agg((F.max("TERMINALNO") + F.lit(margin)).alias("_offset")).scalar()
    ids = test.select("TERMINALNO").distinct()
    return ids.select("TERMINALNO", (F.col("TERMINALNO") + offset).alias("shifted_id"))


def validate_fixes(fixes: DataFrame) -> DataFrame:
    """Tag each row with the first failed position check, or NULL when it passes."""
    lon, lat = F.col("LONGITUDE"), F.col("LATITUDE")
    reason = (F.when(lon.isNull() | lat.isNull(), F.lit("missing_position"))
              .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), F.lit("out_of_range"))
              .when((lon == 0) & (lat == 0), F.lit("zero_position")))
    return fixes.withColumn("reason", reason)


def quarantined_fixes(fixes: DataFrame) -> DataFrame:
    cols = ["split", "TERMINALNO", "TIME", "TRIP_ID", "LONGITUDE", "LATITUDE", "reason"]
    return validate_fixes(fixes).filter(F.col("reason").isNotNull()).select(*cols)


def clean_fixes(fixes: DataFrame) -> DataFrame:
    return validate_fixes(fixes).filter(F.col("reason").isNull()).drop("reason")


def shared_driver_ids(train: DataFrame, test: DataFrame) -> DataFrame:
    """Ids present in both populations, with each side's row count."""
    a = train.groupBy("TERMINALNO").agg(F.count(F.lit(1)).alias("train_fixes"))
    b = test.groupBy("TERMINALNO").agg(F.count(F.lit(1)).alias("test_fixes"))
    return a.join(b, "TERMINALNO", "inner")
