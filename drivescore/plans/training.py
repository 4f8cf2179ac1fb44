"""Training tables: scaled features joined to transformed labels and a hold-out flag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.operators import labels as lab
from drivescore.operators.cleaning import dedup_fixes
from drivescore.operators.scaling import MinMaxBounds
from drivescore.plans import features
from drivescore.schema import FINAL_FEATURES, KEY, TEST, TRAIN


@dataclass
class TrainingSet:
    """Rows to fit on, the features of the drivers to score, and fitted parameters.

    ``rows``: TERMINALNO, Y, y_floored, target, holdout and the feature columns;
    ``target`` is the transformed label (published as ``y``).
    ``score``: TERMINALNO and the feature columns of every unlabelled driver.
    ``lam`` is None when the label is not Box-Cox transformed.
    """

    rows: DataFrame
    score: DataFrame
    columns: list[str]
    bounds: MinMaxBounds | None
    lam: float | None
    label_min: float | None
    label_max: float | None


def _label_bounds(labels: DataFrame) -> tuple[float | None, float | None]:
    row = labels.agg(F.min("y_boxcox"), F.max("y_boxcox")).first()
    return row[0], row[1]


def _assemble(scaled: DataFrame, label_rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    train_feats = scaled.filter(F.col("split") == TRAIN).drop("split")
    rows = label_rows.join(train_feats, "TERMINALNO", "left")
    score = scaled.filter(F.col("split") == TEST).select("TERMINALNO", *columns)
    return rows, score


def boxcox_training_set(fixes: DataFrame, unscaled: DataFrame, columns: list[str]) -> TrainingSet:
    """Scaled ``columns`` with floored, Box-Cox transformed, min-max scaled labels."""
    unscaled = features.saved(unscaled)
    bounds = MinMaxBounds.fit(unscaled, columns)
    scaled = bounds.transform(unscaled)
    train = fixes.filter(F.col("split") == TRAIN)
    pairs = lab.driver_labels(train)
    lam, _, _ = lab.boxcox_lambda(pairs)
    transformed = lab.transformed_labels(pairs, lam)
    lo, hi = _label_bounds(transformed)
    flagged = lab.with_holdout(transformed, ["TERMINALNO", "Y"])
    label_rows = flagged.select("TERMINALNO", "Y", "y_floored", "target", "holdout")
    rows, score = _assemble(scaled, label_rows, columns)
    return TrainingSet(rows.select("TERMINALNO", "Y", "y_floored", "target", "holdout", *columns),
                       score, columns, bounds, lam, lo, hi)


def final_training_set(fixes: DataFrame) -> TrainingSet:
    return boxcox_training_set(fixes, features.final_unscaled(fixes), FINAL_FEATURES)


def v3_training_set(fixes: DataFrame) -> TrainingSet:
    from drivescore.schema import V3_FEATURES
    return boxcox_training_set(fixes, features.v3_unscaled(fixes), V3_FEATURES)


def v2_training_set(fixes: DataFrame) -> TrainingSet:
    """The second notebook: labels of de-duplicated rows, raw Y min-max scaled."""
    from drivescore.schema import V2_FEATURES
    unscaled = features.saved(features.v2_unscaled(fixes))
    bounds = MinMaxBounds.fit(unscaled, V2_FEATURES)
    scaled = bounds.transform(unscaled)
    train = dedup_fixes(fixes.filter(F.col("split") == TRAIN))
    pairs = train.select("TERMINALNO", "Y").distinct()
    target = lab.min_max_label(pairs, "Y", "target").withColumn("y_floored", F.col("Y"))
    flagged = lab.with_holdout(target, ["TERMINALNO", "Y"])
    rows, score = _assemble(scaled, flagged.select("TERMINALNO", "Y", "y_floored", "target", "holdout"),
                            V2_FEATURES)
    return TrainingSet(rows.select("TERMINALNO", "Y", "y_floored", "target", "holdout", *V2_FEATURES),
                       score, V2_FEATURES, bounds, None, None, None)


def explore_training_set(fixes: DataFrame) -> TrainingSet:
    """One row per labelled driver: its first raw row's Y and its explore features."""
    from drivescore.operators.cleaning import first_fix_per_driver
    from drivescore.schema import EXPLORE_FEATURES
    train = fixes.filter(F.col("split") == TRAIN)
    first = first_fix_per_driver(train).select("TERMINALNO", "Y")
    feats = features.explore_features(train).drop("split")
    joined = first.join(feats, "TERMINALNO", "left")
    flagged = lab.with_holdout(joined, ["TERMINALNO"])
    rows = flagged.withColumn("target", F.col("Y")).withColumn("y_floored", F.col("Y"))
    score = features.explore_features(fixes.filter(F.col("split") == TEST)).drop("split")
    return TrainingSet(rows.select("TERMINALNO", "Y", "y_floored", "target", "holdout",
                                   *EXPLORE_FEATURES),
                       score.select("TERMINALNO", *EXPLORE_FEATURES), EXPLORE_FEATURES,
                       None, None, None, None)


def feature_label_correlation(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of each feature with the target where both are present."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns]))
    long = rows.select(stacked.alias("_f"), "target").select("_f.feature", "_f.x", "target") \
        .filter(F.col("x").isNotNull() & F.col("target").isNotNull())
    per = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "target").alias("_c"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("target").alias("_sy"))
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = names.join(per, "feature", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        # corr() raises on a constant side under ANSI mode, so divide explicitly.
        F.when((F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")))
        .alias("correlation"))
    return out
