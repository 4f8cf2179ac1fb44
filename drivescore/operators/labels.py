"""Label preparation: distinct labels, floor, Box-Cox, min-max, seeded hold-out.

The Box-Cox parameter is found by maximum likelihood with a distributed grid
search: labels are first reduced to (value, count), and one aggregate per
refinement level holds the sums for every point of a small grid of lambdas.
Only these sums reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.operators.sequence import rank_by_hash

# Labels at or below zero are raised to this floor before the log transform.
LABEL_FLOOR = 1e-5
# Seed and share of the validation hold-out.
HOLDOUT_SEED = 42
HOLDOUT_FRACTION = 0.2
# Accuracy of the quantiles that bracket an exact median.
MEDIAN_ACCURACY = 10_000


def driver_labels(train: DataFrame) -> DataFrame:
    """Distinct (TERMINALNO, Y) with the floored label; a revised label gives two rows."""
    pairs = train.select("TERMINALNO", "Y").distinct()
    return pairs.withColumn("y_floored", floor_label(F.col("Y")))


def floor_label(y: Column) -> Column:
    return F.when(y <= 0, F.lit(LABEL_FLOOR)).otherwise(y)


def boxcox(y: Column, lam: Column) -> Column:
    """(y^lambda - 1) / lambda, or ln y at lambda = 0."""
    return F.when(lam == 0, F.log(y)).otherwise(F.expm1(lam * F.log(y)) / lam)


def boxcox_lambda(y_floored: DataFrame, column: str = "y_floored") -> tuple[float, int, float]:
    """Maximum-likelihood Box-Cox lambda of a positive column; returns (lambda, n, L).

    The log-likelihood is concave in lambda.  A grid of 11 points is moved
    outward while its best point lies on an edge, so the search is unbounded.
    The peak of the parabola through the best point and its neighbours is the
    centre of the next, finer grid, and in the end the result.  Raises
    ValueError when all values are equal, where the likelihood has no maximum.
    """
    weighted = y_floored.groupBy(F.col(column).alias("y")).agg(F.count(F.lit(1)).alias("w"))
    weighted = weighted.cache()
    try:
        if weighted.limit(2).count() < 2:
            raise ValueError("Box-Cox needs at least two distinct label values")
        lam = 0.0
        for step in (1.0, 0.1, 0.002):
            lam = _peak(weighted, lam, step)
        n, found = _likelihoods(weighted, [lam])
        return lam, n, found[lam]
    finally:
        weighted.unpersist()


def _peak(weighted: DataFrame, centre: float, step: float) -> float:
    for _ in range(40):
        grid = [centre + i * step for i in range(-5, 6)]
        found = _likelihoods(weighted, grid)[1]
        best = max(found, key=lambda lam: (found[lam], -abs(lam)), default=grid[0])
        if best not in (grid[0], grid[-1]):
            at = grid.index(best)
            left, right = (found.get(grid[i], -math.inf) for i in (at - 1, at + 1))
            bend = left - 2 * found[best] + right
            return best + step * (left - right) / (2 * bend) if -math.inf < bend < 0 else best
        centre = best
    raise ValueError(f"the Box-Cox likelihood still grows at lambda {centre}")


def _likelihoods(weighted: DataFrame, grid: list[float]) -> tuple[int, dict[float, float]]:
    """n, and the log-likelihood of each lambda that has a finite one, from one aggregate."""
    w = F.col("w").cast("double")
    each = [boxcox(F.col("y"), F.lit(lam)) for lam in grid]
    n, logs, *sums = weighted.agg(F.sum("w"), F.sum(w * F.log("y")), *[F.sum(w * t) for t in each],
                                  *[F.sum(w * t * t) for t in each]).first()
    found = {}
    for lam, s1, s2 in zip(grid, sums[:len(grid)], sums[len(grid):], strict=True):
        var = s2 / n - (s1 / n) ** 2
        if 0 < var < math.inf:
            found[lam] = (lam - 1) * logs - n / 2 * math.log(var)
    return n, found


def transformed_labels(labels: DataFrame, lam: float, out: str = "target") -> DataFrame:
    """Add y_boxcox and ``out``, the Box-Cox value min-max scaled over these rows.

    The scaled target is not called ``y``: column names resolve without case,
    so it would clash with the raw label ``Y``.
    """
    with_bc = labels.withColumn("y_boxcox", boxcox(F.col("y_floored"), F.lit(float(lam))))
    return _min_max(with_bc, "y_boxcox", out)


def min_max_label(labels: DataFrame, column: str = "Y", out: str = "target") -> DataFrame:
    """Min-max scale a raw label over these rows (no floor or transform)."""
    return _min_max(labels, column, out)


def _min_max(df: DataFrame, column: str, out: str) -> DataFrame:
    """Scale with bounds fitted over ``df``; NULL for every row when they are equal."""
    from drivescore.operators.scaling import MinMaxBounds
    bounds = MinMaxBounds.fit(df, [column])
    lo, hi = bounds.bounds[column]
    if lo is None or hi is None or lo == hi:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(column) - F.lit(lo)) / F.lit(hi - lo))


def with_holdout(rows: DataFrame, keys: list[str], fraction: float = HOLDOUT_FRACTION,
                 seed: int = HOLDOUT_SEED, out: str = "holdout") -> DataFrame:
    """Flag exactly ceil(fraction * n) rows, chosen by a seeded hash shuffle.

    The shuffle order is xxhash64(seed, keys) with the keys breaking ties, so
    the flags depend only on the rows and the seed, never on the partitioning.
    """
    shuffled = rows.withColumn("_order", F.xxhash64(F.lit(seed), *keys))
    ranked = rank_by_hash(shuffled, [], "_order", keys, "_place")
    n = rows.agg(F.count(F.lit(1))).scalar()
    return (ranked.withColumn(out, F.col("_place") < F.ceil(F.lit(fraction) * n))
            .drop("_place", "_order"))


def exact_median(values: DataFrame, column: str) -> float | None:
    """The linearly interpolated median of ``column``; NULLs are skipped.

    Approximate quantiles just below and above the middle bracket it.  Smaller
    values are only counted, and the exact percentile is taken inside the
    bracket, which holds a few of 10,000 values and, once each, their copies.
    """
    v = F.col(column).cast("double")
    near = [0.5 - 2 / MEDIAN_ACCURACY, 0.5 + 2 / MEDIAN_ACCURACY]
    bracket = values.agg(F.percentile_approx(v, near, MEDIAN_ACCURACY)).first()[0]
    if bracket is None:
        return None
    low, high = bracket
    n, below, inside = values.agg(F.count(v), F.count_if(v < low),
                                  F.count_if(v.between(low, high))).first()
    place = ((n - 1) / 2 - below) / max(inside - 1, 1)
    return values.filter(v.between(low, high)).agg(F.percentile(v, place)).first()[0]


def label_summary(train: DataFrame) -> DataFrame:
    """Counts, share of non-positive labels and central values of the label pairs."""
    pairs = train.select("TERMINALNO", "Y").distinct()
    per_driver = pairs.groupBy("TERMINALNO").agg(F.count(F.lit(1)).alias("_labels"))
    drivers = per_driver.agg(F.count(F.lit(1)).alias("drivers"),
                             F.count_if(F.col("_labels") > 1).alias("revised_drivers"))
    stats = pairs.agg(F.count(F.lit(1)).alias("label_rows"),
                      F.count_if(F.col("Y") <= 0).alias("non_positive"),
                      F.min("Y").alias("y_min"), F.max("Y").alias("y_max"),
                      F.avg("Y").alias("y_mean"))
    d = drivers.first()
    med = exact_median(pairs, "Y")
    return stats.select("label_rows", F.lit(d["drivers"]).cast("bigint").alias("drivers"),
                        F.lit(d["revised_drivers"]).cast("bigint").alias("revised_drivers"),
                        "non_positive", "y_min", "y_max", "y_mean",
                        F.lit(med).cast("double").alias("y_50"))

