"""Label preparation and the early-stopping rule, on small made-up tables."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from drivescore.operators.labels import boxcox_lambda, exact_median, with_holdout
from drivescore.operators.sequence import with_folds


def _loglik(y: np.ndarray, lam: float) -> float:
    t = np.log(y) if lam == 0 else (y ** lam - 1) / lam
    return (lam - 1) * np.log(y).sum() - len(y) / 2 * math.log(t.var())


def test_boxcox_lambda_maximises_likelihood(spark):
    rng = np.random.default_rng(11)
    y = np.concatenate([rng.lognormal(0.3, 0.8, 400), [1e-5, 1e-5, 2.0, 2.0]])
    df = spark.createDataFrame([(float(v),) for v in y], "y_floored double")
    lam, n, _ = boxcox_lambda(df)
    assert n == len(y)
    grid = np.arange(-3, 3, 0.0005)
    brute = grid[np.argmax([_loglik(y, g) for g in grid])]
    assert lam == pytest.approx(brute, abs=2e-3)
    assert _loglik(y, lam) >= _loglik(y, brute) - 1e-6


def test_boxcox_lambda_is_found_outside_the_first_grid(spark):
    y = np.linspace(100, 101, 50) ** (1 / 30)
    lam, n, likelihood = boxcox_lambda(spark.createDataFrame([(float(v),) for v in y], "y_floored double"))
    assert n == 50 and lam > 5
    near = [_loglik(y, lam + d) for d in (-0.5, 0, 0.5)]
    assert max(near) == near[1] == pytest.approx(likelihood, rel=1e-6)


@pytest.mark.parametrize("values", [
    [], [None], [3.0], [1.0, 2.0], [0.0] * 70_000 + [float(i) for i in range(30_000)],
    [float(i * 7919 % 100_003) for i in range(100_003)], [0.0] * 50_000 + [1.0] * 50_000])
def test_median_is_exact(spark, values):
    frame = pd.DataFrame({"v": pd.Series(values, dtype="float64")})
    table = spark.createDataFrame(frame, "v double").selectExpr("nanvl(v, NULL) AS v")
    known = [v for v in values if v is not None]
    expected = float(np.median(known)) if known else None
    assert exact_median(table.repartition(5), "v") == pytest.approx(expected)


def test_boxcox_rejects_constant_labels(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "y_floored double")
    with pytest.raises(ValueError):
        boxcox_lambda(df)


def test_holdout_flags_exact_share_independent_of_partitions(spark):
    rows = spark.createDataFrame([(i, float(i % 7)) for i in range(101)], "TERMINALNO long, Y double")
    a = with_holdout(rows.repartition(1), ["TERMINALNO", "Y"]).filter("holdout")
    b = with_holdout(rows.repartition(7), ["TERMINALNO", "Y"]).filter("holdout")
    ids_a = sorted(r[0] for r in a.select("TERMINALNO").collect())
    ids_b = sorted(r[0] for r in b.select("TERMINALNO").collect())
    assert len(ids_a) == math.ceil(0.2 * 101)
    assert ids_a == ids_b


def test_holdout_of_a_large_table_has_the_exact_share(spark):
    rows = spark.range(400_000).selectExpr("id TERMINALNO", "1.5D Y", "'x' a", "'y' b")
    flagged = with_holdout(rows, ["TERMINALNO", "Y"])
    assert flagged.filter("holdout").count() == 80_000 and flagged.count() == 400_000


def _made_up_rows(n: int = 600) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, (n, 3))
    x[rng.uniform(size=x.shape) < 0.05] = np.nan
    return x, np.sin(6 * np.nan_to_num(x[:, 0], nan=2)) + rng.normal(0, 0.3, n)


def _labelled(spark, n: int = 1500):
    x, y = _made_up_rows(n)
    rows = [(i, float(v), float(v), i % 4 == 0, *map(float, f)) for i, (v, f) in
            enumerate(zip(y, np.nan_to_num(x, nan=0.5), strict=True))]
    return spark.createDataFrame(rows, "TERMINALNO long, Y double, target double, holdout boolean, "
                                       "a double, b double, c double")


@pytest.mark.parametrize("n", [0, 3, 5, 23])
def test_folds_are_contiguous_and_even(spark, n):
    table = spark.range(n).selectExpr(f"{n} - id AS k").repartition(4)
    got = [r["fold"] for r in with_folds(table, ["k"], 5).orderBy("k").collect()]
    assert got == [i for i, part in enumerate(np.array_split(np.arange(n), 5)) for _ in part]
