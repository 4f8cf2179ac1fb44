"""Skew-safe ordered helpers equal their single-window or sorted forms."""

import re

import numpy as np
import pandas as pd
import pytest

from drivescore.operators import recent, sequence, trajectory
from drivescore.operators.sequence import rank_by_hash, time_bucket, with_previous
from drivescore.operators.statistics import distinct_value_stats, grouped_median


def _series(spark):
    # Made-up fixes: driver 1 spans several hour buckets with empty hours between
    # them and ties on TIME broken by seq; driver 2 has one row; driver 3 repeats a time.
    rows = []
    seq = 0
    for t in [10, 20, 3590, 3600, 3600, 3605, 7300, 18000, 18000, 18001, 40000]:
        seq += 1
        rows.append((1, t, seq, float(t % 97) if t != 3605 else None))
    rows.append((2, 500, 100, 1.0))
    rows += [(3, 7, 201, 2.0), (3, 7, 200, None), (3, 9, 202, 5.0)]
    return spark.createDataFrame(rows, "id long, TIME long, seq long, v double")


def test_with_previous_equals_one_window(spark):
    df = _series(spark)
    got = with_previous(df, ["id"], ["TIME", "seq"], ["v", "TIME"],
                        bucket=time_bucket("TIME", 3600)).toPandas()
    pdf = df.toPandas().sort_values(["id", "TIME", "seq"])
    pdf["prev_v"] = pdf.groupby("id")["v"].shift(1)
    pdf["prev_TIME"] = pdf.groupby("id")["TIME"].shift(1)
    pdf["has_prev"] = pdf.groupby("id").cumcount() > 0
    got = got.sort_values(["id", "TIME", "seq"]).reset_index(drop=True)
    pdf = pdf.reset_index(drop=True)
    assert list(got["has_prev"]) == list(pdf["has_prev"])
    assert np.allclose(got["prev_v"].astype(float), pdf["prev_v"].astype(float), equal_nan=True)
    assert np.allclose(got["prev_TIME"].astype(float), pdf["prev_TIME"].astype(float),
                       equal_nan=True)


def test_rank_by_hash_is_position_in_each_group(spark):
    from pyspark.sql import functions as F
    # More rows than Spark samples for ranges, and columns besides those of the order.
    df = spark.range(400_000).select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"),
                                     F.lit("x").alias("other"))
    got = rank_by_hash(df, ["g"], "h", ["id"], "place").toPandas()
    ordered = got.sort_values(["g", "h", "id"])
    assert (ordered["place"] == ordered.groupby("g").cumcount()).all()
    assert len(got) == 400_000


@pytest.mark.parametrize("partitions", [1, 8])
def test_grouped_median_equals_numpy(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rng = np.random.default_rng(3)
        rows = [("hot", float(x)) for x in rng.normal(size=5001)]   # one large group
        rows += [("even", v) for v in (1.0, 2.0, 4.0, 8.0)]
        rows += [("one", 5.0), ("nulls", None), ("nulls", 3.0), ("nulls", None), ("nulls", 1.0)]
        rows += [("all_null", None)]
        df = spark.createDataFrame(rows, "g string, value double")
        got = dict(grouped_median(df, ["g"]).collect())
        pdf = pd.DataFrame(rows, columns=["g", "value"])
        for g, part in pdf.groupby("g"):
            vals = part["value"].dropna()
            if len(vals) == 0:
                assert g not in got
            else:
                assert got[g] == pytest.approx(float(np.median(vals)), rel=1e-12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("job", [trajectory.trip_totals, trajectory.first_fix_totals,
                                 recent.filled_readings, recent.recent_speed])
def test_more_fixes_are_dealt_to_more_tasks(spark, monkeypatch, capsys, job):
    monkeypatch.setattr(sequence, "TASK_FIXES", 10)
    fixes = spark.range(995).selectExpr(
        "'train' as split", "id % 7 as TERMINALNO", "id * 60 as TIME", "1L as TRIP_ID", "1.0D as LONGITUDE",
        "2.0D as LATITUDE", "3.0D as HEIGHT", "4.0D as SPEED", "id as upload_seq")
    job(fixes).explain()
    assert re.search(r"hashpartitioning\(.*_hour#\d+L?, 100\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_distinct_values_of_more_fixes_are_dealt_to_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(sequence, "TASK_FIXES", 10)
    fixes = spark.range(995).selectExpr(
        "'train' as split", "id % 7 as TERMINALNO", "id * 60 as TIME", "id % 50 / 20D as LONGITUDE",
        "2.0D as LATITUDE", "nullif(id % 3, 2) * 1D as HEIGHT", "4.0D as SPEED")
    stats = distinct_value_stats(fixes)
    stats.explain()
    plan = capsys.readouterr().out
    for part in ("_hour", "_bucket"):
        assert re.search(rf"hashpartitioning\([^()]*{part}#\d+L?, 100\), REPARTITION_BY_NUM", plan)
    rows = stats.select("lon_50", "lat_50", "heg_50", "heg_mean").distinct().collect()
    assert len(rows) == 1
    # Distinct heights are 0, 1 and a missing one, which counts as another 0.
    assert rows[0][:3] == pytest.approx((1.225, 2.0, 0.0)) and rows[0][3] == pytest.approx(1 / 3)
