"""Reports without one exact answer stay within their promised rank; the upload audit adds up."""

import math

import pandas as pd

from drivescore.operators.approx import approx_km_deciles, approx_speed_median
from drivescore.plans import reports
from tests.conftest import data_dir


def test_speed_median_is_a_value_near_the_middle(spark):
    # Made-up speeds: one large driver with repeats and a missing value, and one with a single fix.
    speeds = [("train", 1, float(v % 4001) + 1) for v in range(9000)]
    rows = [*speeds, ("train", 1, None), ("test", 1, None)]
    got = approx_speed_median(spark.createDataFrame(rows, "split string, TERMINALNO long, SPEED double"))
    found = {r["split"]: r for r in got.collect()}
    values = sorted({v for _, _, v in speeds} | {0.0})
    m = len(values)
    rank = values.index(found["train"]["sp_50_approx"]) + 1
    assert found["train"]["values"] == m
    assert math.floor(0.49 * (m - 1)) + 1 <= rank <= math.ceil(0.51 * (m - 1)) + 1
    assert (found["test"]["values"], found["test"]["sp_50_approx"]) == (1, 0.0)


def test_km_deciles_are_near_their_rank(spark):
    n = 5003
    trips = spark.range(n).selectExpr("double(id * 7919 % 5003) AS km")
    got = approx_km_deciles(trips).collect()
    assert [r["decile"] for r in got] == list(range(1, 10))
    for r in got:
        assert r["trips"] == n
        assert abs(r["km_approx"] + 1 - r["decile"] * n / 10) <= 0.01 * n + 1


def test_audit_accounts_for_every_line(spark):
    folder = data_dir("odd")
    audit = reports.upload_file_audit(spark, folder).toPandas().set_index("upload_file")
    parts = audit[["good", "quarantined", "blank", "repeated_headers"]].sum(axis=1)
    assert (audit["lines"] == 1 + parts).all()
    lines = pd.read_parquet(f"{folder}/upload_lines.parquet").groupby("upload_file").size()
    assert audit["lines"].to_dict() == lines.to_dict()
    good = reports.ingest_upload_csv(spark, folder).toPandas().groupby("upload_file").size()
    assert audit["good"].to_dict() == good.reindex(audit.index, fill_value=0).to_dict()
