"""Merging uploads into the stored fix history: whole results, dates left alone, stops and repeats."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from drivescore.plans import reports
from drivescore.schema import FIX_COLUMNS
from drivescore.sources.store import FixStore
from tests.conftest import assert_same_rows, data_dir

FIX = ("split string, TERMINALNO long, TIME long, TRIP_ID long, LONGITUDE double, LATITUDE double, "
       "DIRECTION double, HEIGHT double, SPEED double, CALLSTATE int, Y double, upload_seq long")
KEY = ["split", "TERMINALNO", "TIME"]
DAY = 86400


def made_up_fixes(spark, *fixes):
    """``fixes``: (driver, time, speed), in upload order."""
    return spark.createDataFrame([("train", driver, time, 1, 120.0, 30.0, 0.0, 5.0, speed, 0, 0.0, i)
                                  for i, (driver, time, speed) in enumerate(fixes)], FIX)


def held(store, spark):
    return sorted(tuple(r) for r in store.read(spark).select("TERMINALNO", "TIME", "SPEED", "date_key").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_and_uploads_are_merged(spark, folder):
    path, columns = data_dir(folder), ["split", *FIX_COLUMNS]
    history = reports.dedup_fixes(spark, path).toPandas()[columns]
    uploads = reports.ingest_upload_csv(spark, path).toPandas().sort_values(["upload_file", "line_no"])
    want = pd.concat([history, uploads[columns]], ignore_index=True).drop_duplicates(KEY)
    assert len(want) > len(history)
    want["date_key"] = pd.to_datetime(want["TIME"] + 8 * 3600, unit="s").dt.strftime("%Y%m%d").astype(int)
    assert_same_rows(reports.update_fix_store(spark, path).toPandas(), want)


def test_stored_rows_stay_and_only_dates_with_new_rows_are_written(spark, tmp_path):
    store = FixStore(str(tmp_path / "fixes"))
    assert store.merge(made_up_fixes(spark, (1, 0, 10.0), (1, 0, 11.0), (1, DAY, 12.0), (2, 2 * DAY, 13.0))) == [
        19700101, 19700102, 19700103]
    # A changed copy of a stored fix, and two new fixes of one driver and time.
    uploads = made_up_fixes(spark, (1, 0, 99.0), (3, DAY, 20.0), (3, DAY, 21.0))
    assert store.merge(uploads) == [19700102]
    want = [(1, 0, 10.0, 19700101), (1, DAY, 12.0, 19700102), (2, 2 * DAY, 13.0, 19700103), (3, DAY, 20.0, 19700102)]
    assert held(store, spark) == want
    assert store.merge(uploads) == []
    assert held(store, spark) == want
    assert [r["TERMINALNO"] for r in store.read(spark, [19700103]).collect()] == [2]


def test_a_merge_that_stopped_is_ignored_and_can_be_repeated(spark, tmp_path):
    store = FixStore(str(tmp_path / "fixes"))
    store.merge(made_up_fixes(spark, (1, 0, 10.0)))
    before = set(os.listdir(store.path))
    uploads = made_up_fixes(spark, (2, 0, 20.0))
    store.merge(uploads)
    # Without its mark a version looks as if its merge had stopped before the end.
    stopped, = set(os.listdir(store.path)) - before
    os.remove(f"{store.path}/{stopped}/_SUCCESS")
    assert held(store, spark) == [(1, 0, 10.0, 19700101)]
    assert store.merge(uploads) == [19700101]
    assert held(store, spark) == [(1, 0, 10.0, 19700101), (2, 0, 20.0, 19700101)]


def test_the_first_upload_counts_by_file_then_line(spark, tmp_path):
    fixes = made_up_fixes(spark, (1, 0, 10.0), (1, 0, 11.0), (1, 0, 12.0))
    order = F.when(F.col("upload_seq") == 1, F.struct(F.lit("a.csv").alias("file"), F.lit(9).alias("line")))
    order = order.otherwise(F.struct(F.lit("b.csv").alias("file"), F.lit(2).alias("line")))
    store = FixStore(str(tmp_path / "fixes"))
    store.merge(fixes.withColumn("upload_seq", order))
    assert held(store, spark) == [(1, 0, 11.0, 19700101)]
