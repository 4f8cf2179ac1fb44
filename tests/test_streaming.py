"""Streams that are stopped and started again end where the batch jobs do."""

import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from drivescore.plans import reports
from drivescore.schema import KEY
from drivescore.streaming import alerts, jobs
from drivescore.streaming.tables import VersionedTable
from tests.conftest import assert_same_rows, data_dir

FOLDER = "odd"
FILES = 2


def arrive(table, folder, numbers):
    """Put the given parts of a table into the folder, in the table's order."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // FILES)
    for i in numbers:
        pq.write_table(table.slice(i * size, size), f"{folder}/part_{i:06d}.parquet")


def forget_last_commit(checkpoint):
    """Leave the checkpoint as if the job had stopped before its last batch was confirmed."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def replay(spark, tmp_path, start, tables):
    """Run ``start`` over half of the files, then again over all after an interrupted batch."""
    paths = jobs.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    folders = {name: str(tmp_path / name) for name in tables}
    for numbers in (range(FILES // 2), range(FILES // 2, FILES)):
        for name, table in tables.items():
            arrive(table, folders[name], numbers)
        start(folders, paths).awaitTermination()
        forget_last_commit(paths.checkpoint)
    start(folders, paths).awaitTermination()
    return paths


@pytest.fixture(scope="module")
def fixes():
    return {s: pq.read_table(f"{data_dir(FOLDER)}/fixes_{s}.parquet") for s in ("train", "test")}


def test_first_arrivals_are_appended_once(spark, tmp_path, fixes):
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_dedup(spark, f["train"], p),
                   {"train": fixes["train"]})
    want = reports.dedup_fixes(spark, data_dir(FOLDER)).filter("split = 'train'")
    got = jobs.dedup_table(paths).read(spark).select(*want.columns)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_driving_time_includes_late_rows(spark, tmp_path, fixes):
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_driving_time(spark, f["train"], p),
                   {"train": fixes["train"]})
    want = reports.driving_time(spark, data_dir(FOLDER)).filter("split = 'train'").select(
        *KEY, "dri_time", "ave_dri_time")
    got = VersionedTable(f"{paths.output}/driving_time", tuple(KEY)).read(spark)
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())


def test_late_rows_extend_and_bridge_sessions(spark, tmp_path, fixes):
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_trip_sessions(spark, f["train"], p),
                   {"train": fixes["train"]})
    rows = reports.dedup_fixes(spark, data_dir(FOLDER)).filter("split = 'train'").toPandas()
    rows = rows.sort_values(["TERMINALNO", "TIME"])
    gap = rows.groupby("TERMINALNO")["TIME"].diff()
    rows["session"] = (gap.isna() | (gap >= 1200)).cumsum()
    want = rows.groupby("session").agg(
        TERMINALNO=("TERMINALNO", "first"), session_start=("TIME", "min"),
        session_end=("TIME", "max"), fixes=("TIME", "size"), trips=("TRIP_ID", "nunique"))
    got = VersionedTable(f"{paths.output}/sessions", tuple(KEY)).read(spark).toPandas()
    assert_same_rows(got[list(want.columns)], want.reset_index(drop=True))


def test_latest_position_keeps_the_newest_fix(spark, tmp_path, fixes):
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_latest_position(spark, f, p), fixes)
    sql = """SELECT '{0}' AS split, TERMINALNO, TIME, LONGITUDE, LATITUDE,
                    CASE WHEN NOT isnan(SPEED) THEN SPEED END AS SPEED
             FROM (SELECT *, file_row_number AS n
                   FROM read_parquet('{1}/fixes_{0}.parquet', file_row_number = true))
             WHERE NOT isnan(LONGITUDE) AND NOT isnan(LATITUDE)
             QUALIFY row_number() OVER (PARTITION BY TERMINALNO ORDER BY TIME DESC, n) = 1"""
    want = duckdb.sql(" UNION ALL ".join(
        sql.format(s, data_dir(FOLDER)) for s in ("train", "test"))).df()
    got = VersionedTable(f"{paths.output}/latest_position", tuple(KEY)).read(spark).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_late_fixes_count_in_their_own_hour(spark, tmp_path, fixes):
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_hourly_counts(spark, f["train"], p),
                   {"train": fixes["train"]})
    want = duckdb.sql(f"""
        SELECT TERMINALNO, TIME - TIME % 3600 AS window_start, count(*) AS fixes,
               count(*) FILTER (CALLSTATE > 0) AS phone_fixes,
               max(SPEED) FILTER (NOT isnan(SPEED)) AS max_speed
        FROM read_parquet('{data_dir(FOLDER)}/fixes_train.parquet') GROUP BY ALL""").df()
    got = VersionedTable(f"{paths.output}/hourly", ("TERMINALNO", "window_start")).read(spark)
    assert_same_rows(got.select(*want.columns).toPandas(), want)


def test_lines_wait_for_their_header(spark, tmp_path):
    lines = pq.read_table(f"{data_dir(FOLDER)}/upload_lines.parquet")
    backwards = lines.sort_by([("line_no", "descending")])  # most headers come last
    paths = replay(spark, tmp_path, lambda f, p: jobs.start_ingest(spark, f["lines"], p),
                   {"lines": backwards})
    want = reports.ingest_upload_csv(spark, data_dir(FOLDER))
    got, bad = jobs.read_ingested(spark, paths)
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())
    assert bad.count() == bad.select("upload_file", "line_no").distinct().count() > 0


def by_driver(table):
    """(driver, [(time, speed)]) in upload order."""
    rows = {}
    for driver, time, speed in zip(*(table[c].to_pylist() for c in ("TERMINALNO", "TIME", "SPEED")),
                                   strict=True):
        rows.setdefault(driver, []).append((time, speed))
    return rows.items()


def test_one_alert_for_each_minute_above_the_limit(spark, tmp_path, fixes):
    want = []
    for driver, rows in by_driver(fixes["train"]):
        run, last = [], None
        for time, speed in rows:
            if speed is None or math.isnan(speed) or (last is not None and time <= last):
                continue
            if speed <= 80 or (run and time - last >= 1200):
                run = []
            if speed > 80:
                before, run = run, [*run, time]
                if time - run[0] >= 60 and before[-1] - run[0] < 60:
                    want.append((driver, run[0], time, speed))
            last = time
    paths = replay(spark, tmp_path, lambda f, p: alerts.start_speed_alerts(spark, f["train"], p),
                   {"train": fixes["train"]})
    got = alerts.read_alerts(spark, paths).toPandas()
    assert want
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_sessions_are_given_once_when_closed(spark, tmp_path, fixes):
    want, too_late = [], {}
    for driver, rows in by_driver(fixes["train"]):
        last, times = -math.inf, set()
        for time, _ in rows:
            if time < last - 3600:
                too_late[driver] = too_late.get(driver, 0) + 1
            else:
                times.add(time)
            last = max(last, time)
        sessions = []
        for time in sorted(times):
            if not sessions or time - sessions[-1][-1] >= 1200:
                sessions.append([])
            sessions[-1].append(time)
        want += [(driver, s[0], s[-1], len(s)) for s in sessions if last >= s[-1] + 4800]
    paths = replay(spark, tmp_path, lambda f, p: alerts.start_closed_sessions(spark, f["train"], p),
                   {"train": fixes["train"]})
    got, late = alerts.read_closed_sessions(spark, paths)
    got = got.toPandas()
    assert want and too_late
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))
    assert {r["TERMINALNO"]: r["fixes"] for r in late.collect()} == too_late
