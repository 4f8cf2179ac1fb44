"""Stays against a plain walk over each driver's fixes, driver counts against exact ones, and plans."""

import math

import duckdb
import pandas as pd
import pytest

from drivescore.operators import drift, periods, places
from drivescore.plans import insights
from drivescore.sources.fixes import FixTables, read_fixes
from tests.conftest import assert_same_rows, data_dir

FIX = "split string, TERMINALNO long, TIME long, LONGITUDE double, LATITUDE double, upload_seq long"


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def plain_stays(fixes):
    """``fixes``: (driver, time, lon, lat) with usable positions, one per driver and time."""
    out, group = [], None
    for driver, time, lon, lat in sorted(fixes):
        if group and group["TERMINALNO"] == driver and metres(group["at"], (lon, lat)) <= 100:
            group["end_time"], group["fixes"] = time, group["fixes"] + 1
        else:
            group = {"TERMINALNO": driver, "start_time": time, "end_time": time, "fixes": 1, "at": (lon, lat)}
            out.append(group)
    return [{**g, "longitude": g["at"][0], "latitude": g["at"][1]} for g in out
            if g["end_time"] - g["start_time"] >= 600]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stays_equal_a_plain_walk(spark, folder):
    rows = duckdb.sql(f"""
        SELECT TERMINALNO, TIME, LONGITUDE, LATITUDE FROM (
          SELECT * FROM read_parquet('{data_dir(folder)}/fixes_city.parquet', file_row_number = true)
          QUALIFY row_number() OVER (PARTITION BY TERMINALNO, TIME ORDER BY file_row_number) = 1)
        WHERE LONGITUDE BETWEEN -180 AND 180 AND LATITUDE BETWEEN -90 AND 90
          AND NOT (LONGITUDE = 0 AND LATITUDE = 0)""").fetchall()
    want = pd.DataFrame(plain_stays(rows)).drop(columns="at")
    local = pd.to_datetime(want["start_time"] + 8 * 3600, unit="s")
    want.insert(3, "date_key", local.dt.strftime("%Y%m%d").astype(int))
    assert len(want) > 10
    assert_same_rows(insights.stay_points(spark, data_dir(folder)).toPandas(), want)


def test_slow_drift_moves_the_place(spark):
    # Made-up fixes 40 m apart: no step leaves a place, but the third one after its first fix does.
    step = math.degrees(40 / 6371000)
    rows = [("city", 1, 400 * i, 10.0, i * step, i) for i in range(7)]
    got = places.stay_points(spark.createDataFrame(rows, FIX).select("*")).collect()
    assert [(r["start_time"], r["end_time"], r["fixes"]) for r in got] == [(0, 800, 3), (1200, 2000, 3)]


def test_meetings_across_edges(spark):
    # Made-up fixes at the date line, near a pole and on both sides of the limits.
    step = math.degrees(99 / 6371000)
    rows = [("city", 1, 59, 179.9999, 0.0, 0), ("city", 2, 119, -179.9999, 0.0, 1),
            ("city", 3, 120, 179.9999, 0.0, 2),
            ("city", 4, 0, 0.0, 89.9999, 3), ("city", 5, 60, 180.0, 89.9999, 4),
            ("city", 6, 1000, 50.0, 40.0, 5), ("city", 7, 1000, 50.0, 40.0 + step, 6),
            ("city", 8, 1000, 50.0, 40.0 + 2 * step, 7), ("city", 9, 0, None, 1.0, 8)]
    got = places.drivers_met(spark.createDataFrame(rows, FIX)).collect()
    assert dict(tuple(r) for r in got) == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 8: 1, 9: 0}


def test_drift_of_parted_and_missing_values(spark):
    rows = [(i < 4, 0.1 * i, 0.5, None) for i in range(8)]
    table = spark.createDataFrame(rows, "one boolean, apart double, same double, none double")
    got = drift.distribution_distance(table, ["apart", "same", "none"], table["one"]).collect()
    assert {tuple(r) for r in got} == {("apart", 4, 4, 1.0), ("same", 4, 4, 0.0), ("none", 0, 0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_counts_are_near_exact_ones(spark, folder):
    sql = " UNION ALL ".join(f"""
        SELECT '{split}' AS split, period, CAST(strftime(date_trunc(period, d), '%Y%m%d') AS INTEGER) AS start_key,
               count(*) AS fixes, count(DISTINCT TERMINALNO) AS drivers
        FROM (SELECT TERMINALNO, make_timestamp((TIME + 28800) * 1000000) AS d, unnest(['week', 'month']) AS period
              FROM read_parquet('{data_dir(folder)}/fixes_{split}.parquet')) GROUP BY ALL"""
                             for split in ("train", "test"))
    want = {r[:3]: r[3:] for r in duckdb.sql(sql).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in insights.active_drivers_by_period(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for key, (fixes, drivers) in want.items():
        assert got[key][0] == fixes
        assert abs(got[key][1] - drivers) <= (0.05 * drivers if drivers >= 100 else 0)


def test_trips_are_limited_before_their_exchange(spark):
    fixes = read_fixes(spark, FixTables.in_folder(data_dir("sf0.001")))
    plan = periods.longest_trips_per_day(fixes)._jdf.queryExecution().executedPlan().toString()
    final, partial = plan.index("WindowGroupLimit"), plan.rindex("WindowGroupLimit")
    assert "Exchange hashpartitioning(date_key" in plan[final:partial]
