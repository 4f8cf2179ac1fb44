"""Feature jobs against reference SQL, and how often their plans read the fix tables."""

import pytest

from drivescore.plans import features, reference_sql, reports
from drivescore.sources.fixes import FixTables, read_fixes
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = ["trip_max", "path_length", "driving_time", "driving_time_v3", "trip_durations",
        "longest_trip", "features_final", "features_v3", "features_v2"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_sql(spark, name, folder):
    got = getattr(reports, name)(spark, data_dir(folder)).toPandas()
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same_rows(got, duck(data_dir(folder)).sql(sql).df())


@pytest.mark.parametrize("profile", [features.final_unscaled, features.v3_unscaled,
                                     features.v2_unscaled])
def test_profiles_read_each_table_at_most_twice(spark, profile):
    out = profile(read_fixes(spark, FixTables.in_folder(data_dir("sf0.01"))))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    reads = plan.count("FileScan parquet")
    assert 2 <= reads <= 4


def test_gaps_and_steps_cross_hours_and_copies(spark):
    # Made-up fixes: two hours, a late copy of one time in another trip, and a break.
    rows = [(3590, 1, 0.0, 0.0), (3600, 1, 3.0, 4.0), (3600, 9, 3.0, 4.0), (3600, 9, 3.0, 5.0),
            (3660, 2, 3.0, 5.0), (9000, 2, 3.0, 5.0)]
    fixes = spark.createDataFrame(
        [("train", 1, t, trip, lon, lat, i) for i, (t, trip, lon, lat) in enumerate(rows)],
        "split string, TERMINALNO long, TIME long, TRIP_ID long, LONGITUDE double, "
        "LATITUDE double, upload_seq long")
    from drivescore.operators.trajectory import driver_totals
    got = driver_totals(fixes).first()
    assert (got["trip_max"], got["dis"]) == (2, 6.0)
    assert got["dri_time"] == pytest.approx(70 / 60)
    assert got["dri_time_trip_max"] == pytest.approx(1.0)
    assert driver_totals(fixes.limit(0)).count() == 0
