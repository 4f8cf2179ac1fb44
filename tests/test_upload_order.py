"""Upload order over several files gives what one file gives."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drivescore.plans import reports
from tests.conftest import assert_same_rows, data_dir

JOBS = ["dedup_fixes", "first_fix_per_driver", "sort_trajectories", "path_length", "out_of_order_fixes"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same fixes as one file and as four, with copies of one time in different files."""
    one, many = (tmp_path_factory.mktemp(n) for n in ("one", "many files"))
    for table in ("fixes_train", "fixes_test"):
        rows = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet").slice(0, 6000)
        again = rows.take(list(range(0, len(rows), 50)))
        again = again.set_column(again.schema.get_field_index("TRIP_ID"), "TRIP_ID",
                                 pa.array([99] * len(again), pa.int64()))
        rows = pa.concat_tables([rows, again])
        pq.write_table(rows, one / f"{table}.parquet")
        (many / f"{table}.parquet").mkdir()
        for i in range(4):
            pq.write_table(rows.slice(i * 1600, 1600), many / f"{table}.parquet" / f"part-{i}.parquet")
    return str(one), str(many)


@pytest.mark.parametrize("name", JOBS)
def test_several_files_equal_one(spark, folders, name):
    one, many = (getattr(reports, name)(spark, f).toPandas() for f in folders)
    assert len(one) > 10
    assert_same_rows(many, one)


def test_calendar_keys_ignore_the_session_zone(spark):
    from drivescore.operators.activity import calendar_keys
    # 02:30 on this day does not exist in New York.
    fix = spark.createDataFrame([("train", 1, 1489285800)], "split string, TERMINALNO long, TIME long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        rows = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows.append(calendar_keys(fix, "UTC").first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0] == rows[1] and rows[0]["time_key"] == 201703120230
