"""Fixes read from CSV files: binding by header, missing tokens, order over blocks."""

import pytest

from drivescore.schema import FIX_COLUMNS, MISSING_TOKENS, TEST, TRAIN
from drivescore.sources.csv_files import read_fix_csv


def _write(path, columns, rows):
    lines = [",".join(columns)] + [",".join(str(r.get(c, 0)) for c in columns) for r in rows]
    path.write_text("\n".join(lines) + "\n")


def test_order_holds_over_files_and_blocks(spark, tmp_path):
    columns = ["extra", *FIX_COLUMNS[::-1]]
    for n in range(2):
        _write(tmp_path / f"{n}.csv", columns, [{"TIME": n * 3000 + i} for i in range(3000)])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "9000")
        times = [r["TIME"] for r in read_fix_csv(spark, str(tmp_path), TRAIN)
                 .orderBy("upload_seq").select("TIME").collect()]
    finally:
        spark.conf.set(key, before)
    assert times == list(range(6000))


def test_missing_tokens_are_null(spark, tmp_path):
    _write(tmp_path / "a.csv", FIX_COLUMNS[:-1],
           [{"TIME": i, "SPEED": t} for i, t in enumerate(MISSING_TOKENS)] + [{"SPEED": 1.5}])
    rows = read_fix_csv(spark, str(tmp_path), TEST).orderBy("upload_seq").collect()
    assert [r["SPEED"] for r in rows] == [None] * len(MISSING_TOKENS) + [1.5]
    assert all(r["Y"] is None for r in rows)


def test_only_chosen_columns_are_read(spark, tmp_path):
    _write(tmp_path / "a.csv", ["TIME", "SPEED", "HEIGHT"],
           [{"TIME": i, "SPEED": i / 2, "HEIGHT": "no number"} for i in range(3)])
    rows = read_fix_csv(spark, str(tmp_path), TEST, ["SPEED", "TIME"])
    assert rows.columns == ["split", "SPEED", "TIME", "upload_seq"]
    assert [(r["TIME"], r["SPEED"]) for r in rows.orderBy("upload_seq").collect()] == [
        (0, 0.0), (1, 0.5), (2, 1.0)]
    with pytest.raises(ValueError, match="WIDTH"):
        read_fix_csv(spark, str(tmp_path), TEST, ["WIDTH"])


def test_header_without_a_needed_column_fails(spark, tmp_path):
    _write(tmp_path / "a.csv", FIX_COLUMNS[1:], [{}])
    with pytest.raises(ValueError, match="TERMINALNO"):
        read_fix_csv(spark, str(tmp_path), TRAIN)
