"""Upload parsing, reading fix tables and the single-file submission writer."""

import os

import pandas as pd
from drivescore.sources.uploads import classify, good_rows, parse_uploads, quarantine, write_outcomes

HEADER = "TERMINALNO,TIME,TRIP_ID,LONGITUDE,LATITUDE,DIRECTION,HEIGHT,SPEED,CALLSTATE,Y"


def _lines(spark):
    # Made-up upload files with dirty lines: CRs, padding, missing tokens, a
    # repeated header, a blank line, short rows, bad numbers and a missing key.
    train = [
        HEADER,
        "1,1000,1,120.5,30.25,90,10,12.5,0,1.5\r",
        " 1 , 1001 , 1 , 120.6 , 30.3 , 91 , NA , , 0 , 1.5 ",
        "",
        HEADER,
        "1,1002,1,abc,30.3,91,10,12,0,1.5",
        "1,1003,1,120.7",
        ",1004,1,120.7,30.3,91,10,12,0,1.5",
        "2,1e3,1,120.7,30.3,91,10,12,0,1.5",
        "2,2000,2,121,31,92,11,NaN,1,0.0",
    ]
    reordered = ["TIME,TERMINALNO,TRIP_ID,LONGITUDE,LATITUDE,DIRECTION,HEIGHT,SPEED,CALLSTATE",
                 "3000,7,1,100,20,0,1,2,0"]
    rows = [("train/a.csv", i + 1, t) for i, t in enumerate(train)]
    rows += [("test/b.csv", i + 1, t) for i, t in enumerate(reordered)]
    return spark.createDataFrame(rows, "upload_file string, line_no int, line string")


def test_lines_are_classified(spark):
    got = classify(_lines(spark)).select("upload_file", "line_no", "kind", "reason") \
        .toPandas().sort_values(["upload_file", "line_no"])
    kinds = dict(zip(zip(got["upload_file"], got["line_no"]), zip(got["kind"], got["reason"])))
    assert kinds[("train/a.csv", 1)] == ("header", None)
    assert kinds[("train/a.csv", 2)] == ("good", None)
    assert kinds[("train/a.csv", 3)] == ("good", None)
    assert kinds[("train/a.csv", 4)] == ("blank", None)
    assert kinds[("train/a.csv", 5)] == ("header", None)
    assert kinds[("train/a.csv", 6)] == ("bad", "bad_value")
    assert kinds[("train/a.csv", 7)] == ("bad", "field_count")
    assert kinds[("train/a.csv", 8)] == ("bad", "missing_key")
    assert kinds[("train/a.csv", 9)] == ("bad", "bad_value")
    assert kinds[("train/a.csv", 10)] == ("good", None)
    assert kinds[("test/b.csv", 2)] == ("good", None)


def test_good_rows_are_typed_by_header_name(spark):
    good, bad = parse_uploads(_lines(spark), by_name=True)
    g = good.toPandas().sort_values(["split", "line_no"], ascending=[False, True]) \
        .reset_index(drop=True)
    assert list(g["split"]) == ["train", "train", "train", "test"]
    assert list(g["line_no"]) == [2, 3, 10, 2]
    first = g.iloc[0]
    assert (first["TERMINALNO"], first["TIME"], first["SPEED"], first["Y"]) == (1, 1000, 12.5, 1.5)
    padded = g.iloc[1]
    assert pd.isna(padded["HEIGHT"]) and pd.isna(padded["SPEED"]) and padded["LONGITUDE"] == 120.6
    assert pd.isna(g.iloc[2]["SPEED"])
    test_row = g.iloc[3]
    # Columns bind by name, so the swapped TIME and TERMINALNO land where they belong.
    assert (test_row["TERMINALNO"], test_row["TIME"]) == (7, 3000)
    assert pd.isna(test_row["Y"])
    assert bad.count() == 4


def test_positional_binding_ignores_header_names(spark):
    good, _ = parse_uploads(_lines(spark), by_name=False)
    row = good.filter("upload_file = 'test/b.csv'").first()
    assert (row["TERMINALNO"], row["TIME"]) == (3000, 7)


def test_stored_outcomes_equal_the_parsed_ones(spark, tmp_path):
    lines = _lines(spark)
    good, bad = parse_uploads(lines)
    for _ in range(2):
        stored = write_outcomes(classify(lines), str(tmp_path / "lines"))
    assert sorted(good_rows(stored).collect(), key=str) == sorted(good.collect(), key=str)
    assert sorted(quarantine(stored).collect(), key=str) == sorted(bad.collect(), key=str)
    assert stored.filter("kind = 'good' AND line IS NOT NULL").count() == 0
