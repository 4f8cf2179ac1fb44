"""Read GPS fix tables into one typed DataFrame with population and upload order.

Every fix row gets

* ``split``: ``'train'`` for labelled drivers, ``'test'`` for drivers to score;
  a driver is (``split``, ``TERMINALNO``), since ids are unique per population only;
* ``upload_seq``: a long that orders rows by file path, then by row position in
  the file.  Keep-first de-duplication and sort ties depend on upload order,
  which a shuffle destroys, so it is captured at the scan from the Parquet
  ``_metadata.row_index`` column.

NaN becomes NULL on read, so that aggregates skip missing values the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.schema import (DOUBLE_COLUMNS, FIX_COLUMNS, LABELLED_SCHEMA, TEST,
                               TRAIN, UNLABELLED_SCHEMA, UPLOAD_SEQ)

# Row positions take the low 40 bits of upload_seq; the file number the rest.
ROW_BITS = 40


@dataclass(frozen=True)
class FixTables:
    """Locations of the tables one job reads."""

    train: str
    test: str
    uploads: str | None = None
    settings: str | None = None
    city: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "FixTables":
        """The standard table names inside one folder."""
        folder = folder.rstrip("/")
        return cls(train=f"{folder}/fixes_train.parquet",
                   test=f"{folder}/fixes_test.parquet",
                   uploads=f"{folder}/upload_lines.parquet",
                   settings=f"{folder}/boost_settings.parquet",
                   city=f"{folder}/fixes_city.parquet")


def nan_to_null(c: str) -> Column:
    """NULL where a double column holds NaN, so aggregates skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def in_upload_order(rows: DataFrame, files: list[str]) -> DataFrame:
    """Turn ``_file`` and ``_row`` into upload_seq: the file's number in path order, then the row."""
    # Arrow data keeps its size known, so that the planner can choose the join by it.
    numbered = rows.sparkSession.createDataFrame(pa.table({
        "_file": pa.array(sorted(files), pa.string()),
        "_file_no": pa.array(range(len(files)), pa.int64())}))
    known = F.coalesce("_file_no", F.raise_error(F.concat(F.lit("file not listed: "), "_file")))
    return (rows.join(numbered, "_file", "left")
            .withColumn(UPLOAD_SEQ, F.shiftleft(known.cast("long"), ROW_BITS) + F.col("_row"))
            .drop("_file", "_file_no", "_row"))


def read_fix_table(spark: SparkSession, path: str, split: str,
                   labelled: bool | None = None, nan_as_null: bool = True) -> DataFrame:
    """One fix table, bound by column name to the fixed schema.

    ``labelled`` defaults to ``split == 'train'``; unlabelled tables get a
    NULL ``Y``.  ``nan_as_null=False`` keeps NaN for reports that must tell it
    from NULL.  Output columns: split, the ten fix columns, upload_seq.
    """
    if labelled is None:
        labelled = split == TRAIN
    schema = LABELLED_SCHEMA if labelled else UNLABELLED_SCHEMA
    raw = spark.read.schema(schema).parquet(path)
    raw = in_upload_order(raw.withColumn("_file", F.input_file_name())
                          .withColumn("_row", F.col("_metadata.row_index")), raw.inputFiles())
    cols = []
    for c in FIX_COLUMNS:
        if c not in schema.fieldNames():
            cols.append(F.lit(None).cast("double").alias(c))
        elif c in DOUBLE_COLUMNS and nan_as_null:
            cols.append(nan_to_null(c))
        else:
            cols.append(F.col(c))
    return raw.select(F.lit(split).alias("split"), *cols, F.col(UPLOAD_SEQ))


def read_fixes(spark: SparkSession, tables: FixTables, nan_as_null: bool = True) -> DataFrame:
    """Both populations in one DataFrame, aligned by column name, duplicates kept."""
    train = read_fix_table(spark, tables.train, TRAIN, nan_as_null=nan_as_null)
    test = read_fix_table(spark, tables.test, TEST, nan_as_null=nan_as_null)
    return train.unionByName(test)

