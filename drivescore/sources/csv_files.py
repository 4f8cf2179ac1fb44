"""Read GPS fixes from CSV files with a header.

The files of one folder share one header, in any column order; Spark fails
the scan when a file's header differs from the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from drivescore.schema import (FIX_COLUMNS, LABELLED_SCHEMA, MISSING_TOKENS, TRAIN,
                               UNLABELLED_SCHEMA, UPLOAD_SEQ)
from drivescore.session import checkpointed
from drivescore.sources.fixes import in_upload_order


def read_fix_csv(spark: SparkSession, path: str, split: str,
                 columns: Sequence[str] = FIX_COLUMNS) -> DataFrame:
    """Fixes bound by header name: split, the chosen fix columns and upload_seq.

    Missing tokens become NULL, and so does ``Y`` of unlabelled fixes.  A
    header without a needed column, and a value that is not of its column's
    type, are errors; further columns are neither parsed nor stored.

    CSV rows don't know their line, and a large file is read in several blocks.
    The typed rows are therefore stored once, numbered inside their block, and
    placed behind the rows of the file's earlier blocks.
    """
    unknown = set(columns) - set(FIX_COLUMNS)
    if unknown:
        raise ValueError(f"not columns of a fix: {', '.join(sorted(unknown))}")
    known = LABELLED_SCHEMA if split == TRAIN else UNLABELLED_SCHEMA
    schema = [f for f in known if f.name in columns]
    names = spark.read.option("header", True).csv(path).columns
    lacking = [f.name for f in schema if f.name not in names]
    if lacking:
        raise ValueError(f"the header of {path} lacks {', '.join(lacking)}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = spark.read.schema(text).option("header", True).option("enforceSchema", False).csv(path)
    values = [F.when(~F.col(f.name).isin(MISSING_TOKENS), F.col(f.name)).cast(f.dataType)
              .alias(f.name) for f in schema]
    rows = checkpointed(raw.select(
        F.input_file_name().alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), *values))
    earlier = (Window.partitionBy("_file").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (rows.groupBy("_file", "_block")
              .agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))
              .select("_file", "_block", "_start",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    placed = rows.join(blocks, ["_file", "_block"]).withColumn(
        "_row", F.col("_before") + F.col("_at") - F.col("_start"))
    if split != TRAIN and "Y" in columns:
        placed = placed.withColumn("Y", F.lit(None).cast("double"))
    return in_upload_order(placed, raw.inputFiles()).select(
        F.lit(split).alias("split"), *columns, UPLOAD_SEQ)
