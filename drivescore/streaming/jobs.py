"""Streaming versions of ingest, de-duplication and per-driver features.

Every job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder and writes to tables of ``drivescore.streaming.tables``.
With ``available_now=True`` a job processes what has arrived, in one micro-batch
per ``files_per_batch`` files, and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drivescore.operators.sequence import time_bucket
from drivescore.operators.trajectory import MINUTE, driving_sessions, per_trip, session_pieces
from drivescore.schema import (DOUBLE_COLUMNS, FIX_COLUMNS, KEY, LABELLED_SCHEMA, TRAIN,
                               UNLABELLED_SCHEMA, UPLOAD_SEQ)
from drivescore.sources.fixes import ROW_BITS
from drivescore.sources.uploads import classify, file_headers, good_rows, quarantine
from drivescore.streaming.tables import FirstArrivals, VersionedTable


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    checkpoint: str
    output: str


def file_sequence(path: Column) -> Column:
    """The number at the end of a file name (before its extension)."""
    # Searched in the whole path, every digit of its folders would cost a try for each row.
    name = F.substring_index(path, "/", -1)
    return F.regexp_extract(name, r"(\d+)(\.[A-Za-z0-9]+)*$", 1).cast("long")


def read_fix_stream(spark: SparkSession, source: str, split: str = TRAIN,
                    files_per_batch: int = 1) -> DataFrame:
    """Fixes arriving as Parquet files; adds split and upload_seq, NaN as NULL."""
    schema = LABELLED_SCHEMA if split == TRAIN else UNLABELLED_SCHEMA
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source))
    seq = F.shiftleft(file_sequence(F.col("_metadata.file_path")), ROW_BITS) + \
        F.col("_metadata.row_index")
    cols = []
    for c in FIX_COLUMNS:
        if c not in schema.fieldNames():
            cols.append(F.lit(None).cast("double").alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(F.lit(split).alias("split"), *cols, seq.alias(UPLOAD_SEQ))


def start_stream(df: DataFrame, paths: StreamPaths, handler, available_now: bool,
                 output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


# First arrival per driver and timestamp ------------------------------------------

def dedup_table(paths: StreamPaths) -> FirstArrivals:
    return FirstArrivals(f"{paths.output}/dedup")


def start_dedup(spark: SparkSession, source: str, paths: StreamPaths,
                available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append each (driver, time) once; copies that arrive later are dropped, however late."""
    table = dedup_table(paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    return start_stream(read_fix_stream(spark, source, TRAIN, files_per_batch), paths, handle,
                        available_now)


# Driving sessions, kept up to date around the rows that arrive ------------------------

def _start_sessions(spark: SparkSession, source: str, paths: StreamPaths, name: str,
                    summarise: Callable[[DataFrame], DataFrame], available_now: bool,
                    files_per_batch: int) -> StreamingQuery:
    """Keep ``summarise(sessions)`` per driver in the table ``name``.

    A batch cuts anew only the hours it brings fixes for, and reads the stored
    fixes of those days.  The sessions of its drivers are then joined from
    stored pieces, a few rows for each hour driven.
    """
    arrivals = FirstArrivals(f"{paths.output}/{name}_fixes")
    pieces = VersionedTable(f"{paths.output}/{name}_pieces", (*KEY, "hour"))
    result = VersionedTable(f"{paths.output}/{name}", tuple(KEY))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = arrivals.append(batch, batch_id)
        hours = new.select(*KEY, time_bucket().alias("_hour")).distinct()
        around = (arrivals.read(s, near=new).withColumn("_hour", time_bucket())
                  .join(hours, [*KEY, "_hour"], "left_semi"))
        pieces.write(session_pieces(around), batch_id)
        current = pieces.read(s).join(new.select(*KEY).distinct(), KEY, "left_semi")
        result.write(summarise(driving_sessions(current)), batch_id)

    return start_stream(read_fix_stream(spark, source, TRAIN, files_per_batch), paths, handle,
                        available_now)


def start_driving_time(spark: SparkSession, source: str, paths: StreamPaths,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Minutes driven per driver: the length of all its sessions, which leave out the breaks."""

    def total(sessions: DataFrame) -> DataFrame:
        seconds = F.sum(F.col("session_end") - F.col("session_start"))
        drivers = sessions.groupBy(*KEY).agg((seconds / MINUTE).alias("dri_time"),
                                             F.max("trip_max").alias("trip_max"))
        return per_trip(drivers, "dri_time", "ave_dri_time").drop("trip_max")

    return _start_sessions(spark, source, paths, "driving_time", total, available_now,
                           files_per_batch)


def start_trip_sessions(spark: SparkSession, source: str, paths: StreamPaths,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    return _start_sessions(spark, source, paths, "sessions", lambda s: s.drop("trip_max"),
                           available_now, files_per_batch)


# Latest position and hourly counts: streaming aggregates ---------------------------

def latest_positions(fixes: DataFrame) -> DataFrame:
    """Per driver, the valid-position row with the largest TIME, earliest arrival on ties."""
    valid = fixes.filter(F.col("LONGITUDE").isNotNull() & F.col("LATITUDE").isNotNull())
    order = F.struct(F.col("TIME"), (-F.col(UPLOAD_SEQ)).alias("_first"))
    row = F.struct("TIME", "LONGITUDE", "LATITUDE", "SPEED")
    return valid.groupBy(*KEY).agg(F.max_by(row, order).alias("_r")) \
        .select(*KEY, "_r.TIME", "_r.LONGITUDE", "_r.LATITUDE", "_r.SPEED")


def start_latest_position(spark: SparkSession, sources: dict[str, str], paths: StreamPaths,
                          available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """``sources`` maps split ('train', 'test') to its arriving-files folder."""
    streams = [read_fix_stream(spark, src, split, files_per_batch) for split, src in sources.items()]
    fixes = streams[0]
    for s in streams[1:]:
        fixes = fixes.unionByName(s)
    table = VersionedTable(f"{paths.output}/latest_position", tuple(KEY))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return start_stream(latest_positions(fixes), paths, handle, available_now, "update")


def hourly_counts(fixes: DataFrame) -> DataFrame:
    window_start = F.col("TIME") - F.pmod(F.col("TIME"), F.lit(3600))
    return fixes.groupBy("TERMINALNO", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("fixes"), F.count_if(F.col("CALLSTATE") > 0).alias("phone_fixes"),
        F.max("SPEED").alias("max_speed"))


def start_hourly_counts(spark: SparkSession, source: str, paths: StreamPaths,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Hour windows stay open for late fixes (no watermark), so state grows with windows."""
    table = VersionedTable(f"{paths.output}/hourly", ("TERMINALNO", "window_start"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    fixes = read_fix_stream(spark, source, TRAIN, files_per_batch)
    return start_stream(hourly_counts(fixes), paths, handle, available_now, "update")


# Upload ingest -------------------------------------------------------------------------

def start_ingest(spark: SparkSession, source: str, paths: StreamPaths,
                 available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Parse arriving upload lines; lines that come before their file's header wait.

    Headers and waiting lines are tables under ``paths.output``; a batch reads
    the versions written by earlier batches only, so a replay sees the same
    input and rewrites the same output.
    """
    lines = (spark.readStream.schema("upload_file string, line_no bigint, line string")
             .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    out = paths.output
    empty_lines = "upload_file string, line_no bigint, line string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_headers = file_headers(batch)
        new_headers.write.mode("overwrite").parquet(f"{out}/headers/batch_id={batch_id}")
        headers = s.read.parquet(f"{out}/headers").filter(F.col("batch_id") <= batch_id) \
            .drop("batch_id")
        waiting = VersionedTable(f"{out}/waiting", ("upload_file",))
        before = (waiting.read(s, before=batch_id).filter(F.col("line_no").isNotNull())
                  if waiting.exists(s) else s.createDataFrame([], empty_lines))
        pending = before.unionByName(batch.select("upload_file", "line_no", "line"))
        ready = pending.join(headers.select("upload_file"), "upload_file", "left_semi")
        still = pending.join(headers.select("upload_file"), "upload_file", "left_anti")
        c = classify(ready, by_name=True, headers=headers).cache()
        good_rows(c).write.mode("overwrite").parquet(f"{out}/fixes/batch_id={batch_id}")
        quarantine(c).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        # Replace the waiting lines of every file seen so far, including emptied ones.
        files = pending.select("upload_file").distinct()
        marker = files.join(still, "upload_file", "left").select(
            "upload_file", "line_no", "line")
        waiting.write(marker, batch_id)
        c.unpersist()

    return start_stream(lines, paths, handle, available_now)


def read_ingested(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """(typed fixes, quarantine) written so far, one row per line."""
    return (spark.read.parquet(f"{paths.output}/fixes").drop("batch_id"),
            spark.read.parquet(f"{paths.output}/quarantine").drop("batch_id"))
