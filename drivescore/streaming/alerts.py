"""Streams that hand on each alert or driving session once and never take it back.

Both keep a small state for each driver.  Their results go to one folder a
micro-batch, which a repeated batch overwrites, so a restart neither loses nor
repeats any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from drivescore.schema import TRAIN, UPLOAD_SEQ
from drivescore.streaming.jobs import StreamPaths, read_fix_stream, start_stream

SPEED_LIMIT = 80
ALERT_SECONDS = 60
BREAK_SECONDS = 1200
LATEST_SECONDS = 3600

ALERTS = "TERMINALNO long, start_time long, alert_time long, alert_speed double"
SESSIONS = "TERMINALNO long, session_start long, session_end long, fixes long, kind string"
CLOSED, TOO_LATE = "session", "too_late"

_NONE = -(1 << 62)


def _in_upload_order(parts: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(parts)).sort_values(UPLOAD_SEQ)


def _stateful(fixes: DataFrame, function: Callable, output: str, state: str) -> DataFrame:
    return fixes.groupBy("TERMINALNO").applyInPandasWithState(
        function, output, state, "append", GroupStateTimeout.NoTimeout)


def _speed_alerts(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State: the latest time seen, when the current run above the limit began, whether it gave an alert."""
    last, start, alerted = state.get if state.exists else (_NONE, _NONE, False)
    rows, found = _in_upload_order(parts), []
    for time, speed in zip(rows["TIME"].tolist(), rows["SPEED"].tolist(), strict=True):
        if time <= last:
            continue
        if speed <= SPEED_LIMIT:
            start = _NONE
        elif start == _NONE or time - last >= BREAK_SECONDS:
            start, alerted = time, False
        elif not alerted and time - start >= ALERT_SECONDS:
            found.append((key[0], start, time, speed))
            alerted = True
        last = time
    state.update((last, start, alerted))
    if found:
        yield pd.DataFrame(found, columns=["TERMINALNO", "start_time", "alert_time", "alert_speed"])


def start_speed_alerts(spark: SparkSession, source: str, paths: StreamPaths,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append an alert when a driver has kept above the speed limit for a minute.

    Fixes without a speed are skipped, and so are those that arrive after a later one.
    """
    fixes = read_fix_stream(spark, source, TRAIN, files_per_batch).filter(F.col("SPEED").isNotNull())
    alerts = _stateful(fixes.select("TERMINALNO", "TIME", "SPEED", UPLOAD_SEQ), _speed_alerts, ALERTS,
                       "last long, start long, alerted boolean")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/alerts/batch_id={batch_id}")

    return start_stream(alerts, paths, handle, available_now)


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{paths.output}/alerts").drop("batch_id")


def _cut(pieces: list[list[int]], times: np.ndarray) -> list[list[int]]:
    """Sessions as [start, end, fixes] from earlier pieces and the sorted times after them."""
    out = [list(p) for p in pieces]
    if len(times):
        for part in np.split(times, np.flatnonzero(np.diff(times) >= BREAK_SECONDS) + 1):
            if out and part[0] - out[-1][1] < BREAK_SECONDS:
                out[-1][1], out[-1][2] = int(part[-1]), out[-1][2] + len(part)
            else:
                out.append([int(part[0]), int(part[-1]), len(part)])
    return out


def _closed_sessions(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
                     ) -> Iterator[pd.DataFrame]:
    """State: the latest time seen and the open sessions.

    Of these, times that a new fix may still come before are kept one by one.
    What is older is summed up in pieces.
    """
    last, pieces, times = _NONE, [], np.empty(0, np.int64)
    if state.exists:
        last, flat, times = state.get
        pieces, times = np.reshape(flat, (-1, 3)).astype(int).tolist(), np.array(times, np.int64)
    new = _in_upload_order(parts)["TIME"].to_numpy(np.int64)
    highest = np.maximum.accumulate(np.concatenate([[last], new]))
    late = new < highest[:-1] - LATEST_SECONDS
    last, times = int(highest[-1]), np.union1d(times, new[~late])
    done = [s for s in _cut(pieces, times) if s[1] + LATEST_SECONDS + BREAK_SECONDS <= last]
    after = done[-1][1] if done else _NONE
    times = times[times > after]
    settled = times < last - LATEST_SECONDS
    pieces = _cut([p for p in pieces if p[1] > after], times[settled])
    state.update((last, [v for p in pieces for v in p], times[~settled].tolist()))
    rows = [(key[0], *s, CLOSED) for s in done]
    if late.any():
        rows.append((key[0], None, None, int(late.sum()), TOO_LATE))
    if rows:
        yield pd.DataFrame(rows, columns=["TERMINALNO", "session_start", "session_end", "fixes", "kind"]
                           ).astype({"session_start": "Int64", "session_end": "Int64"})


def start_closed_sessions(spark: SparkSession, source: str, paths: StreamPaths,
                          available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append each driving session when no fix can join it any more.

    A fix more than an hour older than the driver's latest one is too late and
    enters no session.  Such fixes are counted apart.
    """
    fixes = read_fix_stream(spark, source, TRAIN, files_per_batch)
    sessions = _stateful(fixes.select("TERMINALNO", "TIME", UPLOAD_SEQ), _closed_sessions, SESSIONS,
                         "last long, pieces array<long>, times array<long>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.write.partitionBy("kind").mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{paths.output}/closed_sessions/batch_id={batch_id}"))

    return start_stream(sessions, paths, handle, available_now)


def read_closed_sessions(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """(closed sessions, number of too-late fixes per driver)."""
    rows = spark.read.schema(SESSIONS).parquet(f"{paths.output}/closed_sessions")
    late = rows.filter(F.col("kind") == TOO_LATE).groupBy("TERMINALNO").agg(F.sum("fixes").alias("fixes"))
    return rows.filter(F.col("kind") == CLOSED).drop("kind", "batch_id"), late
