"""Trajectory features: path length, driving time, trips and great-circle distance.

Each driver's fixes form a series ordered by time.  Consecutive-row
differences come from :func:`drivescore.operators.sequence.with_previous`,
which keeps a heavy driver spread over many tasks, and are then summed by an
ordinary grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.functions.calendar import date_key
from drivescore.functions.geo import haversine_km, planar_step
from drivescore.operators.cleaning import first_rows
from drivescore.operators.sequence import dealt, time_bucket, with_previous
from drivescore.schema import DEFAULT_TZ, KEY, UPLOAD_SEQ

MINUTE = 60
BREAK_MINUTES = 20


def trip_totals(fixes: DataFrame, keys: list[str] = KEY, unit_seconds: int = MINUTE,
                threshold: float = BREAK_MINUTES) -> DataFrame:
    """Per (driver, TRIP_ID): seconds driven, path length, and times first reported in the trip.

    ``start`` is the earliest of these times.

    ``seconds`` sums the gaps between a driver's successive times without the
    breaks; ``length`` is the planar length in degrees of the path over
    distinct (time, position) points, where a missing coordinate is 0 and
    points of one time are visited in order of first upload.  Gaps and steps
    count toward the later row's trip.  ``times`` is 0 for a trip that has
    only later copies of times.

    Fixes are exchanged once, by driver and hour.  Everything inside an hour is
    summed there; the step from one hour into the next is added from one row
    per driver, hour and trip.
    """
    part = [*keys, "_hour"]
    points = (dealt(fixes.withColumn("_hour", time_bucket()), part, fixes)
              .groupBy(*part, "TIME", "LONGITUDE", "LATITUDE")
              .agg(F.min_by("TRIP_ID", UPLOAD_SEQ).alias("TRIP_ID"),
                   F.min(UPLOAD_SEQ).alias(UPLOAD_SEQ)))
    at = F.struct("TIME", UPLOAD_SEQ, F.coalesce("LATITUDE", F.lit(0.0)).alias("lat"),
                  F.coalesce("LONGITUDE", F.lit(0.0)).alias("lon"))
    in_order = Window.partitionBy(*part).orderBy("TIME", UPLOAD_SEQ)
    same_time = Window.partitionBy(*part, "TIME").orderBy(UPLOAD_SEQ)
    stepped = (points.withColumn("_at", at)
               .withColumn("_from", F.lag("_at").over(in_order))
               .withColumn("_copy", F.row_number().over(same_time)))

    def seconds(to: str):
        return counted_seconds(unit_seconds, threshold, F.col(f"{to}.TIME") - F.col("_from.TIME"))

    def length(to: str):
        return planar_step(F.col(f"{to}.lat") - F.col("_from.lat"),
                           F.col(f"{to}.lon") - F.col("_from.lon"))

    hourly = stepped.groupBy(*part, "TRIP_ID").agg(
        F.sum(seconds("_at")).alias("_seconds"), F.sum(length("_at")).alias("_length"),
        F.count_if(F.col("_copy") == 1).alias("_times"),
        F.min(F.when(F.col("_copy") == 1, F.col("TIME"))).alias("_start"),
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    earlier = (Window.partitionBy(*keys).orderBy("_hour")
               .rangeBetween(Window.unboundedPreceding, -1))
    starts_hour = F.col("_first") == F.min("_first").over(Window.partitionBy(*part))
    joined = hourly.withColumn("_from", F.when(starts_hour, F.max("_last").over(earlier)))
    zero = F.lit(0)
    return joined.groupBy(*keys, "TRIP_ID").agg(
        F.sum(F.coalesce("_seconds", zero) + F.coalesce(seconds("_first"), zero)).alias("seconds"),
        F.sum(F.coalesce("_length", zero) + F.coalesce(length("_first"), zero)).alias("length"),
        F.sum("_times").alias("times"), F.min("_start").alias("start"))


def driver_totals(fixes: DataFrame, keys: list[str] = KEY, unit_seconds: int = MINUTE,
                  threshold: float = BREAK_MINUTES) -> DataFrame:
    """trip_max, dri_time, dri_time_trip_max and dis per driver, from :func:`trip_totals`.

    Driving times are in ``unit_seconds`` units: integer seconds are summed
    and divided once.
    """
    unit = F.lit(float(unit_seconds))
    return trip_totals(fixes, keys, unit_seconds, threshold).groupBy(*keys).agg(
        F.max(F.when(F.col("times") > 0, F.col("TRIP_ID"))).alias("trip_max"),
        (F.sum("seconds").cast("double") / unit).alias("dri_time"),
        (F.max("seconds").cast("double") / unit).alias("dri_time_trip_max"),
        F.sum("length").alias("dis"))


def without_positions(fixes: DataFrame) -> DataFrame:
    """Fixes for jobs on times alone: the scan then skips both coordinates."""
    return fixes.withColumns({"LONGITUDE": F.lit(0.0), "LATITUDE": F.lit(0.0)})


def first_fix_totals(fixes: DataFrame, keys: list[str] = KEY, unit_seconds: int = MINUTE,
                     threshold: float = BREAK_MINUTES) -> DataFrame:
    """Per driver, over the first fix of each time: row statistics, driving time and path.

    The path ``dis`` visits rows by minute, ties in upload order; an axis'
    change is 0 on the first row or when either value is missing.  Columns:
    trip_max, largest and smallest position, height and speed, heg_mean, sp_mean,
    dri_time and dis.

    As in :func:`trip_totals`, fixes are exchanged once, by driver and hour,
    and one row per driver and hour carries the last fix into the next hour.
    """
    part = [*keys, "_hour"]
    rows = first_rows(dealt(fixes.withColumn("_hour", time_bucket()), part, fixes), [*part, "TIME"])
    at = F.struct(F.floor(F.col("TIME") / MINUTE).alias("minute"), UPLOAD_SEQ, "LATITUDE", "LONGITUDE")

    def seconds(time: Column, earlier: Column):
        gap = F.when(earlier["time"].isNotNull(), time - earlier["time"]).otherwise(F.lit(0))
        return counted_seconds(unit_seconds, threshold, gap)

    def step(to: Column, earlier: Column):
        return planar_step(*[F.coalesce(to[c] - earlier[c], F.lit(0.0))
                             for c in ("LATITUDE", "LONGITUDE")])

    by_time = Window.partitionBy(*part).orderBy("TIME")
    by_minute = Window.partitionBy(*part).orderBy("_at")
    stepped = (rows.withColumn("_at", at)
               .withColumn("_time_from", F.struct(F.lag("TIME").over(by_time).alias("time")))
               .withColumn("_from", F.lag("_at").over(by_minute)))
    means = {"heg_mean": "HEIGHT", "sp_mean": "SPEED"}
    ranges = {"lon": "LONGITUDE", "lat": "LATITUDE", "heg": "HEIGHT", "sp": "SPEED"}
    hourly = stepped.groupBy(*part).agg(
        F.max("TRIP_ID").alias("trip_max"),
        *[F.max(c).alias(f"{p}_max") for p, c in ranges.items()],
        *[F.min(c).alias(f"{p}_min") for p, c in ranges.items()],
        *[F.sum(c).alias(f"_sum_{m}") for m, c in means.items()],
        *[F.count(c).alias(f"_n_{m}") for m, c in means.items()],
        F.sum(seconds(F.col("TIME"), F.col("_time_from"))).alias("_seconds"),
        F.sum(step(F.col("_at"), F.col("_from"))).alias("_length"),
        F.min("TIME").alias("_start"), F.struct(F.max("TIME").alias("time")).alias("_end"),
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    by_hour = Window.partitionBy(*keys).orderBy("_hour")
    joined = (hourly.withColumn("_time_from", F.lag("_end").over(by_hour))
              .withColumn("_from", F.lag("_last").over(by_hour)))
    zero = F.lit(0)
    total = (F.coalesce("_seconds", zero)
             + F.coalesce(seconds(F.col("_start"), F.col("_time_from")), zero))
    return joined.groupBy(*keys).agg(
        F.max("trip_max").alias("trip_max"),
        *[F.max(f"{p}_max").alias(f"{p}_max") for p in ranges],
        *[F.min(f"{p}_min").alias(f"{p}_min") for p in ranges],
        *[F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")).alias(m) for m in means],
        (F.sum(total).cast("double") / float(unit_seconds)).alias("dri_time"),
        F.sum(F.col("_length") + step(F.col("_first"), F.col("_from"))).alias("dis"))


def with_gaps(rows: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Add gap_seconds: TIME minus the series' previous TIME, 0 on the first row."""
    stepped = with_previous(rows, keys, ["TIME", UPLOAD_SEQ], ["TIME"])
    gap = F.when(F.col("has_prev"), F.col("TIME") - F.col("prev_TIME")).otherwise(F.lit(0))
    return stepped.withColumn("gap_seconds", gap.cast("long")).drop("prev_TIME", "has_prev")


def counted_seconds(unit_seconds: int = MINUTE, threshold: float = BREAK_MINUTES,
                    gap: Column | None = None) -> Column:
    """Seconds of a gap that count as driving: all of it, or none from the threshold on."""
    gap = F.col("gap_seconds") if gap is None else gap
    limit = threshold * unit_seconds
    return F.when(gap.cast("double") >= F.lit(float(limit)), F.lit(0)).otherwise(gap)


def per_trip(features: DataFrame, column: str, out: str) -> DataFrame:
    """``column / trip_max``; NULL when trip_max is 0."""
    return features.withColumn(out, F.try_divide(F.col(column).cast("double"),
                                                 F.col("trip_max").cast("double")))


def trip_durations(fixes: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Minutes driven per (driver, TRIP_ID); each gap counts toward the later row's trip."""
    trips = trip_totals(without_positions(fixes), keys).filter("times > 0")
    return trips.select(*keys, "TRIP_ID",
                        (F.col("seconds").cast("double") / MINUTE).alias("trip_minutes"))


def great_circle_steps(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add step_km: great-circle km from the series' previous row, 0 when missing."""
    stepped = with_previous(rows, keys, ["TIME", UPLOAD_SEQ], ["LONGITUDE", "LATITUDE"])
    km = haversine_km(F.col("prev_LONGITUDE"), F.col("prev_LATITUDE"),
                      F.col("LONGITUDE"), F.col("LATITUDE"))
    return stepped.withColumn("step_km", F.coalesce(km, F.lit(0.0)))


def daily_great_circle_km(fixes: DataFrame, tz: str = DEFAULT_TZ,
                          keys: list[str] = KEY) -> DataFrame:
    """km between consecutive fixes of each local day; steps across midnight excluded."""
    dated = fixes.withColumn("date_key", date_key("TIME", tz))
    steps = great_circle_steps(dated, keys + ["date_key"])
    return steps.groupBy(*keys, "date_key").agg(F.sum("step_km").alias("km"))


def total_great_circle_km(fixes: DataFrame, tz: str = DEFAULT_TZ,
                          keys: list[str] = KEY) -> DataFrame:
    daily = daily_great_circle_km(fixes, tz, keys)
    return daily.groupBy(*keys).agg(F.sum("km").alias("km"),
                                    F.count(F.lit(1)).alias("days"))


def trip_summary(rows: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """One row per (driver, TRIP_ID) of de-duplicated rows: span, fixes, km, speed, phone use."""
    steps = great_circle_steps(rows, keys + ["TRIP_ID"])
    return steps.groupBy(*keys, "TRIP_ID").agg(
        F.min("TIME").alias("start_time"), F.max("TIME").alias("end_time"),
        F.count(F.lit(1)).alias("fixes"), F.sum("step_km").alias("km"),
        F.max("SPEED").alias("max_speed"),
        F.count_if(F.col("CALLSTATE") > 0).alias("phone_fixes"))


def session_pieces(rows: DataFrame, keys: list[str] = KEY,
                   break_seconds: int = BREAK_MINUTES * MINUTE) -> DataFrame:
    """De-duplicated rows cut into driving sessions inside each hour.

    A piece starts at an hour's first row and after each break.  One row per
    (driver, hour, piece_start, TRIP_ID), with the trip's fixes and last time.
    """
    part = [*keys, "hour"]
    in_order = Window.partitionBy(*part).orderBy("TIME")
    gap = F.col("TIME") - F.lag("TIME").over(in_order)
    opens = F.when(F.coalesce(gap >= break_seconds, F.lit(True)), F.col("TIME"))
    return (rows.select(*keys, "TIME", "TRIP_ID", time_bucket().alias("hour"))
            .withColumn("_opens", opens)
            .withColumn("piece_start", F.max("_opens").over(in_order))
            .groupBy(*part, "piece_start", "TRIP_ID")
            .agg(F.max("TIME").alias("piece_end"), F.count(F.lit(1)).alias("fixes")))


def driving_sessions(pieces: DataFrame, keys: list[str] = KEY,
                     break_seconds: int = BREAK_MINUTES * MINUTE) -> DataFrame:
    """One row per session, joined from the pieces of its hours.

    ``trip_max`` is the session's largest TRIP_ID, ``trips`` the number of
    different ones.
    """
    so_far = Window.partitionBy(*keys).orderBy("piece_start")
    earlier = so_far.rangeBetween(Window.unboundedPreceding, -1)
    gap = F.col("piece_start") - F.max("piece_end").over(earlier)
    opens = F.when(F.coalesce(gap >= break_seconds, F.lit(True)), F.col("piece_start"))
    return (pieces.withColumn("_opens", opens)
            .withColumn("session_start", F.max("_opens").over(so_far))
            .groupBy(*keys, "session_start")
            .agg(F.max("piece_end").alias("session_end"), F.sum("fixes").alias("fixes"),
                 F.countDistinct("TRIP_ID").alias("trips"), F.max("TRIP_ID").alias("trip_max")))
