"""Where drivers travel, stay and meet."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.functions.calendar import date_key
from drivescore.functions.geo import EARTH_RADIUS_KM, haversine_m
from drivescore.operators.cleaning import clean_fixes, dedup_fixes
from drivescore.operators.sequence import time_bucket, with_previous, with_prior_max
from drivescore.schema import DEFAULT_TZ, KEY, UPLOAD_SEQ

BREAK_SECONDS = 1200
MEETING_METRES = 100
MEETING_SECONDS = 60
STAY_METRES = 100
STAY_SECONDS = 600
CELLS_PER_DEGREE = 10

_EARTH_RADIUS_M = 1000 * EARTH_RADIUS_KM


def unrecorded_travel(fixes: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """Per driver, metres between fixes, and those of steps that took ``break_seconds`` or more.

    Only fixes with a usable position count; drivers without two of them have 0 metres.
    """
    rows = clean_fixes(dedup_fixes(fixes)).select(*KEY, "TIME", "LONGITUDE", "LATITUDE", UPLOAD_SEQ)
    steps = with_previous(rows, KEY, ["TIME", UPLOAD_SEQ], ["TIME", "LONGITUDE", "LATITUDE"])
    metres = haversine_m(F.col("prev_LONGITUDE"), F.col("prev_LATITUDE"),
                         F.col("LONGITUDE"), F.col("LATITUDE"))
    is_break = F.col("TIME") - F.col("prev_TIME") >= break_seconds
    moved = steps.groupBy(*KEY).agg(F.count_if(is_break).alias("breaks"),
                                    F.sum(F.when(is_break, metres)).alias("break_metres"),
                                    F.sum(metres).alias("metres"))
    everyone = fixes.select(*KEY).distinct().join(moved, KEY, "left").fillna(
        0, ["breaks", "break_metres", "metres"])
    share = F.when(F.col("metres") > 0, F.col("break_metres") / F.col("metres"))
    return everyone.withColumn("unrecorded_share", share)


def territory_risk(fixes: DataFrame) -> DataFrame:
    """Per map cell, its fixes, its drivers and the mean of their labels, each label once a driver."""
    rows = clean_fixes(dedup_fixes(fixes))

    def cell(c: str) -> Column:
        return F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int")

    cells = ["cell_lon", "cell_lat"]
    labels = rows.groupBy(cell("LONGITUDE").alias("cell_lon"), cell("LATITUDE").alias("cell_lat"),
                          "TERMINALNO", "Y").agg(F.count(F.lit(1)).alias("fixes"))
    drivers = labels.groupBy(*cells, "TERMINALNO").agg(
        F.sum("fixes").alias("fixes"), F.count("Y").alias("labels"), F.sum("Y").alias("sum"))
    return drivers.groupBy(*cells).agg(
        F.sum("fixes").alias("fixes"), F.count(F.lit(1)).alias("drivers"),
        F.try_divide(F.sum("sum"), F.sum("labels")).alias("mean_label"))


def drivers_met(fixes: DataFrame, metres: float = MEETING_METRES,
                seconds: int = MEETING_SECONDS) -> DataFrame:
    """Per driver, how many others had a fix within ``metres`` and ``seconds`` of one of its own.

    Space, as seen from the earth's centre, and time are cut into boxes twice
    as long as the limits.  Each fix stands in its own box and looks into those
    that its limits reach, two a direction at most, so near fixes are found
    across all edges, at the date line and the poles too.  A box lasts two
    minutes, which parts a device that logs every second over many boxes; both
    sides of the join come straight from an exchange, so Spark splits boxes
    that are crowded all the same.
    """
    lon, lat = F.radians("LONGITUDE"), F.radians("LATITUDE")
    axes = {"x": F.cos(lat) * F.cos(lon) * _EARTH_RADIUS_M, "y": F.cos(lat) * F.sin(lon) * _EARTH_RADIUS_M,
            "z": F.sin(lat) * _EARTH_RADIUS_M, "t": F.col("TIME").cast("double")}
    # A little more than the limits, for rounding.
    reach = {a: 1.001 * (seconds if a == "t" else metres) for a in axes}
    rows = clean_fixes(fixes).select("TERMINALNO", "TIME", "LONGITUDE", "LATITUDE")

    def box(a: str, shift: float) -> Column:
        return F.floor((axes[a] + shift * reach[a]) / (2 * reach[a]))

    own = rows.select("*", *[box(a, 0).alias(a) for a in axes])
    others = rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns],
                         *[F.array_distinct(F.array(box(a, -1), box(a, 1))).alias(a) for a in axes])
    for a in axes:
        others = others.withColumn(a, F.explode(a))
    apart = haversine_m(F.col("LONGITUDE"), F.col("LATITUDE"),
                        F.col("other_LONGITUDE"), F.col("other_LATITUDE"))
    pairs = (own.join(others, list(axes))
             .filter((F.col("TERMINALNO") < F.col("other_TERMINALNO"))
                     & (F.abs(F.col("TIME") - F.col("other_TIME")) <= seconds) & (apart <= metres))
             .select("TERMINALNO", "other_TERMINALNO").distinct())
    met = (pairs.select(F.explode(F.array("TERMINALNO", "other_TERMINALNO")).alias("TERMINALNO"))
           .groupBy("TERMINALNO").agg(F.count(F.lit(1)).alias("drivers_met")))
    return (fixes.select("TERMINALNO").distinct().join(met, "TERMINALNO", "left")
            .fillna(0, ["drivers_met"]))


def _metres(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    phi1, phi2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((phi2 - phi1) / 2) ** 2 + math.cos(phi1) * math.cos(phi2)
         * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * _EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


_STAY = "TERMINALNO long, start_time long, end_time long, fixes long, longitude double, latitude double"


def _stays(metres: float, seconds: int):
    """Cut each leg's fixes into groups around their first fix; gives those that last long enough."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leg, group, found = None, None, []

        def close() -> None:
            if group and group[2] - group[1] >= seconds:
                found.append(tuple(group))

        for batch in batches:
            for driver, start, time, lon, lat in batch.itertuples(index=False, name=None):
                if leg == (driver, start) and _metres(group[4], group[5], lon, lat) <= metres:
                    group[2], group[3] = time, group[3] + 1
                else:
                    close()
                    leg, group = (driver, start), [driver, time, time, 1, lon, lat]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in _STAY.split(", ")])
            found = []
        close()
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _STAY.split(", ")])

    return cut


def stay_points(fixes: DataFrame, metres: float = STAY_METRES, seconds: int = STAY_SECONDS,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """The places where each driver stayed within ``metres`` of a first fix for ``seconds`` or more.

    The first fix that is farther away starts the next place, so each place
    depends on the one before.  A step of more than twice the distance leads
    out of any place, though.  It ends a leg, and legs are cut into places
    independently and one fix at a time, whatever their length.
    """
    rows = clean_fixes(dedup_fixes(fixes)).select(*KEY, "TIME", "LONGITUDE", "LATITUDE", UPLOAD_SEQ)
    steps = with_previous(rows, KEY, ["TIME", UPLOAD_SEQ], ["LONGITUDE", "LATITUDE"])
    far = haversine_m(F.col("prev_LONGITUDE"), F.col("prev_LATITUDE"),
                      F.col("LONGITUDE"), F.col("LATITUDE")) > 2.001 * metres
    starts = F.when(~F.col("has_prev") | far, F.col("TIME"))
    legs = with_prior_max(steps.withColumn("_starts", starts), KEY, ["TIME", UPLOAD_SEQ], "_starts",
                          "_started", time_bucket())
    dealt = legs.select("TERMINALNO", F.coalesce("_starts", "_started").alias("leg"), "TIME",
                        "LONGITUDE", "LATITUDE").repartition("TERMINALNO", "leg")
    stays = dealt.sortWithinPartitions("TERMINALNO", "leg", "TIME").mapInPandas(
        _stays(metres, seconds), _STAY)
    return stays.select("TERMINALNO", "start_time", "end_time",
                        date_key("start_time", tz).alias("date_key"), "fixes", "longitude", "latitude")
