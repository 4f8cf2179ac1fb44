"""Per-driver statistics: distinct-value statistics, row statistics, phone use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.operators.sequence import tasks_for, time_bucket
from drivescore.schema import KEY

# Width of the value buckets that split a large group's values between tasks.
BUCKETS_PER_UNIT = 16


@dataclass(frozen=True)
class Measure:
    """A column summarised over its distinct values per driver.

    ``zero_fill``: a missing value counts once as an extra 0 (after distinct,
    so a real 0 and a missing value give two zeros); otherwise missing values
    are skipped.  ``stats`` names the outputs: max, min, mean, median, std.
    """

    prefix: str
    column: str
    zero_fill: bool
    stats: tuple[str, ...]


# The final job's distinct-value blocks.
LON = Measure("lon", "LONGITUDE", False, ("max", "min", "median", "std"))
LAT = Measure("lat", "LATITUDE", False, ("max", "min", "median", "std"))
HEG = Measure("heg", "HEIGHT", True, ("max", "min", "mean", "median", "std"))
SPD = Measure("sp", "SPEED", True, ("max", "mean", "median", "std"))
FINAL_MEASURES = (LON, LAT, HEG, SPD)

_SUFFIX = {"max": "_max", "min": "_min", "mean": "_mean", "median": "_50", "std": "_std"}


def value_bucket(value: str) -> Column:
    """The bucket of fixed width that a value is in; NULL is in bucket 0."""
    return F.coalesce(F.floor(F.col(value) * BUCKETS_PER_UNIT), F.lit(0))


def _pairs(fixes: DataFrame, measures: tuple[Measure, ...], keys: list[str]) -> DataFrame:
    """(keys, measure, value): every row exploded into one pair per measure."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m.prefix).alias("measure"), F.col(m.column).cast("double").alias("value"))
        for m in measures]))
    return fixes.select(*keys, pairs.alias("_p")).select(*keys, "_p.measure", "_p.value")


def _zero_filled(measures: tuple[Measure, ...]) -> Column:
    fill = [m.prefix for m in measures if m.zero_fill]
    value = F.when(F.col("value").isNull() & F.col("measure").isin(fill), F.lit(0.0)) \
        .otherwise(F.col("value")) if fill else F.col("value")
    return value.alias("value")


def distinct_values(fixes: DataFrame, measures: tuple[Measure, ...] = FINAL_MEASURES,
                    keys: list[str] = KEY) -> DataFrame:
    """(keys, measure, value): each driver's distinct values of each measure.

    All measures go through one exchange: the pairs are made distinct with a
    partially combined hash aggregate.  A missing value survives as one NULL
    per driver and measure; zero-filled measures turn it into 0 here.
    """
    distinct = _pairs(fixes, measures, keys).distinct()
    return distinct.select(*keys, "measure", _zero_filled(measures))


def bucketed_distinct_values(fixes: DataFrame, measures: tuple[Measure, ...] = FINAL_MEASURES,
                             keys: list[str] = KEY) -> DataFrame:
    """:func:`distinct_values` with their ``_bucket``, in tasks that don't grow with the fixes.

    Fixes are exchanged by driver and hour, and pairs repeated there are dropped.
    The rest is made distinct by driver, measure and value bucket, where
    :func:`grouped_median` needs the values.
    """
    tasks = tasks_for(fixes)
    hourly = fixes.withColumn("_hour", time_bucket()).repartition(tasks, *keys, "_hour")
    part = [*keys, "measure", "_bucket"]
    distinct = (_pairs(hourly, measures, [*keys, "_hour"]).distinct()
                .select(*part[:-1], value_bucket("value").alias("_bucket"), "value")
                .repartition(tasks, *part).distinct())
    return distinct.select(*part, _zero_filled(measures))


def _stat(stat: str, v: Column) -> Column:
    if stat == "max":
        return F.max(v)
    if stat == "min":
        return F.min(v)
    if stat == "mean":
        return F.avg(v)
    if stat == "std":
        return F.stddev_samp(v)
    raise ValueError(stat)


def grouped_median(values: DataFrame, groups: list[str], value: str = "value",
                   out: str = "median") -> DataFrame:
    """Exact, linearly interpolated median of ``value`` per group; NULLs skipped.

    No group's values are gathered in one task: they are numbered inside
    buckets of fixed width, and the counts of a group's earlier buckets, one
    row per bucket, tell which of its buckets hold the middle.
    """
    # NULLs stay, uncounted, in bucket 0: leaving them out, or joining on a NULL
    # bucket, would push a filter below the caller's distinct and repeat its scan.
    # Values that come in their buckets are not exchanged again.
    bucket = F.col("_bucket") if "_bucket" in values.columns else value_bucket(value)
    src = values.select(*groups, F.col(value).alias("_v"), bucket.alias("_bucket"))
    part = [*groups, "_bucket"]
    ranked = src.withColumn("_r", F.row_number().over(
        Window.partitionBy(*part).orderBy(F.asc_nulls_last("_v"))))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (src.groupBy(*part).agg(F.count("_v").alias("_in"))
              .select(*part, "_in", F.sum("_in").over(group).alias("_n"),
                      F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before")))
    lower = F.floor((F.col("_n") - 1) / 2) + 1 - F.col("_before")
    upper = F.ceil((F.col("_n") - 1) / 2) + 1 - F.col("_before")
    middle = counts.select(*part, lower.alias("_low"), upper.alias("_high")).filter(
        (F.col("_in") > 0) & (upper >= 1) & (lower <= F.col("_in")))
    picked = ranked.join(middle, part).filter(F.col("_r").isin(F.col("_low"), F.col("_high")))
    return picked.groupBy(*groups).agg(F.avg("_v").alias(out))


def distinct_value_stats(fixes: DataFrame, measures: tuple[Measure, ...] = FINAL_MEASURES,
                         keys: list[str] = KEY) -> DataFrame:
    """One row per driver with the statistics of each measure's distinct values.

    Max, min, mean and standard deviation are algebraic and combine map-side
    in one aggregate over all measures.  Medians are exact and come from
    :func:`grouped_median` over (driver, measure), then join the aggregate on
    the driver key.
    """
    values = bucketed_distinct_values(fixes, measures, keys)
    aggs = []
    for m in measures:
        v = F.when(F.col("measure") == m.prefix, F.col("value"))
        aggs += [_stat(s, v).cast("double").alias(m.prefix + _SUFFIX[s])
                 for s in m.stats if s != "median"]
    # Drivers with no rows for a measure still get one row from the aggregate.
    stats = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    with_median = [m for m in measures if "median" in m.stats]
    if with_median:
        # Filtering would be pushed below the distinct and split its exchange
        # in two, so the values are only filtered when some measure has no median.
        subset = values if len(with_median) == len(measures) else \
            values.filter(F.col("measure").isin([m.prefix for m in with_median]))
        medians = grouped_median(subset, [*keys, "measure"]).groupBy(*keys).agg(*[
            F.max(F.when(F.col("measure") == m.prefix, F.col("median"))).cast("double")
            .alias(m.prefix + "_50") for m in with_median])
        stats = stats.join(medians, keys, "left")
    order = [m.prefix + _SUFFIX[s] for m in measures for s in m.stats]
    return stats.select(*keys, *order)


def row_weighted_stats(fixes: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Ranges and means over all rows, duplicates included, missing values skipped."""
    return fixes.groupBy(*keys).agg(*row_weighted_aggs())


def row_weighted_aggs() -> list[Column]:
    return [
        F.max("LONGITUDE").alias("lon_max"), F.min("LONGITUDE").alias("lon_min"),
        F.max("LATITUDE").alias("lat_max"), F.min("LATITUDE").alias("lat_min"),
        F.max("HEIGHT").alias("heg_max"), F.min("HEIGHT").alias("heg_min"),
        F.avg("HEIGHT").alias("heg_mean"),
        F.max("SPEED").alias("sp_max"), F.avg("SPEED").alias("sp_mean"),
    ]


def with_spans(stats: DataFrame) -> DataFrame:
    """Add bounding-box spans lon, lat, heg and the volume vol = lon * lat * heg."""
    return (stats
            .withColumn("lon", F.col("lon_max") - F.col("lon_min"))
            .withColumn("lat", F.col("lat_max") - F.col("lat_min"))
            .withColumn("heg", F.col("heg_max") - F.col("heg_min"))
            .withColumn("vol", F.col("lon") * F.col("lat") * F.col("heg")))


def call_state_aggs() -> list[Column]:
    return [
        F.count_if(F.col("CALLSTATE") == 0).alias("call0"),
        F.count_if(F.col("CALLSTATE") > 0).alias("call1"),
    ]


def with_call_ratios(counts: DataFrame) -> DataFrame:
    total = F.col("call0") + F.col("call1")
    return (counts
            .withColumn("call_ratio_0", F.try_divide(F.col("call0").cast("double"), total))
            .withColumn("call_ratio_1", F.try_divide(F.col("call1").cast("double"), total)))


def call_state_counts(fixes: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Rows with the phone idle (0) and in use (> 0); other codes count in neither."""
    return with_call_ratios(fixes.groupBy(*keys).agg(*call_state_aggs()))


def trip_max(rows: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Largest trip number per driver (the jobs' stand-in for a trip count)."""
    return rows.groupBy(*keys).agg(F.max("TRIP_ID").alias("trip_max"))
