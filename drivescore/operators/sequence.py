"""Ordered operations that stay balanced when one driver holds a large share of rows.

A per-driver ``lag`` window sends all of a driver's rows to one task.  With a
fleet device logging every few seconds, that task can hold a third of the
table.  The helpers here split each ordered series into time buckets: the
window runs per (series, bucket), and a small table of per-bucket boundary
rows, one row per non-empty bucket, carries values across bucket edges.  The
result equals a single window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.session import checkpointed

# Width of the time buckets in seconds.  Smaller buckets spread a hot series
# over more tasks; the boundary table grows with the number of buckets.
DEFAULT_BUCKET_SECONDS = 3600

# monotonically_increasing_id() has the partition's number above these bits.
_RANGE_BITS = 33

# Fixes that one task sorts and sums, about.
TASK_FIXES = 250_000

_BUCKET = "_bucket"
_RN = "_rn"


def time_bucket(time_col: str = "TIME", seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.col(time_col) / F.lit(seconds))


def tasks_for(fixes: DataFrame) -> int:
    """How many tasks share ``fixes`` if each gets about ``TASK_FIXES``, or one per core if that is more."""
    return max(fixes.sparkSession.sparkContext.defaultParallelism, -(-fixes.count() // TASK_FIXES))


def dealt(rows: DataFrame, part: Sequence[str], fixes: DataFrame) -> DataFrame:
    """``rows``, made from ``fixes``, exchanged by ``part`` into tasks of about ``TASK_FIXES`` fixes.

    Left alone, Spark joins partitions up to a size in compressed bytes.  Fixes
    compress so well that such a task would need gigabytes to sort them.
    """
    return rows.repartition(tasks_for(fixes), *part)


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column | None = None,
                  prefix: str = "prev_", has_prev: str = "has_prev") -> DataFrame:
    """Add ``prefix + v``: the value of ``v`` on the previous row of the series.

    A series is the rows sharing ``keys``, ordered by ``order``, which must be
    unique within a series.  ``bucket`` must not decrease along that order
    (the default is the hour of ``TIME``).  ``has_prev`` is false on each
    series' first row, where the previous values are NULL.

    The last row of each bucket comes from a ``max_by`` aggregate, which
    combines map-side, so only one row per bucket and map task is shuffled
    besides the window's own exchange.
    """
    keys, order, values = list(keys), list(order), list(values)
    bucket = time_bucket() if bucket is None else bucket
    part = keys + [_BUCKET]
    src = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    inner = src.select(
        "*",
        F.row_number().over(w).alias(_RN),
        *[F.lag(v).over(w).alias(prefix + v) for v in values],
    )
    last = src.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), _order_key(order)).alias("_last"))
    # The previous non-empty bucket's last row, over one row per bucket.
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = last.select(*part,
                        F.lag(F.lit(1)).over(wb).isNotNull().alias("_edge_has"),
                        *[F.lag(F.col("_last." + v)).over(wb).alias("_edge_" + v)
                          for v in values])
    joined = inner.join(edges, part, "left")
    first = F.col(_RN) == 1
    return joined.select(
        *[c for c in df.columns if not (c.startswith(prefix) and c[len(prefix):] in values)],
        *[F.when(first, F.col("_edge_" + v)).otherwise(F.col(prefix + v)).alias(prefix + v)
          for v in values],
        (~first | F.coalesce(F.col("_edge_has"), F.lit(False))).alias(has_prev),
    )


def with_prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the largest ``value`` among the series' earlier rows (NULL on the first)."""
    keys, order = list(keys), list(order)
    part = keys + [_BUCKET]
    w = (Window.partitionBy(*part).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = df.withColumn(_BUCKET, bucket).withColumn("_within", F.max(value).over(w))
    per_bucket = inner.groupBy(*part).agg(F.max(value).alias("_bmax"))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    edges = per_bucket.select(*part, F.max("_bmax").over(wb).alias("_carried"))
    joined = inner.join(edges, part, "left")
    return joined.select(*df.columns, F.greatest("_within", "_carried").alias(out))


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row in its series' order."""
    keys, order = list(keys), list(order)
    bucket = time_bucket() if bucket is None else bucket
    part = keys + [_BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.withColumn(_BUCKET, bucket).withColumn("_rn", F.row_number().over(w))
    counts = inner.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    edges = counts.select(*part, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    joined = inner.join(edges, part, "left")
    return joined.select(*df.columns, (F.col("_before") + F.col("_rn")).cast("long").alias(out))


def rank_by_hash(df: DataFrame, groups: Sequence[str], key: str, ties: Sequence[str], out: str,
                 bits: int = 10) -> DataFrame:
    """Add ``out``: each row's 0-based place in its group, in the order of a hash.

    ``key`` names a LONG that is spread over its whole range, such as
    ``xxhash64``.  Its top ``bits`` split every group into buckets of fixed
    edges, so a group of any size is ranked by many tasks: rows are numbered
    inside their bucket, and the counts of the buckets before it are added.
    NULL is a group like any other.  Rows equal in ``key`` and ``ties`` take
    an arbitrary order.
    """
    groups = list(groups)
    part = [*groups, _BUCKET]
    src = df.withColumn(_BUCKET, F.shiftright(key, 64 - bits))
    before = (Window.partitionBy(*groups).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (src.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
               .select(*[F.col(c).alias(f"_of_{c}") for c in part],
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    placed = src.withColumn(_RN, F.row_number().over(
        Window.partitionBy(*part).orderBy(key, *ties)))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part]
    return placed.join(offsets, same).select(
        *df.columns, (F.col("_before") + F.col(_RN) - 1).alias(out))


def with_folds(df: DataFrame, order: Sequence[str], folds: int, out: str = "fold") -> DataFrame:
    """Add ``out``: which of ``folds`` runs of nearly equal length, in ``order``, a row is in.

    The table is sorted in ranges and stored.  Spark's row ids then tell a
    row's range and its place there; the ranges' sizes, one row each, give the
    place in the whole table.
    """
    ids = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    ids = ids.withColumn("_range", F.shiftright("_id", _RANGE_BITS))
    sizes = {r[0]: r[1] for r in ids.groupBy("_range").count().collect()}
    before, n = {}, 0
    for part in sorted(sizes):
        before[part], n = n, n + sizes[part]
    starts = df.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "_range long, _before long")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _RANGE_BITS) - 1))
    # The first n % folds runs have one row more than the others.
    size, longer = divmod(n, folds)
    edge = longer * (size + 1)
    fold = F.when(place < edge, F.floor(place / (size + 1))).otherwise(
        longer + F.floor((place - edge) / max(size, 1)))
    return ids.join(F.broadcast(starts), "_range").withColumn(out, fold).select(*df.columns, out)
