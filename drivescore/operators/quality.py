"""Data-quality reports over the raw fix tables: duplicates, late rows, gaps in values.

These read the tables with NaN kept (``raw=True`` at the reader) where NaN
and NULL must be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.operators.sequence import with_position, with_prior_max
from drivescore.schema import FIX_COLUMNS, KEY, UPLOAD_SEQ

# Upload positions per bucket when a series is ordered by upload order.
UPLOAD_BUCKET_ROWS = 1 << 16


def _missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def upload_bucket() -> F.Column:
    return F.floor(F.col(UPLOAD_SEQ) / F.lit(UPLOAD_BUCKET_ROWS))


def with_lateness(fixes: DataFrame) -> DataFrame:
    """Add lateness: how far a row's TIME lies below the largest earlier TIME of its driver.

    Earlier means earlier in upload order.  NULL when the row is not late.
    """
    prior = with_prior_max(fixes, KEY, [UPLOAD_SEQ], "TIME", "_prior", upload_bucket())
    late = F.col("TIME") < F.col("_prior")
    return prior.withColumn("lateness", F.when(late, F.col("_prior") - F.col("TIME"))) \
        .drop("_prior")


def out_of_order_fixes(fixes: DataFrame) -> DataFrame:
    late = with_lateness(fixes).filter(F.col("lateness").isNotNull())
    return late.groupBy(*KEY).agg(F.count(F.lit(1)).alias("late_rows"),
                                  F.max("lateness").cast("long").alias("max_lateness"))


def fix_quality_report(raw: DataFrame) -> DataFrame:
    """One row per population with counts of duplicates, repeats, late rows and gaps."""
    fix_cols = [c for c in FIX_COLUMNS if c in raw.columns]
    base = raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("TERMINALNO").alias("drivers"),
        F.count_if(_missing("HEIGHT")).alias("missing_height"),
        F.count_if(_missing("SPEED")).alias("missing_speed"),
        F.count_if(_missing("LONGITUDE") | _missing("LATITUDE")).alias("missing_position"))
    distinct_rows = raw.select("split", *fix_cols).distinct() \
        .groupBy("split").agg(F.count(F.lit(1)).alias("_distinct"))
    distinct_times = raw.select("split", "TERMINALNO", "TIME").distinct() \
        .groupBy("split").agg(F.count(F.lit(1)).alias("_times"))
    late = with_lateness(raw).groupBy("split").agg(
        F.count_if(F.col("lateness").isNotNull()).alias("late_rows"))
    out = base.join(distinct_rows, "split").join(distinct_times, "split").join(late, "split")
    return out.select(
        "split", "rows", "drivers",
        (F.col("rows") - F.col("_distinct")).alias("exact_duplicates"),
        (F.col("rows") - F.col("_times")).alias("repeated_times"),
        "late_rows", "missing_height", "missing_speed", "missing_position")


def conflicting_time_copies(raw: DataFrame) -> DataFrame:
    """Driver timestamps reported more than once with different contents."""
    fix_cols = [c for c in FIX_COLUMNS if c in raw.columns]
    copies = raw.groupBy("split", *fix_cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_time = copies.groupBy("split", "TERMINALNO", "TIME").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("TRIP_ID").alias("trip_ids"))
    return per_time.filter(F.col("distinct_rows") >= 2)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, present) for every column of every table."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c in FIX_COLUMNS]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            ok = F.col(c).isNotNull()
            if dict(df.dtypes)[c] in ("double", "float"):
                ok = ok & ~F.isnan(F.col(c))
            aggs.append(F.count_if(ok).alias(c))
        counted = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("present")) for c in cols]))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    stacked.alias("_p"))
                     .select("table_name", "_p.column_name", "row_count", "_p.present"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(fixes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in upload order, numbered from 1 (a top-n, not a sort)."""
    head = fixes.orderBy(UPLOAD_SEQ).limit(n)
    w = Window.orderBy(UPLOAD_SEQ)
    return head.select(F.row_number().over(w).cast("int").alias("position"), *FIX_COLUMNS)


def sort_trajectories(fixes: DataFrame) -> DataFrame:
    """Number each driver's rows by (TIME, upload order) from 1 without gaps."""
    numbered = with_position(fixes, KEY, ["TIME", UPLOAD_SEQ], "seq")
    return numbered.select(*KEY, "seq", *[c for c in FIX_COLUMNS if c != "TERMINALNO"])
