"""How far the distributions of features differ between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Scaled features lie between 0 and 1; their values are summed up in this many ranges.
RANGES = 1024
# Digits to which values count as equal.
DIGITS = 9


def distribution_distance(rows: DataFrame, columns: Sequence[str], first: Column) -> DataFrame:
    """Per column, the largest difference between the two groups' shares of values up to any value.

    ``first`` tells the first group's rows; NULLs are skipped.  Returns
    (feature, first_rows, second_rows, distance), the distance NULL if either
    group has no value.

    Equal values are counted before they are exchanged.  Running counts are
    taken inside ranges of values and start from the sums of the lower ranges,
    so no column's values meet in one task.
    """
    value = [F.struct(F.lit(c).alias("feature"), F.round(c, DIGITS).alias("value")) for c in columns]
    values = (rows.select(first.alias("_first"), F.explode(F.array(*value)).alias("v"))
              .select("_first", "v.*").filter("value is not null"))
    counts = (values.groupBy("feature", F.floor(F.col("value") * RANGES).alias("range"), "value")
              .agg(F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b")))
    everything = Window.partitionBy("feature")
    lower = everything.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    sums = sums.select("feature", "range", *[F.sum(c).over(everything).alias(f"all_{c}") for c in "ab"],
                       *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"lower_{c}") for c in "ab"])
    upto = Window.partitionBy("feature", "range").orderBy("value")
    running = counts.select("feature", "range", F.sum("a").over(upto).alias("a"),
                            F.sum("b").over(upto).alias("b")).join(sums, ["feature", "range"])
    share = [F.try_divide(F.col(f"lower_{c}") + F.col(c), F.col(f"all_{c}")) for c in "ab"]
    found = running.groupBy("feature").agg(
        F.max("all_a").alias("a"), F.max("all_b").alias("b"),
        F.max(F.abs(share[0] - share[1])).alias("distance"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("a", F.lit(0)).alias("first_rows"),
        F.coalesce("b", F.lit(0)).alias("second_rows"), "distance")
