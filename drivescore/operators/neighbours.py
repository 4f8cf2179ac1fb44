"""For each row of one table the nearest rows of another: exact, without comparing all pairs.

Some rows serve as landmarks, and every row belongs to the cell of its nearest
one.  A query's k nearest landmarks are rows themselves, so nothing farther than
the k-th can be among its k nearest rows, and cells that lie farther need no
visit.  Cells are compared in pieces of limited size, so a cell that holds a
large share of all rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Landmarks at most.  Their values are held by the Spark driver and by every task.
LANDMARKS = 256
# Rows of a cell, and queries that visit it, that meet in one task, about.
PIECE = 10_000
# Distances are rounded to so many decimals before they are compared.
DECIMALS = 9
# Distances held at once.
_BLOCK = 2_000_000
# More than rounding can change a distance.
_SLACK = 1e-7


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``.

    A value missing on one side counts as a difference of 1, on both sides as none.
    """
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        gap = np.subtract.outer(x, y)
        if np.isnan(x).any() or np.isnan(y).any():
            gap = np.where(np.isnan(gap), np.logical_xor.outer(np.isnan(x), np.isnan(y)), gap)
        total += gap * gap
    return np.sqrt(total)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_list()).astype(float)


def _cell_of(landmarks: np.ndarray) -> Column:
    """The nearest landmark of ``values`` and the distance to it."""
    @F.pandas_udf("cell int, apart double")
    def cell_of(values: pd.Series) -> pd.DataFrame:
        apart = distances(_matrix(values), landmarks)
        return pd.DataFrame({"cell": apart.argmin(axis=1), "apart": apart.min(axis=1)})

    return cell_of("values")


def _cells_near(landmarks: np.ndarray, radius: np.ndarray, k: int) -> Column:
    """The cells that may hold one of the k rows nearest to ``values``.

    A cell is at least as far as its landmark less its radius, and as half of
    what its landmark is farther than the nearest one.  Empty cells have a
    radius below zero.
    """
    @F.pandas_udf("array<int>")
    def cells_near(values: pd.Series) -> pd.Series:
        apart = distances(_matrix(values), landmarks)
        within = np.sort(apart, axis=1)[:, k - 1:k] if len(landmarks) >= k else np.inf
        least = np.maximum(apart - radius, (apart - apart.min(axis=1, keepdims=True)) / 2)
        near = (least <= within + _SLACK) & (radius >= 0)
        return pd.Series([np.flatnonzero(n) for n in near], dtype=object)

    return cells_near("values")


def _nearest_in_piece(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    if queries.empty or rows.empty:
        return
    values, ids = _matrix(rows["values"]), rows["id"].to_numpy()
    step = max(1, _BLOCK // len(rows))
    for i in range(0, len(queries), step):
        some = queries[i:i + step]
        apart = distances(_matrix(some["values"]), values).round(DECIMALS)
        within = np.partition(apart, k - 1, axis=1)[:, k - 1:k] if len(rows) > k else np.inf
        query, row = np.nonzero(apart <= within)
        found = pd.DataFrame({"id": some["id"].to_numpy()[query], "nearest_id": ids[row],
                              "distance": apart[query, row]})
        yield found.sort_values(["id", "distance", "nearest_id"]).groupby("id").head(k)


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int, landmarks: int = LANDMARKS,
                 piece: int = PIECE) -> DataFrame:
    """(id, place, nearest_id, distance): the ``k`` rows nearest to each query, place 1 first.

    Both tables have a unique LONG ``id`` and ``values``, an array of doubles
    between 0 and 1 of equal length.  Ties go to the smaller id.  A query gets
    all rows if there are fewer than ``k``.  Both tables are read several
    times, so they should be stored.
    """
    spark = queries.sparkSession
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(landmarks).select("values").toPandas()
    if chosen.empty:
        return spark.createDataFrame([], "id long, place int, nearest_id long, distance double")
    marks = _matrix(chosen["values"])
    placed = rows.select("id", "values", _cell_of(marks).alias("at")).select("id", "values", "at.*")
    size, radius = np.zeros(len(marks), int), np.full(len(marks), -1.0)
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("far")).collect():
        size[r["cell"]], radius[r["cell"]] = r["n"], r["far"]
    visits = queries.select("id", "values", F.explode(_cells_near(marks, radius, k)).alias("cell"))
    visitors = np.zeros(len(marks), int)
    for r in visits.groupBy("cell").count().collect():
        visitors[r["cell"]] = r["count"]

    def pieces(counts: np.ndarray) -> Column:
        return F.get(F.array(*[F.lit(math.ceil(n / piece)) for n in counts.tolist()]), F.col("cell"))

    def dealt(table: DataFrame, own: str, mine: Column, other: str, others: Column) -> DataFrame:
        return table.select("id", "values", "cell", F.pmod(F.xxhash64("id"), mine).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), others - 1)).alias(other))

    asked = dealt(visits, "q", pieces(visitors), "r", pieces(size))
    # Rows of cells that no query visits stay behind.
    held = dealt(placed.filter(pieces(visitors) > 0), "r", pieces(size), "q", pieces(visitors))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest_in_piece(some, others, k))
        return pd.concat(found) if found else pd.DataFrame(columns=["id", "nearest_id", "distance"])

    key = ["cell", "q", "r"]
    found = (asked.groupBy(*key).cogroup(held.groupBy(*key))
             .applyInPandas(compare, "id long, nearest_id long, distance double"))
    order = Window.partitionBy("id").orderBy("distance", "nearest_id")
    return (found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
            .select("id", "place", "nearest_id", "distance"))
