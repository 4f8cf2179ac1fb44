"""Min-max scaling, fitted with one global aggregate.

Fitting collects a single row of bounds to the Spark driver, as a fitted
``pyspark.ml`` model holds its parameters; transforming is a projection with
the bounds as literals.  A feature whose minimum equals its maximum scales to
NULL for every driver and NULL stays NULL.  ``MinMaxScaler`` differs: it
maps a constant to 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxBounds:
    """Fitted bounds: column -> (min, max) of its non-null values (None when none)."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxBounds":
        aggs = []
        for c in columns:
            aggs += [F.min(F.col(c).cast("double")).alias(c + "__min"),
                     F.max(F.col(c).cast("double")).alias(c + "__max")]
        row = df.agg(*aggs).first()
        return cls({c: (row[c + "__min"], row[c + "__max"]) for c in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by (x - min) / (max - min), NULL when max equals min."""
        def scaled(c: str):
            lo, hi = self.bounds[c]
            if lo is None or hi is None or hi == lo:
                return F.lit(None).cast("double")
            return (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        return df.select(*[scaled(c).alias(c) if c in self.bounds else F.col(c)
                           for c in df.columns])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The bounds as rows (feature, min_value, max_value, constant)."""
        rows = [(c, lo, hi, None if lo is None else lo == hi)
                for c, (lo, hi) in self.bounds.items()]
        return spark.createDataFrame(
            rows, "feature string, min_value double, max_value double, constant boolean")


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, MinMaxBounds]:
    """Fit on ``df`` and transform it; returns (scaled, bounds)."""
    bounds = MinMaxBounds.fit(df, columns)
    return bounds.transform(df), bounds
