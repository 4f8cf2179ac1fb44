"""Tables that micro-batches write to, without a transactional table format.

Each write is one folder ``<path>/batch_id=<n>``.  Overwriting a batch's folder
makes a replay after a failure idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from drivescore.operators.cleaning import dedup_fixes
from drivescore.schema import KEY, LABELLED_SCHEMA, UPLOAD_SEQ

_BATCH = "batch_id"
_DAY = "day"
_DAY_SECONDS = 86_400


def has_batches(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(
        s.getPath().getName().startswith(_BATCH + "=") for s in fs.listStatus(folder))


@dataclass(frozen=True)
class FirstArrivals:
    """The first fix to arrive per driver and time; a row is appended once and never changed.

    Each batch's rows are stored by day, so a batch is compared only with the
    stored rows of the days it has fixes of.
    """

    path: str

    def append(self, fixes: DataFrame, batch_id: int) -> DataFrame:
        """Store the fixes that no earlier batch had, and return them."""
        spark = fixes.sparkSession
        new = dedup_fixes(fixes)
        if has_batches(spark, self.path):
            known = self._stored(spark).filter((F.col(_BATCH) < batch_id) & _in_days_of(fixes))
            new = new.join(known, [*KEY, "TIME"], "left_anti")
        (new.withColumn(_DAY, _day()).hint("rebalance", _DAY)
         .write.partitionBy(_DAY).mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.path}/{_BATCH}={batch_id}"))
        return self._stored(spark).filter(F.col(_BATCH) == batch_id).drop(_BATCH, _DAY)

    def read(self, spark: SparkSession, near: DataFrame | None = None) -> DataFrame:
        """All stored fixes, or those of the days that ``near`` has fixes of."""
        stored = self._stored(spark)
        return (stored if near is None else stored.filter(_in_days_of(near))).drop(_BATCH, _DAY)

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = StructType().add("split", StringType())
        for field in LABELLED_SCHEMA:
            schema = schema.add(field)
        for name in (UPLOAD_SEQ, _BATCH, _DAY):
            schema = schema.add(name, LongType())
        return spark.read.schema(schema).parquet(self.path)


def _day() -> Column:
    return F.floor(F.col("TIME") / _DAY_SECONDS)


def _in_days_of(fixes: DataFrame) -> Column:
    """A filter on the stored days, as literals, so that other days' files are not read."""
    return F.col(_DAY).isin([r[0] for r in fixes.select(_day()).distinct().collect()])


@dataclass(frozen=True)
class VersionedTable:
    """Rows that batches replace group by group.

    A write holds whole groups: all current rows of every group the batch
    changed.  Reading keeps, per group, the rows of its highest batch id.
    """

    path: str
    group_keys: tuple[str, ...]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{_BATCH}={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        return has_batches(spark, self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None,
             before: int | None = None) -> DataFrame:
        """Current rows: each group's rows from its latest batch (below ``before`` if given)."""
        if not self.exists(spark):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        df = spark.read.parquet(self.path)
        if before is not None:
            df = df.filter(F.col(_BATCH) < before)
        keys = list(self.group_keys)
        latest = df.groupBy(*keys).agg(F.max(_BATCH).alias("_latest"))
        out = df.join(latest, keys).filter(F.col(_BATCH) == F.col("_latest"))
        return out.drop("_latest", _BATCH)
