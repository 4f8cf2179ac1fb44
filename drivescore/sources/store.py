"""The stored fix history, in folders by local date, to which new uploads are merged.

A merge writes each date that gets new rows anew, into a folder of its own:
``<path>/version=<n>-<random>/date_key=<yyyyMMdd>``.  A date's current rows are
those of its highest version.  A version counts once Spark has marked it as
complete, so a merge that stops half-way changes nothing and can be repeated.
Which version is current follows from folder names; no fix is read for it.

One merge at a time may run on a store.  Older versions stay, for readers that
have already listed them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from drivescore.functions.calendar import date_key
from drivescore.operators.cleaning import dedup_fixes
from drivescore.schema import FIX_COLUMNS, FIX_TYPES, KEY
from drivescore.session import checkpointed

DATE = "date_key"
_VERSION = "version"
_COMPLETE = "_SUCCESS"
_SCHEMA = StructType([StructField("split", StringType()),
                      *[StructField(c, FIX_TYPES[c]) for c in FIX_COLUMNS],
                      StructField(DATE, IntegerType())])


@dataclass(frozen=True)
class FixStore:
    """One fix per population, driver and time; rows once stored never change."""

    path: str

    def merge(self, fixes: DataFrame) -> list[int]:
        """Add the fixes whose driver and time are not stored yet; returns the dates rewritten.

        ``fixes`` has the columns of a fix table with ``upload_seq``, which may
        be of any type that has an order: of several new fixes of one driver
        and time the first is added.  Merging the same fixes again changes
        nothing.
        """
        spark = fixes.sparkSession
        new = dedup_fixes(fixes).withColumn(DATE, date_key("TIME")).select(*_SCHEMA.names)
        current = self._current(spark)
        if current:
            # Kept, as the uploads behind it are parsed text and are needed three times.
            new = checkpointed(new)
            known = self._read(spark, _dates(new), current).select(*KEY, "TIME")
            new = checkpointed(new.join(known, [*KEY, "TIME"], "left_anti").select(*_SCHEMA.names))
            dates = _dates(new)
            if not dates:
                return []
            new = self._read(spark, dates, current).unionByName(new)
        number = 1 + max((int(_number(folder)) for folder in current.values()), default=0)
        folder = f"{self.path}/{_VERSION}={number:08d}-{uuid.uuid4().hex}"
        new.hint("rebalance", DATE).write.partitionBy(DATE).parquet(folder)
        return sorted(date for date, at in self._current(spark).items() if at.startswith(folder))

    def read(self, spark: SparkSession, dates: list[int] | None = None) -> DataFrame:
        """The stored fixes with their local date, of all dates or of some."""
        current = self._current(spark)
        return self._read(spark, list(current) if dates is None else dates, current)

    def _read(self, spark: SparkSession, dates: list[int], current: dict[int, str]) -> DataFrame:
        folders = [current[d] for d in dates if d in current]
        if not folders:
            return spark.createDataFrame([], _SCHEMA)
        stored = spark.read.schema(_SCHEMA).option("basePath", self.path).parquet(*folders)
        return stored.select(*_SCHEMA.names)

    def _current(self, spark: SparkSession) -> dict[int, str]:
        """The folder that holds each date's current rows."""
        hadoop = spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        versions = [s.getPath() for s in fs.listStatus(root)
                    if s.getPath().getName().startswith(_VERSION + "=")
                    and fs.exists(hadoop.Path(s.getPath(), _COMPLETE))]
        found = {}
        for version in sorted(versions, key=lambda v: v.getName()):
            for s in fs.listStatus(version):
                name, _, date = s.getPath().getName().partition("=")
                if name == DATE:
                    found[int(date)] = f"{self.path}/{version.getName()}/{s.getPath().getName()}"
        return found


def _number(folder: str) -> str:
    """The version number in the path of a date's folder."""
    return folder.rsplit("/", 2)[1].removeprefix(_VERSION + "=").partition("-")[0]


def _dates(fixes: DataFrame) -> list[int]:
    """The local dates that ``fixes`` has rows of; as many as days, however many rows."""
    return [r[0] for r in fixes.select(DATE).distinct().collect()]
