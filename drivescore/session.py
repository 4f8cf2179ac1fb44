"""Spark session defaults and the shared working folder for job state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "drivescore",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    AQE is on so that joins of per-driver tables pick broadcast or sort-merge
    from measured sizes, shuffle partitions coalesce, and skewed join
    partitions split.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream state and written tables under it, so the
    folder must be on storage every executor can reach.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) to a folder on "
            "shared storage before running this job")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/drivescore/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job's written results for one data folder; a rerun writes there again."""
    return f"{shared_dir(spark)}/drivescore/{job}/{hashlib.md5(data_dir.encode()).hexdigest()}"


def replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` in place of what an earlier run left there, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session of the same application and settings in which ``Y`` and ``y`` are two columns."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session
