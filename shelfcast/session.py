"""Spark session helpers.

``build_session`` is what a command-line run uses.  ``checkpoint_dir`` reads
the shared checkpoint folder from the session (``spark.checkpoint.dir``); on a
cluster it is set by the deployment and must be a shared file system path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfcast", master: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    ``spark.checkpoint.dir`` must be set by the deployment, on a cluster to a
    shared file system.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming state and written "
                           "intermediate tables need a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    What builds on it starts from files that survive a lost executor, and never sees two
    versions of rows that would differ if they were worked out again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
