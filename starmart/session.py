"""Session helpers: a tuned session for local runs and the shared scratch folder.

Jobs that must write intermediate tables (checkpoints, staged outputs of
a multi-step load) write them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the session; a private
one is set only when the setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "starmart", cores: int = 8, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, making sure the context uses it.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a private temporary folder is used instead; on a cluster an unset
    checkpoint folder is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This computes ``df`` once and cuts its lineage: what follows can be
    recomputed from the files when an executor is lost.  A join of two staged
    tables shuffles both sides as they are, so adaptive execution can split a
    key that holds a large share of the rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
