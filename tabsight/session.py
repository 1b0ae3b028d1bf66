"""Session construction and shared-folder resolution.

Jobs that cut lineage or write results need a folder every executor can see.
On a cluster that folder is named by ``spark.checkpoint.dir``; this module
reads it from the session and only invents a local folder when the session
runs in local mode and nothing is configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tabsight",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    The time zone is pinned to UTC so zone-less timestamps never shift, and
    adaptive execution is on so joins against small derived tables become
    broadcasts only after their runtime size is known.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in _LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session with no such
    setting gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder would vanish with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tabsight-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs the running step at most.  Spark also knows the
    size of what it reads back, and broadcasts it in a join only if it is small.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "tables", f"{what}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``'s side outputs (models, tables).

    ``tabsight.output.dir`` wins when set; otherwise the folder is made under
    the shared checkpoint folder.  Each call returns a fresh sub-folder so
    runs never overwrite each other.
    """
    base = spark.conf.get("tabsight.output.dir", None) or os.path.join(
        checkpoint_root(spark), "outputs")
    return os.path.join(base, job, uuid.uuid4().hex[:12])
