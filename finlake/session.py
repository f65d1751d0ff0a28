"""Spark session helpers.

The library never creates a session behind the caller's back; these helpers
are for command-line use, tests and benchmarks.  Jobs only rely on settings
that are read from the active session (such as ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs are tuned for.  Adaptive execution coalesces
# the many small shuffle partitions of small tables and splits skewed ones;
# the broadcast threshold is Spark's own size check for small join sides.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "finlake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    A cluster names a shared file system there.  Where the setting is absent
    and the session runs on one machine (``local[...]``), a new temporary
    folder of that machine is taken.  On a cluster without the setting this
    raises, because executors would not see each other's local files.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="finlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate table that several branches of a plan read.

    The table is written once with a reliable checkpoint and every reader
    scans the files, so a lost executor recomputes from shared storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under :func:`checkpoint_root` and read back.

    Like :func:`materialize`, but later readers scan only the columns they
    need, and Spark knows the table's size when it picks join strategies.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
