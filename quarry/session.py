"""Session settings, table access and scratch locations.

Every job in this package reads its inputs from a folder that holds one
Parquet dataset per table (``<root>/<name>.parquet``) and writes any
intermediate output under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; a cluster deployment passes the same
# values through spark-submit. Adaptive execution re-plans joins at run time:
# it broadcasts a side only when its measured size is under the threshold,
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is taken from the session (``spark.checkpoint.dir`` or a folder set with
    ``setCheckpointDir``). Jobs never fall back to a machine-local folder: on a
    cluster every executor must see what another one wrote.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared scratch folder: set spark.checkpoint.dir (or call "
        "sparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry-{label}-{uuid.uuid4().hex[:12]}"


def file_uri(path: str) -> str:
    """A path as a URI that names its file system; a bare path is one of the local file system."""
    bare = re.sub(r"^file:/*", "/", path)
    return f"file://{quote(bare)}" if bare.startswith("/") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike cached or
    locally checkpointed blocks, and keeps the rows of each partition together
    and in order.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_in_place(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for rows whose partitioning later joins and groupings shall use.

    Spark remembers how checkpointed rows are partitioned and sorted only if adaptive
    execution, which may change both, did not plan them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return cut_lineage(df)
    finally:
        conf.set(name, before)
