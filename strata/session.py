"""Session settings and shared storage locations.

Intermediate results that must be pinned (surrogate-key numbering, merge staging, stream state) are
written under the cluster's checkpoint folder, read from the session (``spark.checkpoint.dir``, or
the folder set with ``SparkContext.setCheckpointDir``). That folder must be on storage every
executor can reach, so jobs survive the loss of an executor. Only a local session without one gets
a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is written for: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions; scans and shuffles aim at partitions of a
# few hundred MB, which fit comfortably in an executor core's memory share. On a large cluster
# also set spark.sql.shuffle.partitions high (for example 4 x total cores, or more for inputs of
# many terabytes) and let adaptive execution coalesce what turns out small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for pinned intermediate results.

    Uses the session's checkpoint folder. A local session without one gets a private folder; a
    cluster session without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; strata pins intermediate "
        "results there"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused location under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/strata-{label}-{uuid.uuid4().hex}"
