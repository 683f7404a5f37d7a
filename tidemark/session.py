"""Session settings and the shared work folder.

Jobs that write (indexes, published deltas, stored tables, stream checkpoints) need a
folder every executor can reach. They take it from the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a cluster names
shared storage. Each run gets its own fresh subfolder, so concurrent runs never collide.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Settings this library is tuned for: adaptive execution with skew splitting and partition
#: coalescing, and the UTC session time zone. (Writers switch off the Hadoop committer's
#: empty ``_SUCCESS`` per write; the library writes its own marker after data and header.)
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a running session (all are runtime SQL settings)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


class NoSharedFolderError(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise NoSharedFolderError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to storage "
            "that every executor can reach"
        )
    return str(d).rstrip("/")


def lasting_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder that every run of a job over ``source`` shares, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
