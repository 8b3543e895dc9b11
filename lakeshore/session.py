"""Session settings and shared work folders.

Jobs that write intermediate or published data need a folder every executor can reach. The
library takes it from the session's ``spark.checkpoint.dir``, which a cluster points at shared
storage. Only a single-machine (``local``) session without that setting gets a fresh temporary
folder, because there the local disk is the shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps and adaptive execution for skew and coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's results depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="lakeshore-")
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(_LOCAL_ROOTS[sc.applicationId])
        return _LOCAL_ROOTS[sc.applicationId]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so that jobs can keep "
        "their intermediate and published data"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of ``name``."""
    return f"{_checkpoint_root(spark)}/lakeshore/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_checkpoint_root(spark))
    return sc.getCheckpointDir()
