"""Session settings and shared storage locations.

Jobs never pick a machine-local folder on a cluster. Output that needs a
home but was given none goes below the shared folder the cluster names in
``spark.checkpoint.dir``. Only on a local master, where that folder is often
unset, does a fresh temporary folder stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session running these jobs should have. AQE coalesces small
# shuffle partitions, splits skewed join partitions (a hot contract holds a
# large share of all invoices) and turns joins into broadcasts only when the
# measured size of a side is below the broadcast threshold. Streams keep their
# state in RocksDB, on disk, for it holds a key per collection contact.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output without a home.

    Reads ``spark.checkpoint.dir``. On a local master with none set, a new
    temporary folder is made and registered as the checkpoint folder.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="loanlens-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
