"""Checkpointing, caching and scratch storage for intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callgauge.session import session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for the cluster.

    The setting is optional only in local mode, which falls back to a new temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint.

    Plans call this on an aggregate that they use twice, so that the reports are scanned once.
    """
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context; lost partitions are recomputed from its lineage."""
    if frame.is_cached:
        yield frame
        return
    with session_defaults(frame.sparkSession, _ADAPTIVE_CACHE_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
