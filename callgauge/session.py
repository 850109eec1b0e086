"""Spark session defaults, task sizing, and concurrent execution of independent Spark actions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and cleanup; job results do not depend on them.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# State in long-running streams grows over time, so keep it off the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark sizes tasks by compressed bytes, but reports in a hash table or sort take about 20 times
# their Parquet size and up to 10 times their shuffle size.
MAX_SCAN_BYTES = 16 * 1024 * 1024
MAX_SHUFFLE_BYTES = 32 * 1024 * 1024
_STORED_BYTES_PER_PARTITION = 8 * 1024 * 1024
_MAX_PARTITIONS = 32_768

# Per-session state: the number of active `bounded_tasks` contexts and the settings to restore.
_size_limits_lock = Lock()
_size_limit_ref_counts: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    app_name: str = "callgauge", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to `spark-submit`."""
    settings = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def stored_bytes(frame: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's source tables; joins do not inflate the result."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(leaf.stats().sizeInBytes())
        for leaf in inputs
        if "Relation" in leaf.nodeName()
    )
    default_size = _get_size_conf(frame.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes if size != default_size)


@contextmanager
def bounded_tasks(frame: DataFrame) -> Iterator[None]:
    """Temporarily cap task size so that a larger `frame` uses more tasks instead of larger ones.

    Settings that are already stricter are preserved. The others are overridden session-wide and
    restored when the last concurrent context exits.
    """
    spark = frame.sparkSession
    num_partitions = min(
        stored_bytes(frame) // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    bounds = {
        "spark.sql.files.maxPartitionBytes": (min, MAX_SCAN_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (min, MAX_SHUFFLE_BYTES),
        "spark.sql.shuffle.partitions": (max, num_partitions),
    }
    try:
        with _size_limits_lock:
            _size_limit_ref_counts[spark] += 1
            original_conf = _saved_conf.setdefault(spark, {})
            for key, (clamp, bound) in bounds.items():
                current = _get_size_conf(spark, key)
                if clamp(current, bound) != current:
                    original_conf.setdefault(key, spark.conf.get(key, None))
                    spark.conf.set(key, str(bound))
        yield
    finally:
        with _size_limits_lock:
            _size_limit_ref_counts[spark] -= 1
            if not _size_limit_ref_counts[spark]:
                del _size_limit_ref_counts[spark]
                for key, value in _saved_conf.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _get_size_conf(spark: SparkSession, key: str) -> int:
    """Parse a config value such as `200` or `64m` as an integer."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
