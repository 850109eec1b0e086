"""Joins and shuffles for nullable and heavily skewed keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from callgauge.session import stored_bytes
from callgauge.sources.workspace import materialize

# Session settings: the broadcast threshold for lookup tables, and the maximum rows and bytes of
# one key that a single task joins before the key is salted.
BROADCAST_BYTES_SETTING = "spark.callgauge.join.broadcastBytes"
SLICE_ROWS_SETTING = "spark.callgauge.join.sliceRows"
SLICE_BYTES_SETTING = "spark.callgauge.join.sliceBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SLICE_ROWS = 2_000_000
DEFAULT_SLICE_BYTES = 512 * 1024 * 1024

# Maximum number of keys to salt. Any other key accounts for under 1/100,000 of the load and is
# joined without salting.
_MAX_SPLIT_KEYS = 100_000

_VALUE_BYTES = 16

# A key is hot if it exceeds an eighth of a task's target size. Key sizes are measured per hash
# bucket, and the average bucket stays well below that threshold.
_HOT_KEYS_PER_TASK = 8
_MAX_HOT_KEYS = 32_768
_STORED_BYTES_PER_BUCKET = 64 * 1024
_MIN_BUCKETS = 1024
_MAX_BUCKETS = 4 * _MAX_HOT_KEYS


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match, as in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Apply `join_null_safe` to a `df` of any size and a `lookup` table with few rows per key.

    The lookup table is measured first and broadcast if it fits, which avoids shuffling `df`.
    Otherwise both sides are shuffled, with each skewed key salted across as many tasks as its
    row count or byte size requires. The lookup table is read twice and should be cheap to read.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how, condition)

    skewed_keys = broadcast(_find_skewed_keys(df, keys))
    num_slices = coalesce("_slices", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_slices = side.join(
            skewed_keys, xxhash64(*keys) == col("_key_hash"), "left"
        )
        return with_slices.withColumn("_salt", salt).drop("_key_hash", "_slices")

    # Hashing the input partition id also spreads duplicate rows and, unlike a random salt, is
    # deterministic across task retries.
    hashable_cols = (
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    )
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), num_slices)
    all_salts = explode(sequence(lit(0), num_slices - 1))
    return join_null_safe(
        add_salt(df, row_salt),
        add_salt(lookup, all_salts),
        [*keys, "_salt"],
        how,
        condition,
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated in-memory size is within the session's broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(_estimate_total_bytes(df)).first()[0] or 0) <= max_bytes


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured maximum number of rows of one key in a single task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], task_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with non-skewed keys, the rows with skewed keys, and the shuffle task count.

    Each task targets about `task_bytes` in memory, or less if cores would otherwise be idle. A
    non-skewed key can go to one task as is, while a skewed key should be pre-aggregated. All rows
    of a key end up in the same output. Detecting skew costs one scan, which measures a bounded
    number of hash buckets; keys that share a bucket with a skewed key are also treated as skewed.
    """
    num_buckets = min(
        max(stored_bytes(df) // _STORED_BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
    )
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).agg(_estimate_total_bytes(df)).collect())
    total_bytes = sum(bucket_sizes.values())

    skew_threshold = max(task_bytes // _HOT_KEYS_PER_TASK, total_bytes // _MAX_HOT_KEYS)
    skewed_buckets = [
        index for index, size in bucket_sizes.items() if size > skew_threshold
    ]
    is_skewed = bucket.isin(skewed_buckets) if skewed_buckets else lit(False)

    bytes_per_core = math.ceil(
        total_bytes / df.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = math.ceil(
        total_bytes / max(min(bytes_per_core, task_bytes), skew_threshold)
    )
    return df.filter(~is_skewed), df.filter(is_skewed), max(num_tasks, 1)


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.sum(_estimate_value_bytes(struct("*"), df.schema))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size as its payload plus `_VALUE_BYTES` for it and each nested value."""
    zero = lit(0).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            zero,
        )
    if isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        payload_bytes = (
            octet_length(value) if isinstance(dtype, StringType | BinaryType) else zero
        )
    return coalesce(payload_bytes, zero) + _VALUE_BYTES


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return only the hash and slice count of each key that needs salting."""
    spark = df.sparkSession
    slice_bytes = int(spark.conf.get(SLICE_BYTES_SETTING, str(DEFAULT_SLICE_BYTES)))
    load = greatest(
        count("*") / get_rows_per_slice(spark), _estimate_total_bytes(df) / slice_bytes
    )
    slice_counts = df.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        ceil(load).alias("_slices")
    )
    skewed_keys = slice_counts.filter(col("_slices") > 1).orderBy(desc("_slices"))
    return materialize(skewed_keys.limit(_MAX_SPLIT_KEYS))
