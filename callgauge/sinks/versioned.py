"""Parquet tables with atomic upserts and exactly-once batch writes.

Updates are copy-on-write: only the affected partitions are rewritten to a new folder, and then a
small commit file is published. Readers see the previous snapshot until the commit exists, so an
interrupted write is safe. A table must have only one writer at a time. A writer fails if another
has already committed its version, but simultaneous commits can go undetected on file systems
where rename overwrites the destination, such as object stores.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from callgauge.operators.joins import join_null_safe
from callgauge.sinks.commits import Commit, CommitLog
from callgauge.sinks.folder import Folder
from callgauge.sinks.partitioned import partitioned_io_conf, write_partitioned
from callgauge.sources.workspace import cached

log = logging.getLogger(__name__)

# Takes the existing rows of the affected partitions and returns their replacement rows.
CombineFn = Callable[[DataFrame], DataFrame]

# On append, partitions with at least this many folders are compacted into a single folder.
MAX_FOLDERS_PER_PARTITION = 32

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A versioned table at `path`, partitioned by the `partition` expression.

    The expression must produce simple, low-cardinality values, such as days or months, because
    affected partition values are collected to the driver. Writes given a `batch_id` are
    idempotent: the ID is recorded in the commit, and batches already applied are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self.partition = coalesce(partition.cast("string"), lit("none")).alias(
            _PARTITION_COLUMN
        )
        self._commits = CommitLog(spark, path)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch has already been applied."""
        return self._commits.latest().has_batch(batch_id)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return [
            row[_PARTITION_COLUMN]
            for row in df.select(self.partition).distinct().collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot of `partitions` (default: all), isolated from later writes."""
        return self._rows_as_of(self._commits.latest(), partitions)

    def rewrite(
        self, partitions: Sequence[str], combine: CombineFn, batch_id: int | None = None
    ) -> None:
        """Overwrite `partitions` with the result of applying `combine` to their existing rows."""
        base = self._commits.latest()
        if base.has_batch(batch_id):
            log.info("%s already holds batch %s", self._path, batch_id)
            return
        written = self._write(
            combine(self._rows_as_of(base, partitions)), base.version + 1
        )
        self._commits.publish(base.followed_by(partitions, written, batch_id))
        log.info(
            "%s: version %s wrote %s partitions",
            self._path,
            base.version + 1,
            len(written),
        )

    def merge(
        self, changes: DataFrame, combine: CombineFn, batch_id: int | None = None
    ) -> list[str]:
        """Rewrite the partitions affected by `changes` and return their partition values."""
        with cached(changes):
            affected_partitions = self.partitions_of(changes)
            self.rewrite(affected_partitions, combine, batch_id)
        return affected_partitions

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert `changes`, replacing existing rows that match on `keys` (null-safe)."""
        self.replace_groups(changes, keys, changes)

    def replace_groups(
        self, groups: DataFrame, keys: Sequence[str], df: DataFrame
    ) -> None:
        """Replace rows matching `groups` on `keys` with `df`, deleting groups with no new rows."""

        def combine(existing_df: DataFrame) -> DataFrame:
            unchanged_df = join_null_safe(
                existing_df, groups.select(*keys), keys, "left_anti"
            )
            return unchanged_df.unionByName(df)

        self.merge(groups, combine)

    def accumulate(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        batch_id: int,
        keep: Column | None = None,
    ) -> list[str]:
        """Merge `changes` by summing counts per key, optionally filtering the totals by `keep`."""
        sums = [
            F.sum(name).alias(name) for name in self._schema.names if name not in keys
        ]

        def combine(existing_df: DataFrame) -> DataFrame:
            totals = existing_df.unionByName(changes).groupBy(*keys).agg(*sums)
            return totals if keep is None else totals.filter(keep)

        return self.merge(changes, combine, batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` without rewriting existing data, except to compact fragmented partitions."""
        fragmented = [
            part
            for part, folders in self._commits.latest().folders.items()
            if len(folders) >= MAX_FOLDERS_PER_PARTITION
        ]
        self.rewrite(
            fragmented, lambda existing_df: existing_df.unionByName(df), batch_id
        )

    def _rows_as_of(
        self, commit: Commit, partitions: Iterable[str] | None
    ) -> DataFrame:
        paths = self._commits.paths(commit, partitions)
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        with partitioned_io_conf(self._spark):
            return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write `df` to a new folder and return the relative path of each non-empty partition."""
        subdir = f"data/{version}-{uuid.uuid4().hex}"
        output_df = df.select(*self._schema.names, self.partition)
        write_partitioned(
            output_df, f"{self._path}/{subdir}", [_PARTITION_COLUMN], format="parquet"
        )
        names = Folder(self._spark, f"{self._path}/{subdir}").names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{subdir}/{name}"
            for name in names
        }
