"""Plain partitioned Parquet tables, readable by any engine."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callgauge.functions.clock import DayWindow
from callgauge.session import (
    MAX_SHUFFLE_BYTES,
    bounded_tasks,
    estimated_bytes,
    session_defaults,
)
from callgauge.sinks.folder import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_TASK_BYTES = 4 * 1024 * 1024


def partitioned_io_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune writing and listing of many partitions, where per-file overhead dominates.

    Small partitions are still written by all cores, and partition discovery uses one task per
    core instead of one per folder.
    """
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    return session_defaults(spark, settings)


def task_size_conf(spark: SparkSession, total_bytes: int) -> AbstractContextManager:
    """Temporarily set the advisory partition size to distribute `total_bytes` across all cores.

    The setting is session-wide, so concurrent writers must share a single context.
    """
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), MAX_SHUFFLE_BYTES)
    return session_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rebalance: bool = True,
    **options: object,
) -> None:
    """Write `df` partitioned by the given columns, passing `options` to `DataFrameWriter.save`.

    Rows are rebalanced first: small partitions share a task and produce one file each, while a
    partition larger than one core's share of the data is split across tasks. Each task sorts its
    rows by partition before writing, so task size is capped regardless of table size.
    Pass `rebalance=False` if the data is already distributed this way.
    """
    spark = df.sparkSession
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    with partitioned_io_conf(spark), task_size_conf(
        spark, estimated_bytes(df)
    ), bounded_tasks(df):
        output_df.write.save(path, partitionBy=list(partition_by), **options)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at `path`, partitioned by the `split_by` columns.

    `rebalance` is passed to `write_partitioned`.
    """

    spark: SparkSession
    path: str
    split_by: Sequence[str]
    rebalance: bool = True

    def partition_folders(self) -> list[str]:
        """List existing partitions as relative paths, such as `source=clients/day=2025-07-02`."""
        paths = [[]]
        for _ in self.split_by:
            paths = [
                [*parents, name]
                for parents in paths
                for name in Folder(self.spark, "/".join([self.path, *parents])).names()
            ]
        return ["/".join(segments) for segments in paths]

    def read(self, schema: StructType) -> DataFrame:
        """Read the table using the column order and types of `schema`, including partition keys."""
        with partitioned_io_conf(self.spark):
            return (
                self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
            )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and return the written data."""
        self._write(df, "overwrite", partitionOverwriteMode="static")
        return self.read(df.schema)

    def replace_days(self, df: DataFrame, window: DayWindow) -> DataFrame:
        """Overwrite the date partitions in `window` with `df` and return the written data.

        The date is the last column of `split_by`. Partitions outside the window are preserved.
        Those inside it that receive no rows are emptied, so a correction leaves no stale data.
        """
        if window == DayWindow():
            return self.replace(df)
        day_col = self.split_by[-1]
        df = window.restrict(df, day_col)
        existing_files = {
            folder: self._files_in(folder)
            for folder in self.partition_folders()
            if _is_partition_in_window(folder, window)
        }
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        for folder, files in existing_files.items():
            # Each write generates new file names, so unchanged names mean no rows were written.
            if self._files_in(folder) == files:
                empty_df = df.drop(*self.split_by).limit(0)
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        return window.restrict(self.read(df.schema), day_col)

    def _files_in(self, folder: str) -> list[str]:
        return Folder(self.spark, f"{self.path}/{folder}").names()

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        write_partitioned(
            df,
            self.path,
            self.split_by,
            self.rebalance,
            format="parquet",
            mode=mode,
            **options,
        )


def _is_partition_in_window(folder: str, window: DayWindow) -> bool:
    day = folder.rpartition("=")[2]
    return day != _NULL_PARTITION and date.fromisoformat(day) in window
