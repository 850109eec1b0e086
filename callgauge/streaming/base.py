"""Run a streaming job continuously, until it has caught up, or as a replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callgauge.session import (
    ROCKSDB_STATE_CONF,
    estimated_bytes,
    run_concurrently,
    session_defaults,
)
from callgauge.sources.deliveries import cut_deliveries
from callgauge.sources.schemas import report_table
from callgauge.sources.tables import union_reports, read_table, stream_table
from callgauge.sources.workspace import new_scratch_path

DEFAULT_DELIVERIES = 3

_INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024
_MAX_PARTITIONS = 20_000
# This filter matches no files, because Spark ignores file names that start with an underscore.
_EMPTY_SOURCE_OPTIONS = {"pathGlobFilter": "_undelivered"}

# Maps an input table name to its streaming DataFrame.
TableReader = Callable[[str], DataFrame]


class Stream(ABC):
    """Base class for streaming jobs that store their checkpoints and tables under one `folder`.

    The input is a directory location where new Parquet files arrive under `<table>.parquet/`.
    Restarted with the same `folder`, a job resumes from its checkpoints and counts each row
    exactly once.
    """

    sources: ClassVar[Sequence[str]] = ()
    # Spark cannot prune columns through `foreachBatch`, so each stream lists the columns to drop.
    unused_columns: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers for `input_df`, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @classmethod
    def tables(cls) -> list[str]:
        """Return the input table names."""
        return [report_table(source) for source in cls.sources]

    def combine(self, open_table: TableReader) -> DataFrame:
        """Combine the input tables into the single stream passed to `writers`."""
        return union_reports(
            {source: open_table(report_table(source)) for source in self.sources}
        )

    def start(
        self, location: str, interval: str | None = None, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval`, or with `availableNow` if it is unset."""
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return self._start(
            partial(stream_table, self.spark, location, **options), interval
        )

    def run(
        self, location: str, interval: str | None = None, max_files: int | None = None
    ) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise."""
        _await_all(self.start(location, interval, max_files))

    @classmethod
    def replay(cls, spark: SparkSession, location: str, deliveries: int) -> DataFrame:
        """Replay stored tables through a new stream in `deliveries` batches and return the result.

        No data is copied. Each delivery is a file source that reads the table in place, filtered
        to an arrival time range. A glob filter hides the files until that delivery is due. The
        stream stops after each delivery and resumes from its checkpoint for the next.
        """
        stream = cls(spark, new_scratch_path(spark, "replay"))
        tables = cls.tables()
        build_predicates = partial(cut_deliveries, spark, location, count=deliveries)
        predicates = dict(
            zip(tables, run_concurrently(spark, build_predicates, tables))
        )

        def open_table(table: str, num_delivered: int) -> DataFrame:
            source_options = [{}] * num_delivered + [_EMPTY_SOURCE_OPTIONS] * (
                deliveries - num_delivered
            )
            sources = (
                stream_table(spark, location, table, **options)
                for options in source_options
            )
            filtered = (
                source.filter(predicate)
                for source, predicate in zip(sources, predicates[table])
            )
            return reduce(DataFrame.unionByName, filtered)

        # Adaptive query execution cannot coalesce state store partitions, so set their count here.
        input_bytes = sum(
            estimated_bytes(read_table(spark, location, table)) for table in tables
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // _INPUT_BYTES_PER_PARTITION,
        )
        with session_defaults(
            spark,
            {"spark.sql.shuffle.partitions": min(num_partitions, _MAX_PARTITIONS)},
        ):
            for num_delivered in range(1, deliveries + 1):
                _await_all(
                    stream._start(partial(open_table, num_delivered=num_delivered))
                )
        return stream.result()

    def _start(
        self, open_table: TableReader, interval: str | None = None
    ) -> list[StreamingQuery]:
        input_df = self.combine(open_table).drop(*self.unused_columns)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.folder}/checkpoints"
        with session_defaults(self.spark, ROCKSDB_STATE_CONF):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(input_df).items()
            ]


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
