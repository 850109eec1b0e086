"""Commit log that tracks a versioned table's data folders and applied batches."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from callgauge.sinks.folder import Folder


@dataclass(frozen=True)
class Commit:
    """A table snapshot: each partition's folders and the applied batch IDs as inclusive ranges."""

    version: int = 0
    batches: list[list[int]] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch has already been applied."""
        return batch_id is not None and any(
            start <= batch_id <= end for start, end in self.batches
        )

    def followed_by(
        self, dropped: Iterable[str], added: Mapping[str, str], batch_id: int | None
    ) -> "Commit":
        """Build the next commit, removing `dropped` partitions and appending `added` folders."""
        folders = {
            part: self.folders[part]
            for part in sorted(self.folders.keys() - set(dropped))
        }
        for part, folder in added.items():
            folders[part] = [*folders.get(part, []), folder]
        return Commit(self.version + 1, self._batches_with(batch_id), folders)

    def _batches_with(self, batch_id: int | None) -> list[list[int]]:
        if batch_id is None:
            return self.batches
        if self.batches and self.batches[-1][1] == batch_id - 1:
            return [*self.batches[:-1], [self.batches[-1][0], batch_id]]
        return [*self.batches, [batch_id, batch_id]]


class CommitLog:
    """Numbered commit files in `<table>/commits` tracking data in `<table>/data/<version>-<id>`."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self._spark = spark
        self._table = table
        self._files = Folder(spark, f"{table}/commits")
        filenames = self._files.names()
        self._known = self._load(filenames[-1]) if filenames else Commit()

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit if the table has never been written."""
        while self._files.has(next_filename := self._name_of(self._known.version + 1)):
            self._known = self._load(next_filename)
        return self._known

    def publish(self, commit: Commit) -> None:
        """Publish `commit`; raise `FileExistsError` if another writer committed that version."""
        self._files.publish_text(
            self._name_of(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit

    def paths(
        self, commit: Commit, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the Parquet folder paths for `partitions` (default: all) as of `commit`."""
        parts = commit.folders if partitions is None else partitions
        return [
            f"{self._table}/{name}"
            for part in parts
            for name in commit.folders.get(part, [])
        ]

    def superseded_paths(self) -> list[str]:
        """List the folders not referenced by the latest commit, for a retention job to delete.

        In-progress writes are excluded because their version is higher than the latest commit's.
        """
        latest = self.latest()
        data_dir = f"{self._table}/data"
        written_paths = {
            f"{data_dir}/{version_dir}/{partition}"
            for version_dir in Folder(self._spark, data_dir).names()
            if int(version_dir.split("-")[0]) <= latest.version
            for partition in Folder(self._spark, f"{data_dir}/{version_dir}").names()
        }
        return sorted(written_paths - set(self.paths(latest)))

    def _load(self, filename: str) -> Commit:
        return Commit(**json.loads(self._files.read_text(filename)))

    @staticmethod
    def _name_of(version: int) -> str:
        return f"{version:012d}.json"
