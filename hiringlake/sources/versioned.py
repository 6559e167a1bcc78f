"""Versioned tables that store each write in a new numbered folder.

A version is committed once Spark writes its ``_SUCCESS`` marker. An interrupted job therefore
leaves the previous version readable, and a job can read from the table it writes to. Superseded
versions are left to the storage retention policy, since a reader may still be using them.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from hiringlake import schemas
from hiringlake.operators.frames import empty
from hiringlake.sources.folder import Folder

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES})")


class VersionedTable:
    """A table where each write is a full snapshot. Concurrent writers are not supported."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first write."""
        return next((version for version, _, _ in self._newest_first()), 0)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        folder_names = self._current()
        if not folder_names:
            return empty(self.folder.spark, self._schema)
        reader = self.folder.spark.read.schema(self._schema)
        return reader.parquet(*((self.folder / name).pattern for name in folder_names))

    def publish(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        self._write(df, self.version() + 1, _SNAPSHOT)

    def _newest_first(self) -> Iterator[tuple[int, str, str]]:
        for name in reversed(self.folder.names()):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and (self.folder / name / "_SUCCESS").exists():
                yield int(match[1]), match[2], name

    def _current(self) -> list[str]:
        """Return the folder names of the latest snapshot and all later versions."""
        folder_names = []
        for _, kind, name in self._newest_first():
            folder_names.append(name)
            if kind == _SNAPSHOT:
                break
        return folder_names

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        target = self.folder / f"{version:010d}-{kind}"
        columns = schemas.column_names(self._schema)
        writer = df.select(*columns).write.option(_SUCCESS_MARKER_KEY, True)
        writer.parquet(target.path, mode="overwrite")


class MergeOnReadTable(VersionedTable):
    """A keyed merge-on-read table whose write cost scales with batch size, not table size.

    ``merge`` aggregates rows to one per key. It must be associative and commutative, like sum,
    min and max. Each batch is pre-aggregated on write and the batches are merged on read. Every
    ``compact_after`` batches, the table is compacted into a snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ):
        super().__init__(folder, schema)
        self._merge = merge
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Return one row per key, merged across all committed batches."""
        return self._merge(super().read())

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch of changes. Streams pass ``batch_id`` so replayed batches are skipped."""
        current_version = self.version()
        target_version = current_version + 1 if batch_id is None else batch_id + 1
        if target_version < current_version:
            raise ValueError(
                f"{self.folder.path} is ahead of batch {batch_id} of this stream."
            )
        if target_version > current_version:
            self._write(self._merge(changes), target_version, _CHANGES)
        if len(self._current()) > self._compact_after:
            self._write(self.read(), target_version, _SNAPSHOT)
