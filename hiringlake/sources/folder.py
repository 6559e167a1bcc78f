"""Path utilities for any file system Spark supports. This module never deletes files."""

import copy
import re
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hiringlake.session import scoped_settings, filter_unset_settings

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A Hadoop path wrapper with the file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._to_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path().getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    @property
    def pattern(self) -> str:
        """The path with glob characters such as ``[`` escaped for Spark readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for non-Spark readers and writers."""
        return self._system.makeQualified(self._hadoop_path()).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._hadoop_path())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._hadoop_path())

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of each file at or under the path."""
        return (status.getLen() for status in self._files(self._hadoop_path()))

    def visible_files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size in bytes of each non-hidden file at or under the path."""
        for status in self._files(self._hadoop_path()):
            if not (name := status.getPath().getName()).startswith(_HIDDEN_PREFIXES):
                yield name, status.getLen()

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and modification time (epoch ms) of each non-hidden zero-byte file."""
        for status in self._files(self._hadoop_path()):
            if not status.getLen() and not _is_hidden(status):
                yield status.getPath().toString(), status.getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._hadoop_path()) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def any_entry(self) -> "Folder | None":
        """Return an arbitrary entry of an existing directory, or None if it is empty."""
        statuses = self._system.listStatus(self._hadoop_path())
        return self / statuses[0].getPath().getName() if statuses else None

    def recall(self, name: str) -> str:
        """Read the small text file ``name``, or return an empty string if it does not exist."""
        file = self / name
        if not file.exists():
            return ""
        with closing(self._system.open(file._hadoop_path())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remember(self, name: str, text: str) -> str:
        """Write ``text`` to the small file ``name`` if missing or empty, and return its content."""
        if existing_text := self.recall(name):
            return existing_text
        self.put(name, text)
        return text

    def put(self, name: str, text: str) -> None:
        """Create or overwrite the small file ``name`` with ``text``."""
        with closing(self._system.create((self / name)._hadoop_path())) as stream:
            stream.write(text.encode())

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Load the whole directory, or only the entries in ``names`` without listing the rest."""
        paths = (
            self.pattern if names is None else [(self / name).pattern for name in names]
        )
        with scoped_settings(self.spark, listing_settings(self.spark)):
            return reader.option("basePath", self.path).load(paths)

    def _files(self, path) -> Iterator:
        statuses = self._system.listStatusIterator(path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status
            elif not _is_hidden(status):
                yield from self._files(status.getPath())

    def _hadoop_path(self):
        return self._to_hadoop_path(self.path)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one listing task per core. Spark defaults to one per directory."""
    return filter_unset_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )


def _is_hidden(status) -> bool:
    return status.getPath().getName().startswith(_HIDDEN_PREFIXES)
