"""Date-partitioned Parquet tables with per-partition overwrites."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from hiringlake import schemas
from hiringlake.operators.frames import empty
from hiringlake.operators.joins import size_in_bytes
from hiringlake.session import text_write_settings
from hiringlake.sources.folder import Folder

# Partition dates. None represents rows with a null date.
Dates = Collection[date | None]

# Approximate uncompressed size in bytes per date.
DateSizes = Mapping[date | None, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_TASK_BYTES = 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024


def sorted_dates(dates: Iterable[date | None]) -> list[date | None]:
    """Deduplicate and sort dates, with None last."""
    return sorted(set(dates), key=lambda day: (day is None, day))


def distinct_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct ``run_date`` values, at most one per calendar day."""
    return sorted_dates(day for (day,) in df.select("run_date").distinct().collect())


def shifted_dates(dates: Iterable[date], offsets: range) -> list[date]:
    """Shift each date by each of ``offsets`` days and return the distinct results."""
    ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


def run_date_in(dates: Dates) -> Column:
    """Build a predicate for ``run_date`` being in ``dates``. It never evaluates to null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    in_dates = expr(f"run_date IN ({date_literals})") if date_literals else lit(False)
    return when(col("run_date").isNull(), None in dates).otherwise(in_dates)


def compute_date_sizes(df: DataFrame) -> DateSizes:
    """Compute the approximate size in bytes per ``run_date``."""
    return dict(df.groupBy("run_date").agg(size_in_bytes(df)).collect())


def find_large_dates(
    df: DataFrame, sizes: DateSizes | None = None
) -> list[date | None]:
    """Return the dates that exceed the task size limit or the average bytes per core.

    ``df`` is scanned only if ``sizes`` is not provided.
    """
    sizes = compute_date_sizes(df) if sizes is None else sizes
    bytes_per_core = (
        sum(sizes.values()) / df.sparkSession.sparkContext.defaultParallelism
    )
    threshold = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    return sorted_dates(day for day, size in sizes.items() if size > threshold)


def repartition_by_date(posts_df: DataFrame) -> DataFrame:
    """Range-partition posts by ``run_date`` into evenly sized write tasks.

    Small dates share a task and large ones are split, so the file count is roughly dates plus
    tasks. The range key includes the source partition ID so that exact duplicates split too.
    """
    return posts_df.repartitionByRange("run_date", spark_partition_id(), "id")


class DatePartitionedTable:
    """A table partitioned by the first column of its schema, which must be a date."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema
        self._columns = schemas.column_names(schema)
        self._date_column = self._columns[0]

    def dates(self) -> list[date | None]:
        """List the partition dates, including partitions emptied by an overwrite."""
        prefix = f"{self._date_column}="
        values = (
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        )
        return sorted_dates(
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        )

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all). Raises if the table does not exist."""
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no table at {self.folder.path}.")
        reader = self.folder.spark.read.format("parquet").schema(self._schema)
        if dates is None:
            return self.folder.load(reader).select(*self._columns)
        partitions = [self._name(day) for day in self._stored(dates)]
        if not partitions:
            return empty(self.folder.spark, self._schema)
        return self.folder.load(reader, partitions).select(*self._columns)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per date partition unless it would be too large."""
        rebalanced_df = df.select(*self._columns).hint("rebalance", self._date_column)
        rebalanced_df.write.partitionBy(self._date_column).parquet(
            self.folder.path, "append"
        )

    def replace(self, df: DataFrame, dates: Dates = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``dates``.

        Each task writes one file per date it holds, so call :func:`repartition_by_date` first
        unless ``df`` comes directly from another date-partitioned table. ``df`` may read from this
        table, since Spark swaps in the new files only on commit.
        """
        old_files = {
            day: self._partition(day).any_entry() for day in self._stored(dates)
        }
        self.folder.create()
        writer = df.select(*self._columns).write.partitionBy(self._date_column)
        with text_write_settings(df.sparkSession):
            writer.options(partitionOverwriteMode="dynamic").parquet(
                self.folder.path, "overwrite"
            )
        # Dynamic overwrite skips partitions with no new rows; a leftover old file identifies them.
        for day, old_file in old_files.items():
            if old_file and old_file.exists():
                empty_df = empty(self.folder.spark, self._schema).drop(
                    self._date_column
                )
                empty_df.write.parquet(self._partition(day).path, mode="overwrite")

    def _stored(self, dates: Dates) -> list[date | None]:
        return sorted_dates(set(dates).intersection(self.dates()))

    def _name(self, day: date | None) -> str:
        return f"{self._date_column}={day or _NULL_PARTITION}"

    def _partition(self, day: date | None) -> Folder:
        return self.folder / self._name(day)
