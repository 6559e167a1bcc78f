"""Bronze layer: cleaned posts as landed, in batches named ``jobs_<landing time>.json``.

This library writes each batch as a ``file_name=<batch>`` partition of JSON Lines, which supports
parallel reads and writes. Collectors may also upload JSON array files alongside those partitions.
Imports and erasures can write the full history at once, so they compress their output with gzip.
"""

import re
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from hiringlake import schemas
from hiringlake.functions.times import as_utc, landing_date
from hiringlake.operators.frames import empty
from hiringlake.operators.silver import with_run_date
from hiringlake.session import Scratch, text_write_settings
from hiringlake.sources import array_files
from hiringlake.sources.dated import (
    Dates,
    DateSizes,
    repartition_by_date,
    distinct_dates,
    run_date_in,
    sorted_dates,
)
from hiringlake.sources.folder import Folder
from hiringlake.sources.tables import file_stream_options

_BATCH_PARTITION_PREFIX = "file_name="
_DATED_NAME_PATTERN = re.compile(
    r"jobs_(\d{4}-\d\d-\d\d).*\.json", re.ASCII | re.DOTALL
)
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COLUMNS = schemas.column_names(schemas.BRONZE)
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "ignoreNullFields": "false",
    # The default format truncates to milliseconds, which would merge distinct versions of a post.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def batch_name(landed_at: datetime) -> str:
    """Return the batch name for a landing timestamp."""
    return f"jobs_{as_utc(landed_at):%Y-%m-%d-%H-%M-%S}.json"


def dated_batch_name(run_date: Column, label: str | Column) -> Column:
    """Build a batch name from a date and ``label``, using ``undated`` for a null date."""
    date_text = coalesce(run_date.cast("string"), lit("undated"))
    return concat(lit("jobs_"), date_text, lit("-"), lit(label), lit(".json"))


def batch_date(name: str) -> date | None:
    """Parse the landing date from a batch name, or return None if it is missing or invalid."""
    match = _DATED_NAME_PATTERN.fullmatch(name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


class BronzeFolder:
    """Bronze batches stored in one directory."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def dates(self) -> list[date | None]:
        """Return the landing dates, using only the batch names."""
        return sorted_dates(map(batch_date, self._batches().values()))

    def has_batch(self, name: str) -> bool:
        """Return whether a partition exists for the named batch."""
        return (self.folder / f"{_BATCH_PARTITION_PREFIX}{name}").exists()

    def read(self, dates: Dates | None = None, extra: str | None = None) -> DataFrame:
        """Read records landed on ``dates`` (default: all), with ``file_name`` and ``run_date``.

        Files for other dates are not opened. ``extra`` is a DDL schema of additional fields.
        """
        return self._read_entries(self._entries(dates), extra)

    def sizes(self, dates: Dates) -> DateSizes | None:
        """Return bytes per date from the file listing alone, or None if any file is compressed."""
        requested_dates, sizes = set(dates), Counter()
        for entry, batch in self._batches().items():
            if (day := batch_date(batch)) in requested_dates:
                for name, size in (self.folder / entry).visible_files():
                    if not name.endswith(".json"):
                        return None
                    sizes[day] += size
        return sizes

    def has_dropped_files(self, dates: Dates) -> bool:
        """Return whether a collector has uploaded a JSON array file for any of ``dates``."""
        return any(
            not entry.startswith(_BATCH_PARTITION_PREFIX)
            for entry in self._entries(dates)
        )

    def unreadable(self, dates: Dates | None = None) -> DataFrame:
        """Return the malformed JSON array files that :meth:`read` skips, with their content."""
        return array_files.unreadable_files(self._parse_dropped(self._entries(dates)))

    def read_batch(self, name: str | None, extra: str | None = None) -> DataFrame:
        """Like :meth:`read`, but for one batch. The result is empty if ``name`` is None."""
        entries = [entry for entry, batch in self._batches().items() if batch == name]
        return self._read_entries(entries, extra)

    def land(self, posts_df: DataFrame, name: str) -> None:
        """Write posts as one batch, overwriting any batch with the same name."""
        self.land_named(posts_df.withColumn("file_name", lit(name)))

    def land_by_date(
        self, posts_df: DataFrame, label: str | Column, gzip: bool = False
    ) -> None:
        """Write one batch per ``run_date``, overwriting any batch with the same date and label."""
        batched_df = repartition_by_date(posts_df).withColumn(
            "file_name", dated_batch_name(col("run_date"), label)
        )
        self.land_named(batched_df.drop("run_date"), gzip)

    def land_named(self, posts_df: DataFrame, gzip: bool = False) -> None:
        """Write posts partitioned by ``file_name``, overwriting only those partitions."""
        options = _WRITE_OPTIONS | _GZIP if gzip else _WRITE_OPTIONS
        writer = posts_df.write.partitionBy("file_name").options(**options)
        writer.json(self.folder.path, mode="overwrite")

    def rewrite(
        self, records: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite batches containing any of ``records``, keeping the rows ``filter_fn`` returns.

        ``filter_fn`` receives rows with ``id`` and ``author``. Each row also carries its raw JSON,
        so fields unknown to this library are preserved.
        """
        batch_names = {
            name for (name,) in records.select("file_name").distinct().collect()
        }
        entries = [
            entry for entry, name in self._batches().items() if name in batch_names
        ]
        fields = from_json("json", "id string, author string")
        key_columns = {name: fields[name] for name in ("id", "author")}
        if partitions := [
            entry for entry in entries if entry.startswith(_BATCH_PARTITION_PREFIX)
        ]:
            reader = self.folder.spark.read.format("text").schema(
                "json string, file_name string"
            )
            lines_df = self.folder.load(reader, partitions)
            self._replace_lines(
                filter_fn(lines_df.withColumns(key_columns)), partitions
            )
        if array_entries := [entry for entry in entries if entry not in partitions]:
            elements_df = array_files.explode_raw_records(
                array_files.read_files(self.folder, array_entries)
            )
            self._replace_arrays(
                filter_fn(elements_df.withColumns(key_columns)), array_entries
            )

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``run_date`` of each incoming file without opening it."""
        self.folder.create()
        reader = self.folder.spark.readStream.format("binaryFile").schema(
            _FILE_LISTING_SCHEMA
        )
        options = file_stream_options(files_per_batch)
        files_df = self.folder.load(reader.options(recursiveFileLookup=True, **options))
        batch = regexp_extract(
            "path", rf"/(?:{_BATCH_PARTITION_PREFIX}([^/]*)/)?[^/]*\z", 1
        )
        name = when(batch != "", batch).otherwise(substring_index("path", "/", -1))
        return files_df.select(landing_date(name).alias("run_date"))

    def _batches(self) -> dict[str, str]:
        """Map each batch's directory entry to its batch name."""
        return {
            entry: unquote(entry.removeprefix(_BATCH_PARTITION_PREFIX))
            for entry in self.folder.names()
            if entry.endswith(".json")
        }

    def _entries(self, dates: Dates | None) -> list[str]:
        if dates is None:
            return list(self._batches())
        requested_dates = set(dates)
        return [
            entry
            for entry, batch in self._batches().items()
            if batch_date(batch) in requested_dates
        ]

    def _read_entries(self, entries: list[str], extra: str | None) -> DataFrame:
        spark = self.folder.spark
        schema = f"{extra}, {schemas.BRONZE}" if extra else schemas.BRONZE
        if partitions := [
            entry for entry in entries if entry.startswith(_BATCH_PARTITION_PREFIX)
        ]:
            reader = spark.read.format("json").schema(schema).option("mode", "FAILFAST")
            records = self.folder.load(reader, partitions)
        else:
            records = empty(spark, schema)
        if len(partitions) < len(entries):
            array_records = array_files.explode_records(
                self._parse_dropped(entries)
            ).select(*_COLUMNS)
            records = records.unionByName(array_records, allowMissingColumns=True)
        return with_run_date(records)

    def _replace_lines(self, lines_df: DataFrame, entries: list[str]) -> None:
        """Overwrite JSON Lines batches. Safe in place, as Spark swaps partitions only on commit."""
        old_files = {entry: (self.folder / entry).any_entry() for entry in entries}
        writer = (
            lines_df.select("json", "file_name")
            .write.partitionBy("file_name")
            .mode("overwrite")
        )
        with text_write_settings(lines_df.sparkSession):
            writer.options(partitionOverwriteMode="dynamic", **_GZIP).text(
                self.folder.path
            )
        # Dynamic overwrite skips batches with no rows left; a leftover old file identifies them.
        for entry, old_file in old_files.items():
            if old_file and old_file.exists():
                empty_df = empty(self.folder.spark, schemas.BRONZE_RECORD)
                empty_df.write.json((self.folder / entry).path, mode="overwrite")

    def _replace_arrays(self, elements_df: DataFrame, names: list[str]) -> None:
        """Rewrite array files one at a time on the driver, as Spark cannot write a named file."""
        ordered_records = sort_array(collect_list(struct("position", "json")))["json"]
        unwritten_names = set(names)
        with Scratch() as scratch:
            files_df = scratch.write(
                elements_df.groupBy("file_name").agg(ordered_records.alias("records"))
            )
            for name, records in files_df.toLocalIterator():
                self.folder.put(name, f"[{', '.join(records)}]")
                unwritten_names.remove(name)
        for name in unwritten_names:
            self.folder.put(name, "[]")

    def _parse_dropped(self, entries: list[str]) -> DataFrame:
        if array_entries := [
            entry for entry in entries if not entry.startswith(_BATCH_PARTITION_PREFIX)
        ]:
            files_df = array_files.read_files(self.folder, array_entries)
        else:
            files_df = empty(self.folder.spark, schemas.RAW_TABLES["bronze_files"])
        return array_files.parse_files(files_df)


class BronzeTable:
    """Bronze records in a table with a ``file_name`` column, read like a :class:`BronzeFolder`."""

    def __init__(self, records: DataFrame):
        self._records = with_run_date(records.select(*_COLUMNS))

    def dates(self) -> list[date | None]:
        """Return the landing dates, parsing each distinct batch name once."""
        return distinct_dates(
            with_run_date(self._records.select("file_name").distinct())
        )

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read records landed on ``dates`` (default: all), with ``run_date``."""
        if dates is None:
            return self._records
        records = self._records
        if dates and None not in dates:
            # A range filter on the name is pushed down to the scan; one on the parsed date is not.
            min_prefix = f"jobs_{min(dates)}"
            max_prefix = f"jobs_{max(dates)}"
            name = col("file_name")
            records = records.filter(
                name.between(min_prefix, max_prefix) | name.startswith(max_prefix)
            )
        return records.filter(run_date_in(dates))

    def sizes(self, dates: Dates) -> None:
        """Return None, since per-date sizes are unavailable without scanning the table."""


Bronze = BronzeFolder | BronzeTable
