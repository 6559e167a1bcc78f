"""Readers for bronze files delivered by collectors, each a single JSON array of records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    posexplode,
    regexp_replace,
    substring_index,
    when,
)

from hiringlake import schemas
from hiringlake.functions.strict_json import parse_object, parse_records
from hiringlake.functions.times import landing_date
from hiringlake.operators.frames import with_column_once
from hiringlake.sources.folder import Folder


def list_files(folder: Folder, names: Sequence[str] | None = None) -> DataFrame:
    """List files recursively with ``file_path``, ``uploaded_at``, ``length`` and ``content``.

    ``names`` restricts the listing to those entries. Files are opened only if ``content`` is used.
    """
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = folder.load(reader, names).selectExpr(
        "path AS file_path",
        "modificationTime AS uploaded_at",
        "length",
        "string(content)",
    )
    # Spark scans skip zero-byte files, but these are failed uploads and must be reported.
    entries = [folder] if names is None else [folder / name for name in names]
    if empty_files := [file for entry in entries for file in entry.empty_files()]:
        listing = pa.table(list(zip(*empty_files)), ["path", "millis"])
        empty_files = folder.spark.createDataFrame(listing)
        return files_df.union(
            empty_files.selectExpr("path", "timestamp_millis(millis)", "0L", "''")
        )
    return files_df


def read_files(folder: Folder, names: Sequence[str] | None = None) -> DataFrame:
    """Read each file's ``file_path`` and ``content``, optionally only for the entries ``names``."""
    return list_files(folder, names).select("file_path", "content")


def file_date() -> Column:
    """Parse the landing date from the base name of ``file_path``."""
    return landing_date(substring_index("file_path", "/", -1))


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse the ``.json`` files into a ``records`` column, which is null for malformed files.

    A top-level object is treated as one record. A truncated file yields no partial results.
    """
    content = col("content")
    is_single_object = parse_object(content, schemas.BRONZE_RECORD).isNotNull()
    array_json = when(
        content.rlike(r"^\s*\{") & is_single_object, concat(lit("["), content, lit("]"))
    ).otherwise(content)
    arrays_df = files_df.filter(col("file_path").endswith(".json")).withColumn(
        "_array", array_json
    )
    records = parse_records(col("_array"), schemas.BRONZE_RECORD)
    return with_column_once(arrays_df, "records", records).drop("_array")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_files` output into records with their ``position`` and landing date."""
    file_name = substring_index("file_path", "/", -1)
    records_df = parsed_df.select(
        "file_path",
        file_name.alias("file_name"),
        file_date().alias("run_date"),
        posexplode("records").alias("position", "record"),
    )
    return records_df.select(
        "file_path", "position", "run_date", "record.*", "file_name"
    )


def explode_raw_records(files_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``position`` and raw ``json`` for each record in parseable files."""
    array_json = regexp_replace("content", r"(?s)^\s*(\{.*)", "[$1]")
    return files_df.select(
        substring_index("file_path", "/", -1).alias("file_name"),
        posexplode(from_json(array_json, "array<string>")).alias("position", "json"),
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``content`` for files that :func:`parse_files` could not parse."""
    return parsed_df.filter(col("records").isNull()).select("file_path", "content")
