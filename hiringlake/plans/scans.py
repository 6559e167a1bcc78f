"""Jobs that parse raw input and quarantine malformed data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from hiringlake import schemas
from hiringlake.operators import search, validation
from hiringlake.session import materialize
from hiringlake.sources import array_files
from hiringlake.sources.bronze import BronzeFolder
from hiringlake.sources.dated import Dates
from hiringlake.sources.folder import Folder


def read_search_hits(responses: DataFrame, quarantine: Folder) -> DataFrame:
    """Return the hits from usable responses and quarantine the rest in ``unusable_responses``."""
    parsed = search.parse_responses(responses)
    _write_quarantine(
        search.unusable_responses(parsed), quarantine / "unusable_responses"
    )
    return search.flatten_hits(parsed, "response_id")


def read_thread_pages(
    responses: DataFrame, quarantine: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return a tuple of (hits from completed thread fetches, failed fetches).

    Failed fetches are also written to ``failed_fetches``, each with its missing page.
    """
    parsed = search.parse_responses(responses)
    pages = materialize(search.deduplicate_pages(parsed))
    outcomes = materialize(search.summarize_fetches(pages))
    failed = outcomes.filter(col("lacking_page").isNotNull()).select(
        "fetch_id", "lacking_page"
    )
    _write_quarantine(failed, quarantine / "failed_fetches")
    return search.get_completed_fetch_hits(parsed, pages, outcomes), failed


def read_delivery(files: DataFrame, quarantine: Folder) -> DataFrame:
    """Parse JSON array files into records, quarantining malformed files in ``unreadable_files``."""
    parsed = array_files.parse_files(files)
    _write_quarantine(
        array_files.unreadable_files(parsed), quarantine / "unreadable_files"
    )
    return array_files.explode_records(parsed)


def validate_records(records: DataFrame, output: Folder) -> DataFrame:
    """Split bronze records into valid and quarantined partitions and return error counts per file.

    A single write to ``checked_records`` produces both ``verdict=valid`` and
    ``verdict=quarantine``, so every record appears exactly once across the two partitions.
    """
    target = output / "checked_records"
    verdict = when(size("faults") == 0, "valid").otherwise("quarantine")
    validated = validation.with_validation_errors(
        records.select(*schemas.column_names(schemas.BRONZE))
    )
    classified = validated.withColumn("verdict", verdict)
    writer = classified.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(target.path, mode="overwrite")
    reader = records.sparkSession.read.format("parquet").schema(classified.schema)
    return validation.count_errors_per_file(target.load(reader))


def validate_bronze(
    bronze: BronzeFolder, output: Folder, dates: Dates | None = None
) -> DataFrame:
    """Run :func:`validate_records` on a bronze folder and quarantine its unreadable files."""
    _write_quarantine(bronze.unreadable(dates), output / "unreadable_files")
    return validate_records(bronze.read(dates), output)


def _write_quarantine(df: DataFrame, folder: Folder) -> None:
    df.write.json(folder.path, mode="overwrite")
