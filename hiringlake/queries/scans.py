"""Queries that read stored responses, archived threads and bronze files into DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.operators.job_posts import extract_archived_posts
from hiringlake.plans import scans
from hiringlake.plans.layers import import_records
from hiringlake.queries.inputs import SILVER_DAY_WINDOW, AS_OF, SILVER_DAY, Inputs
from hiringlake.schemas import BRONZE_FIELDS
from hiringlake.sources.bronze import batch_name
from hiringlake.sources.lake import Lake


def scan_search_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per story or comment in the valid search responses."""
    responses = Inputs(spark, sf_dir).read("search_pages", spread=True)
    return scans.read_search_hits(responses, Lake.scratch(spark).quarantine)


def scan_thread_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the comments from thread fetches that completed pagination."""
    responses = Inputs(spark, sf_dir).read("search_pages", spread=True)
    hits, _ = scans.read_thread_pages(responses, Lake.scratch(spark).quarantine)
    return hits.select(
        *("fetch_id", "page_no", "position", "thread_id"),
        *("object_id", "parent_id", "author", "text", "comment_text", "created_at_i"),
    )


def scan_thread_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract job posts from threads fetched as a single nested document."""
    return extract_archived_posts(
        Inputs(spark, sf_dir).read("thread_documents", spread=True)
    )


def scan_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records from parseable input files, with their landing date."""
    files = Inputs(spark, sf_dir).read("bronze_files", spread=True)
    return scans.read_delivery(files, Lake.scratch(spark).quarantine).drop("file_name")


def sink_bronze_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write archived thread posts to bronze as one JSON batch and read them back."""
    bronze = Lake.scratch(spark).bronze
    bronze.land(
        scan_thread_children(spark, sf_dir).select(*BRONZE_FIELDS), batch_name(AS_OF)
    )
    return bronze.read().select("file_name", "run_date", *BRONZE_FIELDS)


def scan_bronze_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one date's records by batch name from a bronze folder that includes adjacent dates."""
    bronze = Lake.scratch(spark).bronze
    import_records(Inputs(spark, sf_dir).bronze().read(SILVER_DAY_WINDOW), bronze)
    return bronze.read([SILVER_DAY]).select("run_date", *BRONZE_FIELDS)


def scan_bronze_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all records in a bronze folder, deriving ``run_date`` from the batch name."""
    bronze = Lake.scratch(spark).bronze
    import_records(Inputs(spark, sf_dir).bronze().read(), bronze)
    return bronze.read().select("run_date", *BRONZE_FIELDS)
