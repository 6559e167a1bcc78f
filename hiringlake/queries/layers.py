"""Bronze, silver and gold queries: individual transformations and the jobs that write each layer."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.operators import gold, silver
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.plans import erasure, layers
from hiringlake.queries.inputs import (
    SILVER_DAY_WINDOW,
    SILVER_DAY,
    Inputs,
    stringify_arrays,
)
from hiringlake.sources.dated import run_date_in
from hiringlake.sources.lake import Lake

ERASED_AUTHORS = ("talent_skupimbol", "marsabyel_hq")


def run_date_from_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each record's run date from its file name."""
    return Inputs(spark, sf_dir).bronze().read().select("id", "file_name", "run_date")


def filter_text_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop records with null text, keeping empty strings."""
    return silver.drop_null_text(Inputs(spark, sf_dir).bronze().read())


def dedup_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the earliest ingested record."""
    return silver.deduplicate_by_id(
        filter_text_not_null(spark, sf_dir), silver.ACROSS_DATES
    )


def dedup_by_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by id and then by text, keeping the earliest ingested record."""
    return silver.deduplicate_by_text(dedup_by_id(spark, sf_dir), silver.ACROSS_DATES)


def derive_silver_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the silver key columns and lowercased text to each record."""
    return silver.with_keys(filter_text_not_null(spark, sf_dir))


def distinct_run_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run dates for which a backfill has posts to write."""
    return dedup_by_text(spark, sf_dir).select("run_date").distinct()


def enrich_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all extracted fields for each distinct post."""
    posts = Inputs(spark, sf_dir).distinct_posts(tagged=True)
    return stringify_arrays(
        posts.select("id", "company", "location", "roles", "seniority", "tech_stack")
    )


def project_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per post with the post-level gold columns."""
    return Inputs(spark, sf_dir).daily_posts().select(*gold.gold_post_columns())


def flatten_roles_tech(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each post's roles and technologies, paired by position."""
    return Inputs(spark, sf_dir).gold().select("run_date", "job_id", "role", "tech")


def silver_for_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from one date's JSON batches, with adjacent dates also present in bronze."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    layers.import_records(inputs.bronze().read(SILVER_DAY_WINDOW), lake.bronze)
    layers.build_silver(lake.bronze, inputs.dictionary(), lake.silver, SILVER_DAY)
    return stringify_arrays(lake.silver.read())


def silver_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver from all JSON batches."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    layers.import_records(inputs.bronze().read(), lake.bronze)
    layers.build_silver(lake.bronze, inputs.dictionary(), lake.silver)
    return stringify_arrays(lake.silver.read())


def silver_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver as if the daily job had run for every run date."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    layers.build_silver_dates(inputs.bronze(), inputs.dictionary(), lake.silver)
    return stringify_arrays(lake.silver.read())


def gold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from the stored silver table."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    layers.build_silver_dates(inputs.bronze(), inputs.dictionary(), lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    return lake.gold.read()


def gold_cross_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table holding the cross product of each post's roles and technologies."""
    table = Lake.scratch(spark).gold_pairs
    table.replace(gold.pair_roles_with_stack(Inputs(spark, sf_dir).silver_by_date()))
    return table.read()


def silver_merge_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge newly delivered files into silver and return it with the affected dates flagged."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    matcher = inputs.dictionary()
    files = inputs.read("bronze_files", spread=True)
    layers.import_records(inputs.dated_records(), lake.bronze)
    layers.build_silver_dates(inputs.bronze(), matcher, lake.silver)
    affected_dates = layers.merge_delivery(
        files, "files", lake.bronze, matcher, lake.silver, lake.quarantine
    )
    merged = lake.silver.read().drop("original_id", "comment_key", "text_clean")
    return stringify_arrays(merged.withColumn("touched", run_date_in(affected_dates)))


def retag_after_dictionary_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return posts whose tech stack changes when unverified aliases are added to the dictionary."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    verified_matcher = AliasMatcher.from_entries(
        inputs.read("tech_aliases").filter("is_verified")
    )
    layers.build_silver_dates(inputs.bronze(), verified_matcher, lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    return stringify_arrays(layers.retag(inputs.dictionary(), lake.silver, lake.gold))


def erase_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase two accounts and return the before and after row counts per layer and date."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    matcher = inputs.dictionary()
    layers.import_records(inputs.bronze().read(), lake.bronze)
    layers.build_silver_dates(inputs.bronze(), matcher, lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    layers.build_gold_pairs(lake.silver, lake.gold_pairs)
    lake.replies.append(inputs.read("model_replies"))
    return erasure.erase_accounts(ERASED_AUTHORS, lake, matcher)
