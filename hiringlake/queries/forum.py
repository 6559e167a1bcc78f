"""Forum activity queries."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.analytics import forum, sketches
from hiringlake.plans.activity import summarize_authors
from hiringlake.queries.inputs import Inputs
from hiringlake.sources.lake import Lake


def thread_posting_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily and cumulative post counts for each hiring thread."""
    return forum.posting_curve(Inputs(spark, sf_dir).job_posts())


def resolve_reply_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each comment to the top-level comment at the root of its reply tree."""
    return forum.reply_trees(Inputs(spark, sf_dir).read("comment_hits"))


def repost_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each post id to its group of edits and reposts of the same job opening."""
    return forum.group_reposts(Inputs(spark, sf_dir).read("bronze_posts"))


def job_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per job opening with its duration across edits and reposts."""
    return forum.summarize_openings(Inputs(spark, sf_dir).bronze().read())


def approx_rolling_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct authors over a trailing 28-day window from stored daily sketches."""
    sketch_table = Lake.scratch(spark).daily_authors
    summarize_authors(Inputs(spark, sf_dir).read("comment_hits"), sketch_table)
    return sketches.rolling_authors(sketch_table.read())


def approx_arrival_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-story quantiles of the delay before a comment appears in search."""
    return sketches.arrival_delays(Inputs(spark, sf_dir).read("comment_hits"))
