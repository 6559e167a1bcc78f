"""Employer analytics and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.analytics import employers, identities, resolved
from hiringlake.queries.inputs import Inputs
from hiringlake.session import materialize_as_parquet
from hiringlake.session import materialize_as_parquet

CANONICAL_ROLES = ("Backend Engineer", "Product Manager")


def company_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct posts per company, in descending order."""
    return employers.company_counts(Inputs(spark, sf_dir).distinct_posts())


def company_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one profile per employer."""
    posts = Inputs(spark, sf_dir).daily_posts(tagged=True)
    unused_columns = ("text", "text_clean", "original_id", "comment_key", "seniority")
    # Profiles scan the posts three times, so use Parquet to mirror column reads from stored silver.
    return employers.profiles(materialize_as_parquet(posts.drop(*unused_columns)))


def company_hiring_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employer's streaks of consecutive hiring months."""
    return employers.hiring_streaks(Inputs(spark, sf_dir).daily_posts())


def company_stack_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the technologies each employer added to or removed from its posts."""
    return employers.stack_changes(Inputs(spark, sf_dir).daily_posts(tagged=True))


def employer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group company names by the accounts that post for them."""
    return employers.employer_groups(Inputs(spark, sf_dir).daily_posts())


def resolve_company_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each raw company name to its canonical employer."""
    return identities.resolve_companies(Inputs(spark, sf_dir).daily_posts())


def resolved_market_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report for two canonical roles and their variants, counting each employer once."""
    posts = materialize_as_parquet(Inputs(spark, sf_dir).daily_posts(tagged=True))
    return resolved.market_report(posts, CANONICAL_ROLES).panels


def resolution_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall for raw companies, resolved employers and canonical roles."""
    inputs = Inputs(spark, sf_dir)
    posts = materialize_as_parquet(inputs.distinct_posts())
    return resolved.resolution_scores(posts, inputs.read("identity_labels"))
