"""Queries for the dashboard and its components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, explode, explode_outer, lit

from hiringlake.analytics import reports
from hiringlake.operators.gold import (
    pair_by_position,
    pair_roles_with_stack,
    filter_by_roles,
)
from hiringlake.plans.dashboard import dashboard, run_dashboard_pipeline
from hiringlake.queries.inputs import AS_OF, FIRST_DAY, Inputs
from hiringlake.session import materialize
from hiringlake.sources.lake import Lake

DASHBOARD_ROLES = (
    "Senior Backend Engineer",
    "Product Manager",
    "Founder's Office Lead",
)
EXPORT_ROLES = ("Software Engineer", "Senior Data Engineer", "Founder's Office Lead")


def top_technologies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten technologies that appear in the most job posts."""
    return reports.top_technologies(_tech_mentions(Inputs(spark, sf_dir)))


def tech_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count job posts per technology."""
    return reports.value_counts(_tech_mentions(Inputs(spark, sf_dir)), "tech", "posts")


def distinct_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct job titles used as role filter options."""
    posts = Inputs(spark, sf_dir).daily_posts()
    return reports.distinct_roles(posts.select(explode_outer("roles").alias("role")))


def seniority_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of gold rows and posts by seniority."""
    return reports.seniority_distribution(Inputs(spark, sf_dir).gold())


def job_explorer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most recent gold rows."""
    return reports.job_explorer(Inputs(spark, sf_dir).gold())


def filter_roles_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold rows for the selected dashboard roles."""
    return _gold_for_roles(Inputs(spark, sf_dir), DASHBOARD_ROLES)


def gold_by_recency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all gold rows for the selected roles, most recent first."""
    return reports.rank_by_recency(
        materialize(_gold_for_roles(Inputs(spark, sf_dir), EXPORT_ROLES))
    )


def dashboard_for_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dashboard for the selected roles from the gold table and return its panels."""
    lake = Lake.scratch(spark)
    lake.gold.replace(pair_by_position(Inputs(spark, sf_dir).silver_by_date()))
    return dashboard(lake.gold, DASHBOARD_ROLES).export(lake.reports).panels


def dashboard_by_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return panels for the selected roles, counting each post once with its full tech stack."""
    pairs = pair_roles_with_stack(
        _posts_for_roles(Inputs(spark, sf_dir), DASHBOARD_ROLES)
    )
    return reports.post_panels(filter_by_roles(pairs, DASHBOARD_ROLES))


def hits_to_market_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process raw hits through bronze, silver and gold, and return the dashboard panels."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    report = run_dashboard_pipeline(
        inputs.stories(),
        inputs.hits(),
        inputs.dictionary(),
        lake,
        FIRST_DAY,
        AS_OF.date(),
    )
    return report.panels


def _tech_mentions(inputs: Inputs) -> DataFrame:
    """Compute the gold ``tech`` column without the cost of role extraction."""
    return inputs.daily_posts(tagged=True).select(explode("tech_stack").alias("tech"))


def _posts_for_roles(inputs: Inputs, roles: Sequence[str]) -> DataFrame:
    """Filter to posts matching any of ``roles``, then tag only those with technologies."""
    posts = inputs.daily_posts().filter(arrays_overlap("roles", lit(list(roles))))
    return inputs.dictionary().tag(posts)


def _gold_for_roles(inputs: Inputs, roles: Sequence[str]) -> DataFrame:
    return filter_by_roles(pair_by_position(_posts_for_roles(inputs, roles)), roles)
