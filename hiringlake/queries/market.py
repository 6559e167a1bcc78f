"""Technology demand queries: breakdowns by role, category and month, co-occurrence and trends."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.analytics import demand, sketches, stacks, titles, trends
from hiringlake.queries.inputs import Inputs

SKILLS = ("BreumbQL", "Fencal.js", "Zamtal", "Zorfra")


def top_tech_per_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most requested technologies for each job title."""
    return demand.top_tech_per_role(Inputs(spark, sf_dir).daily_posts(tagged=True))


def tech_category_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly demand and the top technology for each dictionary category."""
    inputs = Inputs(spark, sf_dir)
    return demand.category_demand(inputs.daily_posts(), inputs.dictionary())


def market_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate job posts by month, work mode and seniority, including all subtotals."""
    return demand.market_cube(Inputs(spark, sf_dir).daily_posts())


def salary_by_tech_and_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute salary quartiles by technology, seniority and currency."""
    return demand.pay_quartiles(Inputs(spark, sf_dir).daily_posts(tagged=True))


def tech_trend_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each technology's monthly share of posts and rank."""
    return trends.monthly_trend(Inputs(spark, sf_dir).daily_posts(tagged=True))


def rising_technologies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the technologies whose share rose or fell most over the last three months."""
    return trends.biggest_movers(Inputs(spark, sf_dir).daily_posts(tagged=True))


def forecast_tech_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each technology's share of posts for the next three months."""
    return trends.forecast_demand(Inputs(spark, sf_dir).daily_posts(tagged=True))


def tech_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each pair of technologies appears in the same post."""
    return stacks.cooccurrence(Inputs(spark, sf_dir).daily_posts(tagged=True))


def tech_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each technology's centrality in the co-occurrence graph."""
    return stacks.centrality(Inputs(spark, sf_dir).daily_posts(tagged=True))


def frequent_tech_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five technologies."""
    return stacks.frequent_stacks(Inputs(spark, sf_dir).distinct_posts(tagged=True))


def match_posts_to_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 posts that best match a job seeker's skills."""
    return stacks.find_best_matches(
        Inputs(spark, sf_dir).distinct_posts(tagged=True), SKILLS
    )


def approx_companies_per_tech(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct employer count for each technology, per month and overall."""
    return sketches.companies_per_tech(Inputs(spark, sf_dir).daily_posts(tagged=True))


def approx_frequent_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return job titles that account for approximately 0.5% or more of all mentions."""
    return sketches.frequent_roles(Inputs(spark, sf_dir).daily_posts())


def normalize_role_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each free-text job title to its canonical role and level."""
    return titles.canonical_roles(Inputs(spark, sf_dir).daily_posts())
