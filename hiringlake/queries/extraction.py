"""Queries that apply each extraction rule in isolation to all bronze records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, size

from hiringlake.functions import fields
from hiringlake.functions.text import has_more_words_than
from hiringlake.operators.dictionary import Boundary, confirmed, standard_names
from hiringlake.operators.job_posts import MIN_WORDS
from hiringlake.plans.layers import publish_dictionary
from hiringlake.queries.inputs import Inputs, stringify_arrays
from hiringlake.sources.lake import Lake

_KEY = ("id", "file_name")


def filter_min_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that exceed the word count threshold for a job post."""
    records = Inputs(spark, sf_dir).read("bronze_posts")
    return records.filter(has_more_words_than(col("text"), MIN_WORDS)).select(
        *_KEY, "text"
    )


def extract_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's company and flag whether it is a real name or a placeholder."""
    records = Inputs(spark, sf_dir).records()
    companies = records.select(*_KEY, fields.company(col("text")).alias("company"))
    return companies.withColumn("named", fields.is_named(col("company")))


def classify_work_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each record's work mode."""
    mode = fields.work_mode(col("text_clean"))
    return Inputs(spark, sf_dir).records().select(*_KEY, mode.alias("location"))


def extract_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the job titles from each record's header."""
    records = Inputs(spark, sf_dir).records()
    roles = records.select(*_KEY, fields.roles(col("text")).alias("roles"))
    return stringify_arrays(roles.withColumn("role_count", size("roles")))


def classify_seniority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each record's seniority from its job titles."""
    level = fields.seniority(fields.roles(col("text")))
    return Inputs(spark, sf_dir).records().select(*_KEY, level.alias("seniority"))


def extract_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the advertised salary range from each record."""
    salaries = (
        Inputs(spark, sf_dir).records().withColumn("pay", fields.pay_range(col("text")))
    )
    return salaries.select(*_KEY, "pay.*")


def build_alias_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the alias map used by the silver jobs and read it back."""
    alias_table = Lake.scratch(spark).alias_map
    publish_dictionary(Inputs(spark, sf_dir).read("tech_aliases"), alias_table)
    return alias_table.read()


def match_tech_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per record and matched alias."""
    inputs = Inputs(spark, sf_dir)
    return (
        inputs.dictionary()
        .mentions(inputs.records())
        .select(*_KEY, "alias", "standard_name")
    )


def detect_tech_stack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the technologies mentioned in each record."""
    inputs = Inputs(spark, sf_dir)
    tagged = inputs.dictionary().tag(inputs.records())
    return stringify_arrays(
        tagged.select(*_KEY, "tech_stack", size("tech_stack").alias("tech_count"))
    )


def detect_tech_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect technologies using token boundaries and diff them against word-boundary matches."""
    inputs = Inputs(spark, sf_dir)
    candidates = inputs.dictionary().with_candidates(inputs.records())
    matches = candidates.select(
        *_KEY,
        standard_names(confirmed(Boundary.TOKEN)).alias("tech_stack"),
        standard_names(confirmed(Boundary.WORD)).alias("by_word"),
    )
    gained = array_except("tech_stack", "by_word")
    lost = array_except("by_word", "tech_stack")
    return stringify_arrays(
        matches.select(*_KEY, "tech_stack", gained.alias("gained"), lost.alias("lost"))
    )
