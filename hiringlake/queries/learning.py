"""Machine learning queries that train on earlier posts and score all posts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hiringlake.plans import training
from hiringlake.queries.inputs import Inputs, stringify_arrays
from hiringlake.sources.lake import Lake

TEST_FROM = date(2025, 10, 1)
CURRENCY = "$"


def learn_work_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct post's predicted work mode with its manual and rule-based labels."""
    return _train_and_predict(
        Inputs(spark, sf_dir), "work_mode", rule_label=col("location")
    )


def learn_seniority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct post's predicted seniority with its manual and rule-based labels."""
    return _train_and_predict(
        Inputs(spark, sf_dir), "seniority", rule_label=col("seniority")
    )


def learn_role_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct post's predicted role category with its manual label."""
    return _train_and_predict(Inputs(spark, sf_dir), "role_category")


def predict_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct post's predicted and advertised salary in dollars."""
    posts = Inputs(spark, sf_dir).distinct_posts(tagged=True)
    scored = training.train_salary_regressor(
        posts, CURRENCY, TEST_FROM, Lake.scratch(spark).models
    ).scored
    return scored.select(
        "id",
        "split",
        col("target").alias("stated_pay"),
        col("predicted").alias("predicted_pay"),
    )


def cluster_tech_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster distinct posts with a non-empty tech stack into eight market segments."""
    posts = Inputs(spark, sf_dir).distinct_posts(tagged=True).select("id", "tech_stack")
    return stringify_arrays(training.segment_market(posts, Lake.scratch(spark).reports))


def _train_and_predict(
    inputs: Inputs, label_col: str, **extra_cols: Column
) -> DataFrame:
    posts = (
        inputs.distinct_posts()
        .withColumns(extra_cols)
        .select("id", "run_date", "text", *extra_cols)
    )
    labels = inputs.read("post_labels")
    models = Lake.scratch(inputs.spark).models
    scored = training.train_label_classifier(
        posts, labels, label_col, TEST_FROM, models
    ).scored
    return scored.select(
        "id", "split", col("target").alias("label"), "predicted", *extra_cols
    )
