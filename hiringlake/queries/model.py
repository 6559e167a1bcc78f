"""Language model extraction queries that replay recorded replies."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hiringlake.analytics import model_audit, places
from hiringlake.operators.replies import fill_from_model, parse_replies
from hiringlake.plans import model_extraction
from hiringlake.queries.inputs import Inputs, stringify_arrays
from hiringlake.sources.lake import Lake
from hiringlake.sources.model import RecordedModel, ReplayedModel

# Replies before this cutoff are already in the store when backlog processing starts.
STORED_UNTIL = datetime(2025, 10, 1, tzinfo=UTC)


def sample_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten records as sample input for a model."""
    return model_extraction.select_trial_sample(
        Inputs(spark, sf_dir).read("bronze_posts")
    )


def parse_model_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw reply, returning its status and, if it is well-formed, its fields."""
    return stringify_arrays(
        parse_replies(Inputs(spark, sf_dir).replies()).drop("replied_at")
    )


def extract_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model-extracted fields or the failure status for each distinct post."""
    inputs = Inputs(spark, sf_dir)
    client = RecordedModel(inputs.read("model_replies"))
    return stringify_arrays(
        model_extraction.extract_with_model(inputs.distinct_posts(), client)
    )


def extract_and_store_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request replies missing from the store and return the result for each distinct post."""
    inputs = Inputs(spark, sf_dir)
    store = Lake.scratch(spark).replies
    replies = inputs.read("model_replies")
    posts = inputs.distinct_posts()
    store.append(replies.filter(replies.replied_at < STORED_UNTIL))
    return stringify_arrays(
        model_extraction.process_backlog(posts, ReplayedModel(replies), store)
    )


def hiring_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize posts, employers, work modes and top technologies by model-extracted location."""
    inputs = Inputs(spark, sf_dir)
    return stringify_arrays(
        places.hiring_by_place(inputs.distinct_posts(tagged=True), inputs.replies())
    )


def silver_fill_from_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill company, roles and seniority from model output where the rules found no value."""
    inputs = Inputs(spark, sf_dir)
    return stringify_arrays(fill_from_model(inputs.distinct_posts(), inputs.replies()))


def model_grounding_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return model-extracted roles and technologies that do not appear in the post text."""
    inputs = Inputs(spark, sf_dir)
    return model_audit.ungrounded_values(inputs.distinct_posts(), inputs.replies())


def model_rule_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between model extraction and dictionary matching per technology."""
    inputs = Inputs(spark, sf_dir)
    return model_audit.rule_agreement(
        inputs.distinct_posts(), inputs.replies(), inputs.alias_map()
    )


def suggest_dictionary_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return technologies the model finds in multiple posts that are not in the dictionary."""
    inputs = Inputs(spark, sf_dir)
    posts = inputs.distinct_posts()
    return model_audit.suggested_aliases(posts, inputs.replies(), inputs.alias_map())
