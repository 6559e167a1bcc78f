"""Validate language model output against the source posts and the alias dictionary.

Each function takes silver posts with unique ids and the raw replies table, and evaluates the latest
well-formed reply for each post.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    transform,
)

from hiringlake.functions.text import strip
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.joins import look_up
from hiringlake.operators.replies import LIST_FIELDS, with_answer
from hiringlake.session import materialize


def ungrounded_values(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return model-extracted roles and technologies that do not appear in the post text."""

    def is_ungrounded(value: Column) -> Column:
        return ~col("text_clean").contains(lower(value))

    ungrounded = with_answer(posts, replies).select(
        "id",
        "answer.request_id",
        *(
            F.filter(array_distinct(f"answer.{name}"), is_ungrounded).alias(name)
            for name in LIST_FIELDS
        ),
    )
    per_field = ungrounded.unpivot(["id", "request_id"], None, "field", "values")
    return per_field.select(
        "id", "field", explode("values").alias("value"), "request_id"
    )


def rule_agreement(
    posts: DataFrame, replies: DataFrame, alias_map: DataFrame
) -> DataFrame:
    """Count posts per technology tagged by the model only, the dictionary only, or both."""
    alias_map = materialize(alias_map)
    answered = with_answer(posts.select("id", "text_clean"), replies)
    tagged = materialize(
        AliasMatcher(alias_map)
        .tag(answered, "by_rule")
        .select("id", "by_rule", transform("answer.tech_stack", lower).alias("terms"))
    )
    terms = tagged.select("id", explode("terms").alias("alias"))
    model_tags = look_up(terms, alias_map, "alias", spread_by=["id"]).select(
        "id", col("standard_name").alias("tech"), lit(False).alias("is_rule")
    )
    rule_tags = tagged.select(
        "id", explode("by_rule").alias("tech"), lit(True).alias("is_rule")
    )
    rule_matched = col("rule")
    model_matched = col("model")
    return (
        rule_tags.unionByName(model_tags)
        .groupBy("id", "tech")
        .agg(bool_or("is_rule").alias("rule"), bool_or(~col("is_rule")).alias("model"))
        .groupBy("tech")
        .agg(
            count_if(rule_matched & model_matched).alias("in_both"),
            count_if(~model_matched).alias("rule_only"),
            count_if(~rule_matched).alias("model_only"),
            (count_if(rule_matched & model_matched) / count("*")).alias("agreement"),
        )
    )


def suggested_aliases(
    posts: DataFrame, replies: DataFrame, alias_map: DataFrame, min_posts: int = 2
) -> DataFrame:
    """Return model-extracted technologies that appear in the post text but not in the dictionary."""
    terms = array_distinct(
        transform("answer.tech_stack", lambda term: lower(strip(term)))
    )
    term = col("term")
    grounded_terms = (
        with_answer(posts, replies)
        .select("run_date", "text_clean", explode(terms).alias("term"))
        .filter((term != "") & col("text_clean").contains(term))
        .groupBy("term")
        .agg(
            count("*").alias("posts"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
        .filter(col("posts") >= min_posts)
    )
    # An anti join would be pushed below the aggregation, where a common term is still a hot key.
    joined = grounded_terms.join(
        alias_map.select("alias"), term == col("alias"), "left"
    )
    return joined.filter(col("alias").isNull()).drop("alias")
