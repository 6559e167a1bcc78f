"""Technology co-occurrence analysis on the ``tech_stack`` column of silver posts."""

import math
from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    size,
)

from hiringlake.functions.expressions import nested_literal, join_with_pipes
from hiringlake.operators.graph import page_rank
from hiringlake.operators.itemsets import frequent_itemsets, pair_weights
from hiringlake.operators.ranking import top
from hiringlake.session import materialize


def cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute the post count and ``lift`` (observed / expected) for each technology pair."""
    stacks, total_posts = _distinct_stacks(posts)
    tech_counts = (
        stacks.select(explode("items").alias("tech"), "weight").groupBy("tech").sum()
    )
    pairs = pair_weights(stacks).toDF("tech_a", "tech_b", "posts")
    for side in "ab":
        pairs = pairs.join(
            tech_counts.toDF(f"tech_{side}", f"posts_{side}"), f"tech_{side}"
        )
    marginal_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("posts").cast("double") * total_posts / marginal_product
    return pairs.select(
        "tech_a", "tech_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def centrality(posts: DataFrame) -> DataFrame:
    """Compute each technology's PageRank ``score`` in the co-occurrence graph."""
    stacks, _ = _distinct_stacks(posts)
    return page_rank(pair_weights(stacks)).withColumnRenamed("node", "tech")


def frequent_stacks(
    posts: DataFrame,
    min_support: Fraction = Fraction(5, 1000),
    min_posts: int = 5,
    max_size: int = 5,
) -> DataFrame:
    """Find itemsets of two or more technologies that meet ``min_support`` and ``min_posts``."""
    stacks, total_posts = _distinct_stacks(posts)
    min_count = max(min_posts, math.ceil(total_posts * min_support))
    return (
        frequent_itemsets(stacks, min_count, max_size)
        .filter(size("itemset") > 1)
        .select(
            join_with_pipes("itemset").alias("stack"),
            size("itemset").alias("techs"),
            col("weight").alias("posts"),
            (col("weight") / total_posts).alias("support"),
        )
    )


def find_best_matches(
    posts: DataFrame, skills: Collection[str], limit: int = 100
) -> DataFrame:
    """Return the top posts by Jaccard similarity between their tech stack and ``skills``."""
    unique_skills = sorted(set(skills))
    overlap = size(
        array_intersect("tech_stack", nested_literal(unique_skills, "array<string>"))
    )
    jaccard = overlap / (size("tech_stack") + len(unique_skills) - overlap)
    candidates = posts.filter(overlap > 0).select(
        "id", "run_date", "company", overlap.alias("shared"), jaccard.alias("score")
    )
    order_by = [desc("score"), desc_nulls_last("run_date"), asc_nulls_last("id")]
    return top(candidates, order_by, limit)


def _distinct_stacks(posts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct stacks weighted by post count, and the total number of posts.

    Pre-aggregating lets callers generate combinations once per stack instead of once per post.
    """
    stacks = posts.groupBy(col("tech_stack").alias("items")).agg(
        count("*").alias("weight")
    )
    stacks = materialize(stacks)
    return stacks, stacks.agg(F.sum("weight")).first()[0] or 0
