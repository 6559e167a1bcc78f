"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw values."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    unix_seconds,
    xxhash64,
)

from hiringlake.analytics.demand import ALL
from hiringlake.functions.times import month_label, utc_date
from hiringlake.operators.frames import first_per_key
from hiringlake.operators.silver import filter_known_employers, with_month

# HyperLogLog with 2^14 registers: at most about 8 KB stored, and a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14
# Bounds the quantile rank error to 1/10,000 of the group's row count.
_QUANTILE_ACCURACY = 10_000
# Global sketches are merged in two stages so that no single task receives one per partition.
_MERGE_TASKS = 256


def companies_per_tech(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct employers per technology, by month and overall."""
    monthly_sketches = (
        with_month(filter_known_employers(posts))
        .withColumn("tech", explode("tech_stack"))
        .groupBy("tech", "month")
        .agg(count("*").alias("posts"), _distinct_sketch("company").alias("sketch"))
    )
    periods = explode(array(month_label(col("month")), lit(ALL)))
    return (
        monthly_sketches.withColumn("month", periods)
        .groupBy("tech", "month")
        .agg(F.sum("posts").alias("posts"), _distinct_estimate().alias("companies"))
    )


def daily_authors(hits: DataFrame) -> DataFrame:
    """Aggregate hits with a non-null author into a daily count and an HLL sketch of authors."""
    return (
        hits.filter(col("author").isNotNull())
        .groupBy(utc_date("seen_at").alias("seen_on"))
        .agg(count("*").alias("hits"), _distinct_sketch("author").alias("sketch"))
    )


def estimate_authors_between(summaries: DataFrame, start: date, end: date) -> DataFrame:
    """Sum hits and estimate distinct authors from :func:`daily_authors` over an inclusive range."""
    return summaries.filter(col("seen_on").between(start, end)).agg(
        coalesce(F.sum("hits"), lit(0)).alias("hits"),
        _distinct_estimate().alias("authors"),
    )


def rolling_authors(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Return trailing-window hits and estimated authors for each day in :func:`daily_authors`."""
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("seen_on", "age").alias("seen_on"))
        .agg(
            F.sum("hits").alias("hits"),
            _distinct_estimate().alias("authors"),
            F.min("age").alias("newest"),
        )
        .filter(col("newest") == 0)
        .drop("newest")
    )


def arrival_delays(hits: DataFrame) -> DataFrame:
    """Estimate per-story quantiles of the seconds from comment creation to first observation."""
    observations = hits.select("object_id", "seen_at", "story_id", "created_at_i")
    first_seen = first_per_key(observations, ["object_id"], ["seen_at"])
    delay_seconds = unix_seconds("seen_at") - col("created_at_i")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        delay_seconds, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        first_seen.filter(col("created_at_i") > 0)
        .groupBy("story_id")
        .agg(
            count("*").alias("comments"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_roles(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all job titles with at least ``min_share`` of mentions, using a top-k sketch.

    Titles just below the threshold may also be returned.
    """
    threshold = 0.9 * min_share
    # The count error is at most 3.5 / max_tracked of all mentions, well within the margin above.
    max_tracked = int(60 / min_share)
    sketch = call_function("approx_top_k_accumulate", col("role"), lit(max_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_roles = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / min_share))
    )
    return (
        posts.select(explode_outer("roles").alias("role"))
        .dropna()
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a constant because an ungrouped merge fails on partitions with no sketches.
        .groupBy(lit("all"))
        .agg(top_roles.alias("leaders"), F.sum("total").alias("total"))
        .select(inline("leaders").alias("role", "mentions"), "total")
        .filter(col("mentions") >= threshold * col("total"))
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _HLL_PRECISION_BITS)


def _distinct_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
