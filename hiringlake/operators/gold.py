"""Transform silver posts into flat gold tables for reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode_outer,
    greatest,
    inline,
    size,
)

from hiringlake import schemas
from hiringlake.functions.expressions import coalesce_empty_array


def pair_by_position(posts: DataFrame) -> DataFrame:
    """Build gold rows by zipping each post's roles and technologies by position.

    The shorter array is padded with nulls, so each role and technology of a post appears exactly
    once and row counts are not inflated. A post with neither produces no rows.
    """
    pairs = arrays_zip(
        coalesce_empty_array("roles"), coalesce_empty_array("tech_stack")
    )
    return posts.select(*gold_post_columns(), inline(pairs).alias("role", "tech"))


def pair_roles_with_stack(posts: DataFrame) -> DataFrame:
    """Pair each distinct role with the post's whole stack, so role filters drop no technologies."""
    return (
        posts.select(*gold_post_columns(), "roles", "tech_stack")
        .withColumn("role", explode_outer(array_distinct("roles")))
        .withColumn("tech", explode_outer("tech_stack"))
        .select(*schemas.column_names(schemas.GOLD_PAIRS))
    )


def gold_post_columns() -> list[Column | str]:
    """Return the silver post columns used in gold, aliased to their gold names."""
    return [
        "run_date",
        col("id").alias("job_id"),
        "company",
        "location",
        "seniority",
        col("text_clean").alias("description"),
    ]


def gold_row_count() -> Column:
    """Return the number of rows that :func:`pair_by_position` produces for a post."""
    return greatest(
        size(coalesce_empty_array("roles")), size(coalesce_empty_array("tech_stack"))
    )


def filter_by_roles(gold: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Filter gold rows by exact role match. Return all rows if ``roles`` is empty."""
    return gold.filter(col("role").isin(list(roles))) if roles else gold
