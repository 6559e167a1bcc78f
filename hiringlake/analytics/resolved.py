"""Market report on canonical roles and resolved employers, with quality metrics for both mappings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hiringlake.analytics.identities import resolve_companies, with_employer
from hiringlake.analytics.reports import TOP_TECHNOLOGIES
from hiringlake.analytics.titles import NOT_A_TITLE, canonical_roles
from hiringlake.functions.times import month_label, month_index
from hiringlake.operators.joins import look_up
from hiringlake.operators.ranking import number_rows
from hiringlake.session import materialize


@dataclass(frozen=True)
class ResolvedReport:
    """Role filter options and the report panels for the selected roles."""

    roles: DataFrame
    panels: DataFrame


def market_report(
    posts: DataFrame, selected_roles: Sequence[str] = ()
) -> ResolvedReport:
    """Build the report from stored silver posts matching a selected role, in any spelling or level.

    The panels are "titles", "months", "seniority" and the top "technologies". Each ``label`` has a
    ``position`` and distinct ``posts`` and ``employers`` counts. An empty selection keeps all posts.
    """
    titles = materialize(canonical_roles(posts))
    employers = materialize(resolve_companies(posts).select("company", "employer_id"))
    post_roles = look_up(posts, employers, "company", ["id", "run_date"], "left")
    post_roles = post_roles.withColumn("role", explode_outer(array_distinct("roles")))
    if selected_roles:
        selected_titles = titles.filter(
            col("canonical_role").isin(list(selected_roles))
        ).select("role")
        post_roles = look_up(post_roles, selected_titles, "role", ["id", "run_date"])
    grouped_by_post = post_roles.groupBy(
        "run_date", "id", "employer_id", "seniority", "tech_stack"
    )
    labels = create_map(
        *(lit("titles"), collect_list("role")),
        *(lit("months"), array(month_label(month_index("run_date")))),
        *(lit("seniority"), array("seniority")),
        *(lit("technologies"), col("tech_stack")),
    )
    counts = (
        grouped_by_post.agg(labels.alias("labels"))
        .select("employer_id", explode("labels").alias("panel", "labels"))
        .select("employer_id", "panel", explode(array_compact("labels")).alias("label"))
        .groupBy("panel", "label")
        .agg(
            count("*").alias("posts"), count_distinct("employer_id").alias("employers")
        )
    )
    return ResolvedReport(
        titles.select("canonical_role").distinct(), _rank_within_panels(counts)
    )


def resolution_scores(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute pairwise ``precision`` and ``recall`` for each ``mapping`` against manual labels.

    ``posts`` must have unique ids. Pairs of annotations are counted from cluster sizes and never
    materialized. The raw company value is also scored, as the baseline for entity resolution.
    Posts with a missing or ambiguous value are excluded.
    """
    roles = posts.select("id", explode("roles").alias("role"))
    roles = look_up(roles, materialize(canonical_roles(posts)), "role", ["id"])
    min_role = F.min("canonical_role")
    max_role = F.max("canonical_role")
    roles = roles.filter(col("canonical_role") != NOT_A_TITLE).groupBy("id")
    roles = roles.agg(when(min_role == max_role, min_role).alias("canonical_role"))
    predictions = (
        with_employer(posts)
        .select("id", "company", "employer_id")
        .join(roles, "id", "left")
    )
    labels = labels.withColumnRenamed("post_id", "id")
    labelled = look_up(labels, materialize(predictions), "id", ["label_id"])

    label_cols = {
        "company": "employer_no",
        "employer_id": "employer_no",
        "canonical_role": "role_code",
    }
    comparisons = (
        struct(
            lit(prediction_col).alias("mapping"),
            col(prediction_col).alias("found"),
            col(label_col).cast("string").alias("truth"),
        )
        for prediction_col, label_col in label_cols.items()
    )
    groupings = [
        ("mapping", "found", "truth"),
        ("mapping", "found"),
        ("mapping", "truth"),
    ]
    grouped = (
        labelled.select(inline(array(*comparisons)))
        .dropna()
        .groupingSets(groupings, *groupings[0])
    )
    is_intersection = col("found").isNotNull() & col("truth").isNotNull()

    def count_pairs(condition: Column) -> Column:
        return F.sum(when(condition, col("count") / 2 * (col("count") - 1)))

    return (
        grouped.count()
        .groupBy("mapping")
        .agg(
            F.sum(when(is_intersection, col("count"))).alias("judgements"),
            try_divide(
                count_pairs(is_intersection), count_pairs(col("truth").isNull())
            ).alias("precision"),
            try_divide(
                count_pairs(is_intersection), count_pairs(col("found").isNull())
            ).alias("recall"),
        )
    )


def _rank_within_panels(counts: DataFrame) -> DataFrame:
    """Rank by global row number minus each panel's offset, as the titles panel can be very large."""
    numbered = number_rows(counts, [asc("panel"), desc("posts"), asc("label")])
    panel_offsets = numbered.groupBy("panel").agg(F.min("position").alias("start"))
    position = (col("position") - col("start") + 1).cast("int").alias("position")
    return (
        numbered.join(broadcast(panel_offsets), "panel")
        .select("panel", "label", position, "posts", "employers")
        .filter(
            (col("panel") != "technologies") | (col("position") <= TOP_TECHNOLOGIES)
        )
    )
