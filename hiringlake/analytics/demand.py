"""Employer demand metrics from silver posts. Months are derived from the landing date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    percentile,
    struct,
    transform,
    when,
)

from hiringlake.functions import fields
from hiringlake.functions.times import month_label
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.frames import with_column_once
from hiringlake.operators.ranking import top_per_group
from hiringlake.operators.silver import with_month

ALL = "All"
TECHS_PER_ROLE = 5


def explode_techs_with_total() -> Column:
    """Explode ``tech_stack`` into ``tech`` rows, adding one null row per post for the total.

    This lets a single scan compute both the counts and their denominators.
    """
    return explode(array_append("tech_stack", lit(None).cast("string"))).alias("tech")


def top_tech_per_role(posts: DataFrame, count: int = TECHS_PER_ROLE) -> DataFrame:
    """Return the top technologies per job title, with their ``share`` of that title's posts."""
    counts = (
        posts.select(explode(array_distinct("roles")).alias("role"), "tech_stack")
        .select("role", explode_techs_with_total())
        .groupBy("role", "tech")
        .agg(F.count("*").alias("posts"))
    )
    # No technology count exceeds the role's total, so the total row always ranks first.
    order = [desc("posts"), asc_nulls_first("tech")]
    ranked = top_per_group(counts, ["role"], order, count + 1)
    share = col("posts") / F.max("posts").over(Window.partitionBy("role"))
    return ranked.select(
        "role",
        (col("position") - 1).alias("position"),
        "tech",
        "posts",
        share.alias("share"),
    ).filter(col("tech").isNotNull())


def category_demand(posts: DataFrame, matcher: AliasMatcher) -> DataFrame:
    """Return the post count, share and top technology per month and dictionary category.

    A single scan counts at three grains, each at most once per post: post, category, and
    technology within a category. The coarsest grain always has the largest count in its group.
    """

    def make_fact(kind: str, category: Column, tech: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), category.alias("category"), tech.alias("tech")
        )

    null_str = lit(None).cast("string")
    facts = concat(
        array(make_fact("post", null_str, null_str)),
        transform(
            "matches", lambda match: make_fact("category", match["category"], null_str)
        ),
        transform(
            "matches",
            lambda match: make_fact(
                "category", match["category"], match["standard_name"]
            ),
        ),
    )
    sort_key = struct(-col("count"), "tech")
    summary = (
        matcher.with_matches(with_month(posts).select("month", "text_clean"))
        .select("month", inline(array_distinct(facts)))
        .groupBy("month", "kind", "category", "tech")
        .count()
        .groupBy("month", "kind", "category")
        .agg(
            F.max("count").alias("posts"),
            F.min(when(col("tech").isNotNull(), sort_key))["tech"].alias("top_tech"),
        )
    )
    share = col("posts") / F.max("posts").over(Window.partitionBy("month"))
    return (
        summary.withColumns({"share": share, "month": month_label(col("month"))})
        .filter(col("kind") == "category")
        .select("month", "category", "posts", "share", "top_tech")
    )


def market_cube(posts: DataFrame) -> DataFrame:
    """Count posts and distinct employers by month, work mode and seniority, with all subtotals."""
    dimensions = ("month", "location", "seniority")
    # Pre-aggregate by employer so the cube does not expand every post into eight rows.
    per_employer = (
        with_month(posts)
        .groupBy(
            "month",
            "location",
            coalesce("seniority", lit("None")).alias("seniority"),
            when(fields.is_named(col("company")), col("company")).alias("employer"),
        )
        .count()
    )
    return (
        per_employer.cube(*dimensions)
        .agg(
            F.sum("count").alias("posts"), count_distinct("employer").alias("companies")
        )
        .withColumn("month", month_label(col("month")))
        .fillna(ALL, list(dimensions))
    )


def pay_quartiles(posts: DataFrame) -> DataFrame:
    """Compute exact quartiles of the pay range midpoint per technology, seniority and currency.

    The percentile aggregate buffers one count per distinct pay value. Amounts have at most six
    digits, so memory use is bounded regardless of group size.
    """
    group_cols = ("tech", "seniority", "currency")
    with_pay = with_column_once(posts, "range", fields.pay_range(col("text"))).dropna(
        subset="range"
    )
    pay_counts = (
        with_pay.select(
            explode("tech_stack").alias("tech"),
            "seniority",
            "range.currency",
            fields.pay_midpoint(col("range")).alias("pay"),
        )
        .groupBy(*group_cols, "pay")
        .count()
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    values = percentile("pay", list(quartiles.values()), col("count"))
    return pay_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("posts"),
        *(values[index].alias(name) for index, name in enumerate(quartiles)),
    )
