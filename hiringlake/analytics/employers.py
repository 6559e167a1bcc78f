"""Employer-level hiring metrics from silver posts.

Posts can be heavily skewed towards one employer, so they are always aggregated first. Windows
partitioned by employer then process only one row per month or per technology.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lag,
    row_number,
    sort_array,
    struct,
)

from hiringlake.functions.expressions import join_with_pipes
from hiringlake.functions.times import month_label
from hiringlake.operators.graph import connected_components
from hiringlake.operators.joins import look_up
from hiringlake.operators.ranking import number_rows, top_per_group
from hiringlake.operators.silver import filter_known_employers, with_month
from hiringlake.session import materialize

# Authors who post for more employers than this are treated as recruiting agencies.
MAX_EMPLOYERS_PER_AUTHOR = 20

_PROFILE_COLUMNS = "company posts first_date last_date authors titles latest_location top_techs".split()


def company_counts(posts: DataFrame) -> DataFrame:
    """Count posts per company, including placeholders. ``position`` ranks by descending count."""
    counts = posts.groupBy("company").agg(count("*").alias("posts"))
    ranked = number_rows(counts, [desc("posts"), asc("company")])
    return ranked.select("company", "posts", "position")


def profiles(posts: DataFrame, techs: int = 5) -> DataFrame:
    """Summarize each employer's activity, authors, titles, latest work mode and top technologies."""
    posts = filter_known_employers(posts)
    latest_post = F.max(struct("run_date", "created_at", "id", "location"))
    activity = posts.groupBy("company").agg(
        count("*").alias("posts"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        count_distinct("author").alias("authors"),
        latest_post["location"].alias("latest_location"),
    )
    title_counts = (
        posts.select("company", explode("roles").alias("role"))
        .groupBy("company")
        .agg(count_distinct("role").alias("titles"))
    )
    mentions = posts.select("company", explode("tech_stack").alias("tech"))
    top_techs = top_per_group(
        mentions.groupBy("company", "tech").count(),
        ["company"],
        [desc("count"), asc("tech")],
        techs,
    )
    sorted_techs = sort_array(collect_list(struct("position", "tech")))["tech"]
    stacks = top_techs.groupBy("company").agg(
        join_with_pipes(sorted_techs).alias("top_techs")
    )
    return (
        activity.join(title_counts, "company", "left")
        .join(stacks, "company", "left")
        .fillna({"titles": 0, "top_techs": ""})
        .select(*_PROFILE_COLUMNS)
    )


def hiring_streaks(posts: DataFrame) -> DataFrame:
    """Find each employer's streaks of consecutive months with posts and flag the ongoing ones."""
    monthly = materialize(
        with_month(filter_known_employers(posts)).groupBy("company", "month").count()
    )
    latest_month = monthly.agg(F.max("month")).scalar()
    # Gaps and islands: month minus row number is constant across consecutive months.
    streak_id = col("month") - row_number().over(
        Window.partitionBy("company").orderBy("month")
    )
    streaks = (
        monthly.withColumn("run", streak_id)
        .groupBy("company", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("count").alias("posts"),
        )
    )
    return streaks.select(
        "company",
        month_label(col("first")).alias("first_month"),
        month_label(col("last")).alias("last_month"),
        (col("last") - col("first") + 1).alias("months"),
        "posts",
        (col("last") == latest_month).alias("ongoing"),
    )


def stack_changes(posts: DataFrame) -> DataFrame:
    """Return the technologies each employer added or dropped since its previous month with posts."""
    stacks = (
        with_month(filter_known_employers(posts))
        .withColumn("tech", explode_outer("tech_stack"))
        .groupBy("company", "month")
        .agg(collect_set("tech").alias("stack"))
    )
    window = Window.partitionBy("company").orderBy("month")
    diffs = stacks.withColumn(
        "before", lag(struct("month", "stack")).over(window)
    ).select(
        "company",
        month_label(col("month")).alias("month"),
        month_label(col("before.month")).alias("previous_month"),
        array_except("stack", "before.stack").alias("added"),
        array_except("before.stack", "stack").alias("dropped"),
    )
    changes = diffs.unpivot(
        ["company", "month", "previous_month"], None, "change", "techs"
    )
    tech = explode("techs").alias("tech")
    return changes.select("company", "month", tech, "previous_month", "change")


def employer_groups(
    posts: DataFrame, max_employers: int = MAX_EMPLOYERS_PER_AUTHOR
) -> DataFrame:
    """Group company names into connected components based on shared authors.

    Each of an author's companies is linked to their minimum company name to avoid all-pairs edges.
    """
    post_counts = materialize(
        filter_known_employers(posts).groupBy("company", "author").count()
    )
    with_author = post_counts.dropna(subset="author")
    in_house_authors = materialize(
        with_author.groupBy("author")
        .agg(F.min("company").alias("least"), count("*").alias("companies"))
        .filter(col("companies").between(2, max_employers))
    )
    edges = look_up(
        with_author, in_house_authors, "author", spread_by=["company"]
    ).select("company", "least")
    members = materialize(
        post_counts.groupBy("company")
        .agg(F.sum("count").alias("posts"))
        .join(
            connected_components(edges).toDF("company", "component"), "company", "left"
        )
        .withColumn("group_name", coalesce("component", "company"))
    )
    totals = members.groupBy("group_name").agg(
        count("*").alias("group_companies"), F.sum("posts").alias("group_posts")
    )
    return look_up(
        members, materialize(totals), "group_name", spread_by=["company"]
    ).select("company", "group_name", "group_companies", "group_posts")
