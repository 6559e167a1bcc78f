"""Forum activity metrics: posting volume over time, reply trees and reposts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, date_diff, lit

from hiringlake.functions.text import digest
from hiringlake.functions.times import iso_date, iso_time, month_index
from hiringlake.operators.frames import last_per_key
from hiringlake.operators.graph import connected_components, find_roots
from hiringlake.operators.joins import look_up
from hiringlake.session import materialize


def posting_curve(job_posts: DataFrame) -> DataFrame:
    """Count new posts per thread and day, with the running total and cumulative share."""
    daily_counts = (
        job_posts.dropna(subset="posted_epoch")
        .groupBy("thread_id", "id")
        .agg(iso_date(iso_time(F.min("posted_epoch"))).alias("posted_on"))
        .groupBy("thread_id", "posted_on")
        .agg(count("*").alias("posts"))
    )
    thread_window = Window.partitionBy("thread_id")
    running_total = F.sum("posts").over(thread_window.orderBy("posted_on"))
    return daily_counts.select(
        "thread_id",
        "posted_on",
        date_diff("posted_on", F.min("posted_on").over(thread_window)).alias("day_no"),
        "posts",
        running_total.alias("total_posts"),
        (running_total / F.sum("posts").over(thread_window)).alias("total_share"),
    )


def reply_trees(hits: DataFrame) -> DataFrame:
    """Return each comment's root comment, depth and reply tree size.

    Uses the last seen version of each comment. Orphans with no parent chain to a top-level
    comment get nulls.
    """
    parent = col("parent_id")
    versions = hits.select(
        col("object_id").alias("node"),
        "seen_at",
        parent.cast("string").alias("parent"),
        coalesce(parent == col("story_id"), lit(False)).alias("is_root"),
    )
    comments = materialize(
        last_per_key(versions, ["node"], ["seen_at"]).drop("seen_at")
    )
    node_roots = find_roots(comments)
    tree_sizes = materialize(
        node_roots.groupBy("root").agg(count("*").alias("tree_size"))
    )
    return comments.join(
        look_up(node_roots, tree_sizes, "root", ["node"]), "node", "left"
    ).select(
        col("node").alias("object_id"),
        col("root").alias("root_id"),
        "depth",
        "tree_size",
    )


def group_reposts(records: DataFrame) -> DataFrame:
    """Cluster bronze record ids that belong to one advert, linked by identical text and edits.

    Each id is linked to the minimum id with the same text, so edges grow linearly with duplicates.
    """
    versions = _filter_valid_records(records).select("id", digest("text").alias("text"))
    versions = materialize(versions.distinct())
    duplicate_texts = materialize(
        versions.groupBy("text")
        .agg(F.min("id").alias("least"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = look_up(versions, duplicate_texts, "text", spread_by=["id"]).select(
        "id", "least"
    )
    components = connected_components(edges).toDF("id", "component")
    members = materialize(
        look_up(versions, components, "id", ["text"], "left").select(
            "id", "text", coalesce("component", "id").alias("family_id")
        )
    )
    totals = members.groupBy("family_id").agg(
        count_distinct("id").alias("family_ids"),
        count_distinct("text").alias("family_texts"),
    )
    ids = members.select("id", "family_id").distinct()
    return look_up(ids, materialize(totals), "family_id", spread_by=["id"]).select(
        "id", "family_id", "family_ids", "family_texts"
    )


def summarize_openings(records: DataFrame) -> DataFrame:
    """Return one row per advert from :func:`group_reposts`, with how long it stayed open.

    ``months`` is the number of distinct calendar months in which it landed. An advert reposted for
    many months indicates a job that is either hard to fill or not a real vacancy.
    """
    landing_dates = _filter_valid_records(records).select("id", "run_date").distinct()
    repost_groups = materialize(group_reposts(records))
    first_date = F.min("run_date")
    last_date = F.max("run_date")
    return (
        look_up(landing_dates, repost_groups, "id", spread_by=["run_date"])
        .groupBy("family_id", "family_ids", "family_texts")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            date_diff(last_date, first_date).alias("days_open"),
            count_distinct(month_index("run_date")).alias("months"),
        )
    )


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("id").isNotNull() & (col("text") != ""))
