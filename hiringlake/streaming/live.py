"""End-to-end streaming pipeline from stories and hits to silver and gold."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hiringlake.functions.times import utc_date
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.job_posts import (
    POST_VERSIONS_SCHEMA,
    newest_versions,
    build_post_versions,
)
from hiringlake.operators.joins import broadcast_if_small
from hiringlake.plans.layers import build_derived, replace_silver_dates
from hiringlake.session import Scratch
from hiringlake.sources.dated import compute_date_sizes, distinct_dates, sorted_dates
from hiringlake.sources.lake import Lake
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.streaming.threads import consume_thread_hits


def threads_to_gold(
    stories: DataFrame,
    hits: DataFrame,
    dictionary: AliasMatcher,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the silver and gold tables in sync with the latest version of every job post.

    Posts are partitioned by the date their latest version was seen, so an edit can move a post and
    a deletion removes it. Every partition in which a comment from the batch is or was a post is
    rebuilt from the batch and the version log. The batch is logged last, so a replay recovers from
    a failure at any stage. Text is read only for those partitions; elsewhere, only ids and times.
    """
    folder = lake.streams / "live"
    version_log = PartitionedStateLog(
        folder / "versions", f"run_date date, {POST_VERSIONS_SCHEMA}"
    )

    def get_history(versions: DataFrame, comments: DataFrame) -> DataFrame:
        return versions.join(
            broadcast_if_small(comments.select("id")), "id", "left_semi"
        )

    def rebuild_partitions(
        batch: DataFrame, threads: DataFrame, _batch_id: int
    ) -> None:
        versions = newest_versions(build_post_versions(batch, threads))
        logged = version_log.read()
        with Scratch() as scratch:
            versions = scratch.write(
                versions.withColumn("run_date", utc_date("seen_at"))
            )
            prior_versions = (
                logged if logged.isEmpty() else get_history(logged, versions)
            )
            prior_versions = scratch.write(
                prior_versions.select("run_date", "id", "thread_id")
            )
            partition_sizes = Counter(compute_date_sizes(_posts(versions)))
            if dates := sorted_dates(
                [*partition_sizes, *distinct_dates(_posts(prior_versions))]
            ):
                stored_posts = _posts(version_log.read(dates))
                partition_sizes.update(compute_date_sizes(stored_posts))
                # The batch has one version per comment, so only logged comments can have several.
                candidate_ids = stored_posts.select("id").union(
                    prior_versions.select("id")
                )
                recent = logged.filter(
                    col("run_date") >= (dates[0] or date.max).isoformat()
                )
                edits = scratch.write(
                    _get_latest_edits(
                        get_history(recent.unionByName(versions), candidate_ids)
                    )
                )
                current_posts = _drop_superseded(
                    stored_posts.unionByName(_posts(versions)), edits
                )
                replace_silver_dates(
                    current_posts, dictionary, lake.silver, dates, partition_sizes
                )
                build_derived(lake.silver, lake.gold, lake.gold_pairs, dates)
            version_log.append(versions)

    lake.silver.folder.create()
    lake.gold.folder.create()
    return consume_thread_hits(stories, hits, rebuild_partitions, folder, interval)


def _posts(versions: DataFrame) -> DataFrame:
    """Filter to the versions that are job posts and have a non-null id."""
    return versions.filter("thread_id IS NOT NULL AND id IS NOT NULL")


def _get_latest_edits(versions: DataFrame) -> DataFrame:
    """Return ``edited_id`` and the latest ``edited_at`` for comments seen at multiple times."""
    aggregations = F.min("seen_at").alias("first_seen_at"), F.max("seen_at").alias(
        "edited_at"
    )
    time_ranges = versions.groupBy(col("id").alias("edited_id")).agg(*aggregations)
    return time_ranges.filter("first_seen_at < edited_at").drop("first_seen_at")


def _drop_superseded(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop undated and superseded posts. Broadcast ``edits`` if small to avoid shuffling text."""
    is_superseded = (col("id") == col("edited_id")) & (
        col("seen_at") < col("edited_at")
    )
    return posts.filter("seen_at IS NOT NULL").join(
        broadcast_if_small(edits), is_superseded, "left_anti"
    )
