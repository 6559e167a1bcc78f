"""Backfill a date range of daily ingest runs in a single pass.

Each run starts at midnight, selects the latest thread, reads the search hits seen so far, ingests
the posts after the thread's checkpoint and advances the checkpoint. Replaying that day by day would
scan the hits once per day. Because checkpoints only move forward, a post is either ingested by the
first run that sees it or never ingested, and each run's starting checkpoint can be computed as a
running maximum over one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lead,
    lit,
    sequence,
    size,
    struct,
    timestamp_seconds,
    trunc,
    when,
)

from hiringlake.functions.expressions import first_match
from hiringlake.functions.times import (
    checkpoint_epoch,
    valid_epoch_or_null,
    midnight_epoch,
    utc_date,
)
from hiringlake.operators.job_posts import extract_job_posts, top_level_comments
from hiringlake.session import materialize, materialize_as_parquet


def get_thread_run_ranges(
    threads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``first_run`` and ``last_run`` for each thread processed in the inclusive date range.

    A run only sees threads whose ``created_at`` sorts before its date. There is at most one row
    per date, which bounds the unpartitioned window.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last date {end_date} lies before the first date {start_date}."
        )
    run_dates = sequence(lit(start_date), lit(end_date)).cast("array<string>")
    n_prior_runs = size(F.filter(run_dates, lambda day: day <= col("created_at")))
    latest_threads = (
        threads.filter(col("created_at") < end_date.isoformat())
        .groupBy(date_add(lit(start_date), n_prior_runs).alias("first_run"))
        .agg(F.max(struct("created_at", "thread_id"))["thread_id"].alias("thread_id"))
    )
    last_run = date_sub(lead("first_run").over(Window.orderBy("first_run")), 1)
    return latest_threads.withColumn("last_run", coalesce(last_run, lit(end_date)))


def get_ingested_posts(
    hits: DataFrame,
    threads: DataFrame,
    checkpoints: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the job posts ingested when resuming from ``checkpoints``, with their ``run_date``."""
    run_ranges = get_thread_run_ranges(threads, start_date, end_date).join(
        checkpoints, "thread_id", "left"
    )
    # The first run's checkpoint is a lower bound for all later runs of the same thread.
    run_ranges = run_ranges.withColumn(
        "earliest", _initial_checkpoint("first_run")
    ).drop("checkpoint")
    visible_hits = hits.filter(
        col("seen_at") < timestamp_seconds(midnight_epoch(lit(end_date)))
    )
    comments = top_level_comments(visible_hits, materialize(run_ranges))
    comments = comments.filter(
        valid_epoch_or_null(col("created_at_i")) > col("earliest")
    )
    comments = comments.withColumn("run_date", _first_eligible_run())
    posts = extract_job_posts(comments.filter(col("run_date").isNotNull())).select(
        "run_date", "thread_id", "id", "author", "text", "created_at", "posted_epoch"
    )
    return (
        _with_ingest_flag(materialize_as_parquet(posts), checkpoints)
        .filter("lands")
        .drop("lands", "posted_epoch")
    )


def get_missed_posts(
    hits: DataFrame,
    threads: DataFrame,
    checkpoints: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the first-seen record and a ``reason`` for each job post with no ingested version."""
    run_ranges = threads.join(
        get_thread_run_ranges(threads, start_date, end_date), "thread_id", "left"
    )
    posts = extract_job_posts(top_level_comments(hits, materialize(run_ranges))).select(
        _first_eligible_run().alias("run_date"),
        *("thread_id", "id", "created_at", "posted_epoch", "seen_at"),
    )
    reason = first_match(
        [
            (col("created_at").isNull(), "no_time"),
            (col("run_date").isNull(), "not_served"),
        ],
        "behind_checkpoint",
    )
    first_seen = F.min(
        struct("seen_at", "thread_id", "created_at", reason.alias("reason"))
    )
    return (
        _with_ingest_flag(materialize(posts), checkpoints)
        .groupBy("id")
        .agg(first_seen.alias("first"), bool_or("lands").alias("landed"))
        .filter(~col("landed"))
        .select(
            "id", "first.thread_id", "first.created_at", "first.seen_at", "first.reason"
        )
    )


def _first_eligible_run() -> Column:
    """Return the date of the first run that sees a hit and processes its thread, or null."""
    run_date = greatest(date_add(utc_date("seen_at"), 1), "first_run")
    return when(run_date <= col("last_run"), run_date)


def _initial_checkpoint(run_date_col: str) -> Column:
    """Return the checkpoint a run starts from if no earlier run has ingested from its thread."""
    return coalesce(
        checkpoint_epoch(col("checkpoint")),
        midnight_epoch(trunc(run_date_col, "month")),
    )


def _with_ingest_flag(posts: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add a ``lands`` flag marking posts that are newer than their run's starting checkpoint."""
    earlier_runs = (
        Window.partitionBy("thread_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_ingested = bool_or(col("newest") > col("initial")).over(earlier_runs)
    start_epoch = when(has_ingested, F.max("newest").over(earlier_runs)).otherwise(
        col("initial")
    )
    runs = (
        posts.filter(col("run_date").isNotNull())
        .groupBy("thread_id", "run_date")
        .agg(F.max("posted_epoch").alias("newest"))
        .join(checkpoints, "thread_id", "left")
        .withColumn("initial", _initial_checkpoint("run_date"))
        .select("run_date", start_epoch.alias("start"))
    )
    is_ingested = coalesce(col("posted_epoch") > col("start"), lit(False))
    # Safe to broadcast: each run processes one thread, so there is at most one small row per day.
    # Materialize it, since every use of the result would otherwise scan the posts twice.
    joined = posts.join(broadcast(materialize(runs)), "run_date", "left")
    return joined.withColumn("lands", is_ingested).drop("start")
