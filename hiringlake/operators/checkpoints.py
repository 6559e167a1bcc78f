"""Per-thread checkpoints: the posting time up to which a thread has been ingested."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from hiringlake.functions.expressions import first_match
from hiringlake.functions.times import (
    checkpoint_epoch,
    valid_epoch_or_null,
    month_start_epoch,
)
from hiringlake.operators.job_posts import top_level_comments


def resolve_checkpoints(
    threads: DataFrame, checkpoints: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``checkpoint_epoch`` that each thread resumes from, along with its ``origin``.

    A missing or unparseable checkpoint defaults to the start of the month of ``as_of``.
    """
    epoch = checkpoint_epoch(col("checkpoint"))
    parsed = checkpoints.select("thread_id", epoch.alias("epoch")).withColumn(
        "origin", when(col("epoch").isNull(), "unreadable").otherwise("stored")
    )
    return threads.join(parsed, "thread_id", "left").select(
        "thread_id",
        coalesce("epoch", lit(month_start_epoch(as_of))).alias("checkpoint_epoch"),
        coalesce("origin", lit("missing")).alias("origin"),
    )


def filter_comments_since_checkpoint(
    hits: DataFrame, resolved_checkpoints: DataFrame
) -> DataFrame:
    """Return the top-level comments posted strictly after their thread's resolved checkpoint."""
    comments = top_level_comments(
        hits, resolved_checkpoints.select("thread_id", "checkpoint_epoch")
    )
    return comments.filter(
        valid_epoch_or_null(col("created_at_i")) > col("checkpoint_epoch")
    )


def compute_high_water_marks(posts: DataFrame) -> DataFrame:
    """Return each thread's latest posting time as ``checkpoint`` and its post count as ``posts``."""
    return posts.groupBy("thread_id").agg(
        F.max("created_at").alias("checkpoint"), count("*").alias("posts")
    )


def merge_checkpoints(checkpoints: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Upsert the output of :func:`compute_high_water_marks` and label each row's ``action``.

    A valid checkpoint never moves backward, so the merge is idempotent.
    """
    existing = checkpoints.select("thread_id", struct("checkpoint").alias("earlier"))
    old = col("earlier.checkpoint")
    new = col("checkpoint")
    should_advance = coalesce(
        checkpoint_epoch(new) > checkpoint_epoch(old), new.isNotNull()
    )
    action = first_match(
        [(~should_advance, "unchanged"), (col("earlier").isNull(), "inserted")],
        "updated",
    )
    return existing.join(high_water_marks, "thread_id", "full").select(
        "thread_id",
        when(should_advance, new).otherwise(old).alias("checkpoint"),
        coalesce("posts", lit(0)).alias("posts"),
        action.alias("action"),
    )
