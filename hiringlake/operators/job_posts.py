"""Extract job posts from comments.

A job post is a top-level comment on a hiring thread that exceeds a word count threshold. Nested
replies and short comments are excluded.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, when

from hiringlake.functions.expressions import first_match
from hiringlake.functions.markup import html_to_text
from hiringlake.functions.text import has_more_words_than
from hiringlake.functions.times import iso_time, valid_epoch_or_null
from hiringlake.operators.frames import with_column_once, last_per_key
from hiringlake.operators.joins import look_up

# Exclusive word count thresholds for search hits and archived thread comments, respectively.
MIN_WORDS = 50
MIN_WORDS_ARCHIVED = 30

# Possible classifications of a hit, in evaluation order.
OUTCOMES = ("other_story", "not_top_level", "no_body", "too_short", "kept")

POST_VERSIONS_SCHEMA = "id string, thread_id string, author string, text string, created_at string, seen_at timestamp"


def body() -> Column:
    """Return a hit's HTML from ``text``, else ``comment_text``; null if both are null or empty."""
    return first_match(
        (col(name) != "", col(name)) for name in ("text", "comment_text")
    )


@cache
def _cleaned_body() -> Column:
    return html_to_text(body())


def with_plain_text(hits: DataFrame) -> DataFrame:
    """Replace the two HTML columns with a ``text`` column containing the cleaned body."""
    return with_column_once(hits, "text", _cleaned_body()).drop("comment_text")


def parse_story_id(thread_id: Column) -> Column:
    """Cast ``thread_id`` to a bigint ``story_id``, or null if the cast does not round-trip."""
    story_id = thread_id.try_cast("bigint")
    return when(story_id.cast("string") == thread_id, story_id)


def is_top_level() -> Column:
    """Return whether a hit is a direct reply to its story."""
    return col("parent_id") == col("story_id")


def top_level_comments(hits: DataFrame, threads: DataFrame) -> DataFrame:
    """Return the hits that are top-level comments on ``threads``, with their ``thread_id``.

    Extra columns on ``threads``, such as a checkpoint, are passed through.
    """
    comments = hits.filter(is_top_level())
    return look_up(
        comments,
        _key_by_story_id(threads),
        "story_id",
        spread_by=["object_id", "seen_at"],
    )


def extract_job_posts(comments: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Clean comments, filter by word count, and add the bronze fields and ``posted_epoch``.

    Cleaning is the expensive step of ingestion, so callers should apply all other filters first.
    """
    cleaned = with_plain_text(comments)
    return _with_bronze_fields(
        cleaned.filter(has_more_words_than(col("text"), min_words))
    )


def job_posts(
    hits: DataFrame, threads: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the hits that are job posts in ``threads``, including duplicates and all versions."""
    return extract_job_posts(top_level_comments(hits, threads), min_words)


def extract_archived_posts(
    documents: DataFrame, min_words: int = MIN_WORDS_ARCHIVED
) -> DataFrame:
    """Extract job posts from the direct children of threads fetched as single documents."""
    children = documents.select("thread_id", inline("children"))
    cleaned = with_column_once(children, "text", html_to_text(col("text")))
    return cleaned.filter(has_more_words_than(col("text"), min_words)).select(
        "thread_id",
        col("id").cast("string"),
        "author",
        "text",
        iso_time(col("created_at_i")).alias("created_at"),
    )


def with_outcome(
    hits: DataFrame, threads: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Label each hit with its first match in ``OUTCOMES``. Only candidate posts get a ``text``."""
    joined = look_up(
        hits, _key_by_story_id(threads), "story_id", ["object_id", "seen_at"], "left"
    )
    rejection_reason = first_match(
        [
            (col("thread_id").isNull(), "other_story"),
            (~col("parent_id").eqNullSafe(col("story_id")), "not_top_level"),
            (body().isNull(), "no_body"),
        ]
    )
    text = when(col("outcome").isNull(), _cleaned_body())
    cleaned = with_column_once(
        joined.withColumn("outcome", rejection_reason), "text", text
    )
    length_outcome = when(
        has_more_words_than(col("text"), min_words), "kept"
    ).otherwise("too_short")
    return _with_bronze_fields(
        cleaned.withColumn("outcome", coalesce("outcome", length_outcome))
    )


def build_post_versions(hits: DataFrame, threads: DataFrame) -> DataFrame:
    """Convert each hit to a comment version matching ``POST_VERSIONS_SCHEMA``.

    A version that is not a job post becomes a tombstone with only ``id`` and ``seen_at`` set. This
    prevents a late-arriving older version from restoring a deleted post.
    """
    is_post = col("outcome") == "kept"
    content_cols = ("thread_id", "author", "text", "created_at")
    return with_outcome(hits, threads).select(
        "id",
        *(when(is_post, col(name)).alias(name) for name in content_cols),
        "seen_at"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest :func:`build_post_versions` row per comment, including tombstones."""
    return last_per_key(versions, ["id"], ["seen_at"])


def _key_by_story_id(threads: DataFrame) -> DataFrame:
    keyed = threads.withColumn("story_id", parse_story_id(col("thread_id")))
    return keyed.filter(col("story_id").isNotNull()).drop("title", "created_at")


def _with_bronze_fields(comments: DataFrame) -> DataFrame:
    epoch = col("created_at_i")
    timestamp_cols = {
        "created_at": iso_time(epoch),
        "posted_epoch": valid_epoch_or_null(epoch),
    }
    with_timestamps = comments.withColumns(timestamp_cols)
    return with_timestamps.withColumnRenamed("object_id", "id").drop("created_at_i")
