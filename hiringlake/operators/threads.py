"""Identify the official hiring threads among a forum's stories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, desc_nulls_last, lit

# Author and title prefix of the monthly hiring thread.
HIRING_ACCOUNT = "whoishiring"
HIRING_TITLE = "Ask HN: Who is hiring?"


def is_hiring_thread(
    account: str = HIRING_ACCOUNT, title_prefix: str = HIRING_TITLE
) -> Column:
    """Return a case-sensitive predicate that matches official hiring threads."""
    return (col("author") == account) & col("title").startswith(title_prefix)


def filter_hiring_threads(
    stories: DataFrame, account: str = HIRING_ACCOUNT, title_prefix: str = HIRING_TITLE
) -> DataFrame:
    """Return ``thread_id``, ``title`` and ``created_at`` for each official hiring thread."""
    return stories.filter(is_hiring_thread(account, title_prefix)).select(
        col("object_id").alias("thread_id"), "title", "created_at"
    )


def get_latest_thread(threads: DataFrame) -> DataFrame:
    """Return the latest thread, if any, breaking ``created_at`` ties by highest id."""
    return threads.orderBy(desc_nulls_last("created_at"), desc("thread_id")).limit(1)


def build_thread_records(threads: DataFrame, source: str, url_prefix: str) -> DataFrame:
    """Build one record per thread with its source, URL and an ``is_latest`` flag."""
    latest_id = get_latest_thread(threads).select("thread_id").scalar()
    return threads.select(
        "thread_id",
        lit(source).alias("source"),
        "title",
        "created_at",
        concat(lit(url_prefix), "thread_id").alias("url"),
        (col("thread_id") == latest_id).alias("is_latest"),
    )
