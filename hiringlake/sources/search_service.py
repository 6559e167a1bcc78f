"""Fetch thread comments from the search API, using the schema of the ``search_pages`` table."""

import urllib.parse
import urllib.request
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from hiringlake.operators import search
from hiringlake.operators.threads import HIRING_ACCOUNT, filter_hiring_threads
from hiringlake.session import materialize
from hiringlake.sources.remote import call_per_row

HITS_PER_PAGE = 1_000

# (thread id, checkpoint in epoch seconds, page, hits per page) -> response body.
PageSource = Callable[[str, int, int, int], str]


def fetch_pages(
    checkpoints: DataFrame,
    source: PageSource,
    max_attempts: int = 3,
    concurrency: int = 4,
) -> DataFrame:
    """Fetch the comments created after ``checkpoint_epoch`` for each ``thread_id`` in parallel.

    The first page provides the page count, so the remaining pages are fetched concurrently. Later
    batches retry failed pages, up to ``max_attempts`` attempts each, and fetch newly added pages.
    """
    fetches = materialize(
        checkpoints.select(
            monotonically_increasing_id().alias("fetch_id"),
            "thread_id",
            "checkpoint_epoch",
            lit(HITS_PER_PAGE).alias("hits_per_page"),
        )
    )
    pending = fetches.withColumn("page_no", lit(0))
    batches = []
    while not batches or not pending.isEmpty():
        batches.append(_fetch_page_batch(pending, source, len(batches), concurrency))
        responses = reduce(DataFrame.unionByName, batches)
        pending = materialize(
            _find_pending_pages(responses, max_attempts).join(fetches, "fetch_id")
        )
    return responses


def http_pages(url: str, timeout: float = 10) -> PageSource:
    """Return a page source that calls the search-by-date endpoint of the forum's search API."""

    def fetch(thread_id: str, checkpoint: int, page: int, hits_per_page: int) -> str:
        # Query parameters defined by the search API.
        query = {
            "tags": f"comment,story_{thread_id}",
            "numericFilters": f"created_at_i>{checkpoint}",
            "hitsPerPage": hits_per_page,
            "page": page,
        }
        with urllib.request.urlopen(
            f"{url}?{urllib.parse.urlencode(query)}", None, timeout
        ) as response:
            return response.read().decode()

    return fetch


def http_stories(
    spark: SparkSession, url: str, account: str = HIRING_ACCOUNT, timeout: float = 10
) -> DataFrame:
    """Fetch an account's most recent stories, using the ``story_hits`` schema.

    Pagination stops at the first page that contains a hiring thread, or at the last page.
    """
    pages = []
    while True:
        query = urllib.parse.urlencode(
            {"tags": f"story,author_{account}", "page": len(pages)}
        )
        with urllib.request.urlopen(f"{url}?{query}", None, timeout) as response:
            body = response.read().decode()
        response_df = spark.range(1).select(
            lit(200).alias("http_status"), lit(body).alias("body")
        )
        parsed = materialize(search.parse_responses(response_df))
        error, page_count = parsed.select("problem", "page_count").first()
        if error:
            raise ValueError(
                f"Page {len(pages)} of the story listing is unusable: {error}."
            )
        stories = search.flatten_hits(parsed).select(
            "object_id", "author", "title", "created_at"
        )
        pages.append(stories)
        is_last_page = len(pages) >= (page_count or 0) or stories.isEmpty()
        if is_last_page or not filter_hiring_threads(stories, account).isEmpty():
            return reduce(DataFrame.union, pages)


def _fetch_page_batch(
    pending: DataFrame, source: PageSource, batch_index: int, concurrency: int
) -> DataFrame:
    argument_columns = ["thread_id", "checkpoint_epoch", "page_no", "hits_per_page"]
    passthrough_columns = ["fetch_id", "thread_id", "page_no", "fetched_at"]
    requests = pending.withColumn("fetched_at", current_timestamp())
    return call_per_row(
        requests, source, argument_columns, passthrough_columns, concurrency
    ).select(
        xxhash64("fetch_id", "page_no", lit(batch_index)).alias("response_id"),
        *passthrough_columns,
        when(col("error").isNull(), 200).alias("http_status"),
        coalesce("reply", "error").alias("body"),
    )


def _find_pending_pages(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Return ``fetch_id`` and ``page_no`` of the next pages to request for incomplete fetches."""
    parsed = search.parse_responses(responses)
    pages = search.deduplicate_pages(parsed)
    page_counts = pages.groupBy("fetch_id").agg(F.max("page_count").alias("page_count"))
    missing_page = col("lacking_page")
    # Cap the page range of each batch in case the API reports an inflated page count.
    end_page = greatest(missing_page, least(col("page_count") - 1, missing_page * 64))
    finished_pages = (
        parsed.groupBy("fetch_id", "page_no")
        .agg(
            (bool_or(col("problem").isNull()) | (count("*") >= max_attempts)).alias(
                "settled"
            )
        )
        .filter("settled")
    )
    return (
        search.summarize_fetches(pages)
        .filter(missing_page.isNotNull())
        .join(page_counts, "fetch_id")
        .select(
            "fetch_id",
            explode(sequence(missing_page, end_page).cast("array<int>")).alias(
                "page_no"
            ),
        )
        .join(finished_pages, ["fetch_id", "page_no"], "left_anti")
    )
