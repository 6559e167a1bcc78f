"""Jobs that ingest job posts into bronze.

Posts are written before their checkpoint, so an interruption cannot lose data. To avoid duplicates
on retry, each run records its pending work in a write-ahead marker keyed by its starting checkpoint
version. The next run, whether daily or catch-up, completes that work first.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hiringlake import schemas
from hiringlake.functions.times import as_utc
from hiringlake.operators import catchup
from hiringlake.operators.checkpoints import (
    filter_comments_since_checkpoint,
    compute_high_water_marks,
    merge_checkpoints,
    resolve_checkpoints,
)
from hiringlake.operators.job_posts import extract_job_posts, job_posts, parse_story_id
from hiringlake.operators.threads import filter_hiring_threads, get_latest_thread
from hiringlake.plans.scans import read_thread_pages
from hiringlake.session import materialize
from hiringlake.sources.bronze import BronzeFolder, batch_name
from hiringlake.sources.folder import Folder
from hiringlake.sources.search_service import PageSource, fetch_pages
from hiringlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Landed records include the source thread id in addition to the bronze fields.
THREAD_KEY_SCHEMA = "thread_id string"
LANDED_COLUMNS = ("thread_id", *schemas.BRONZE_FIELDS)

_MIDNIGHT = "00-00-00"

# Maps threads with a checkpoint_epoch to comment hits covering at least those threads and times.
HitSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingest run. Falsy if no posts landed, so downstream jobs can be skipped."""

    batch: str | None = None
    posts: int = 0

    def __bool__(self) -> bool:
        return self.posts > 0


class IncompleteThreadError(RuntimeError):
    """Raised when the search service does not return every page of a thread."""


def make_live_hit_source(source: PageSource, quarantine: Folder) -> HitSource:
    """Create a hit source backed by the search service. An incomplete fetch fails the run."""

    def fetch_hits(threads: DataFrame) -> DataFrame:
        hits, failed = read_thread_pages(fetch_pages(threads, source), quarantine)
        if failure := failed.first():
            raise IncompleteThreadError(
                f"Page {failure['lacking_page']} could not be fetched."
            )
        return hits.drop("thread_id", "title", "created_at")

    return fetch_hits


def ingest_latest_thread(
    stories: DataFrame,
    hits: DataFrame | HitSource,
    bronze: BronzeFolder,
    checkpoints: VersionedTable,
    as_of: datetime,
) -> IngestResult:
    """Run the daily ingest: land the latest hiring thread's new posts and advance its checkpoint.

    If there are no new posts, returns the result of any recovered run so downstream jobs still run.
    """
    recovered = _recover_daily_run(bronze, checkpoints)
    if interrupted := _get_interrupted_catch_up(checkpoints):
        if not isinstance(hits, DataFrame):
            raise ValueError(
                f"First finish the catch-up from {interrupted[0]} to {interrupted[1]}."
            )
        recovered = catch_up(stories, hits, bronze, checkpoints, *interrupted[:2])
    stored = checkpoints.read()
    resolved = resolve_checkpoints(
        get_latest_thread(filter_hiring_threads(stories)), stored, as_utc(as_of)
    )
    thread = resolved.withColumn("story_id", parse_story_id(col("thread_id"))).first()
    if thread is None or thread["story_id"] is None:
        log.info("There is no hiring thread to ingest.")
        return recovered

    # Filter on literals so predicate pushdown can skip nearly all row groups.
    comments = (hits if isinstance(hits, DataFrame) else hits(resolved)).filter(
        (col("story_id") == thread["story_id"])
        & (col("parent_id") == thread["story_id"])
        & (col("created_at_i") > thread["checkpoint_epoch"])
    )
    posts = extract_job_posts(
        comments.withColumn("thread_id", lit(thread["thread_id"]))
    )
    posts = materialize(
        posts.filter(col("created_at").isNotNull()).select(*LANDED_COLUMNS)
    )
    post_count = posts.count()
    if not post_count:
        log.info("Thread %s has no new posts.", thread["thread_id"])
        return recovered

    batch = _track_pending_work(checkpoints, _unused_batch_name(bronze, as_of))
    bronze.land(posts, batch)
    checkpoints.publish(merge_checkpoints(stored, compute_high_water_marks(posts)))
    log.info(
        "Landed %d posts of thread %s in %s.", post_count, thread["thread_id"], batch
    )
    return IngestResult(batch, post_count)


def catch_up(
    stories: DataFrame,
    hits: DataFrame,
    bronze: BronzeFolder,
    checkpoints: VersionedTable,
    start_date: date,
    end_date: date,
) -> IngestResult:
    """Ingest a date range as if the daily job had run each midnight, with one batch per date.

    The range is extended to cover any interrupted catch-up.
    """
    recovered = _recover_daily_run(bronze, checkpoints)
    stored = checkpoints.read()
    version = checkpoints.version()
    last_bronze_date = max(filter(None, bronze.dates()), default=date.min)
    if interrupted := _get_interrupted_catch_up(checkpoints):
        pending_start, pending_end, last_bronze_date = interrupted
        start_date = min(start_date, pending_start)
        end_date = max(end_date, pending_end)

    posts = catchup.get_ingested_posts(
        hits, filter_hiring_threads(stories), stored, start_date, end_date
    )
    high_water_marks = materialize(compute_high_water_marks(posts))
    (post_count,) = high_water_marks.agg(F.sum("posts")).first()
    if not post_count and not interrupted:
        log.info("The runs from %s to %s land nothing.", start_date, end_date)
        return recovered

    _track_pending_work(checkpoints, f"{start_date} {end_date} {last_bronze_date}")
    # Add a version suffix for dates that may have batches from earlier runs, to avoid overwrites.
    is_new_date = col("run_date") > last_bronze_date.isoformat()
    bronze.land_by_date(
        posts, when(is_new_date, _MIDNIGHT).otherwise(f"{_MIDNIGHT}-{version}")
    )
    checkpoints.publish(merge_checkpoints(stored, high_water_marks))
    log.info("Caught up from %s to %s.", start_date, end_date)
    return IngestResult(posts=post_count or 0)


def load_history(
    stories: DataFrame, hits: DataFrame, bronze: BronzeFolder, day: date
) -> str:
    """Land the posts of every hiring thread as one batch dated ``day``, and return its name."""
    batch = f"jobs_{day}-history.json"
    bronze.land(
        job_posts(hits, filter_hiring_threads(stories)).select(*LANDED_COLUMNS), batch
    )
    return batch


def advance_checkpoints(
    stories: DataFrame, hits: DataFrame, checkpoints: VersionedTable, as_of: date
) -> DataFrame:
    """Advance each hiring thread's checkpoint to its latest post, e.g. after :func:`load_history`.

    Returns the new state, with the number of ``posts`` skipped and the ``action`` taken per thread.
    """
    stored = checkpoints.read()
    resolved = materialize(
        resolve_checkpoints(filter_hiring_threads(stories), stored, as_of)
    )
    high_water_marks = compute_high_water_marks(
        extract_job_posts(filter_comments_since_checkpoint(hits, resolved))
    )
    merged = materialize(merge_checkpoints(stored, high_water_marks))
    checkpoints.publish(merged)
    return merged


def _track_pending_work(checkpoints: VersionedTable, work: str = "") -> str:
    """Record ``work`` if given, then return the pending daily batch name or catch-up dates."""
    markers = checkpoints.folder / "_started"
    name = f"from-version-{checkpoints.version()}"
    if work:
        markers.put(name, work)
    return markers.recall(name)


def _get_interrupted_catch_up(checkpoints: VersionedTable) -> list[date]:
    """Return an interrupted catch-up's start date, end date and last pre-existing bronze date.

    Returns an empty list if no catch-up is pending.
    """
    marker = _track_pending_work(checkpoints)
    return (
        []
        if marker.endswith(".json")
        else [date.fromisoformat(day) for day in marker.split()]
    )


def _recover_daily_run(
    bronze: BronzeFolder, checkpoints: VersionedTable
) -> IngestResult:
    """Advance the checkpoint past a batch that an interrupted run already landed."""
    batch = _track_pending_work(checkpoints)
    if not batch.endswith(".json") or not bronze.has_batch(batch):
        return IngestResult()
    posts = bronze.read_batch(batch, THREAD_KEY_SCHEMA)
    checkpoints.publish(
        merge_checkpoints(checkpoints.read(), compute_high_water_marks(posts))
    )
    log.info("Finished the stopped run that landed %s.", batch)
    return IngestResult(batch, posts.count())


def _unused_batch_name(bronze: BronzeFolder, timestamp: datetime) -> str:
    while bronze.has_batch(batch_name(timestamp)):
        timestamp += timedelta(seconds=1)
    return batch_name(timestamp)
