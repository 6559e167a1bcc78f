"""Streaming jobs over search hits. Each accepts the stories as a streaming or static DataFrame."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hiringlake.functions.times import utc_date
from hiringlake.operators.job_posts import (
    extract_job_posts,
    is_top_level,
    job_posts,
    top_level_comments,
)
from hiringlake.session import Scratch
from hiringlake.sources.bronze import BronzeFolder, batch_name
from hiringlake.sources.dated import distinct_dates
from hiringlake.sources.folder import Folder
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.threads import consume_thread_hits

# Extra columns that streaming ingestion writes alongside the bronze fields.
VERSION_KEYS_SCHEMA = "seen_at timestamp, thread_id string"
VERSION_COLUMNS = ("id", "seen_at", "thread_id", "author", "text", "created_at")

_LANDED_KEYS_SCHEMA = "run_date date, id string, seen_at timestamp, batch bigint"


def ingest_hits(
    stories: DataFrame,
    hits: DataFrame,
    bronze: BronzeFolder,
    folder: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each job post version to bronze exactly once, however late its duplicates arrive.

    Duplicates share the same ``seen_at``, so a batch is deduplicated only against the keys already
    ingested for its ``seen_at`` dates. A replayed batch overwrites its own bronze output.
    """
    key_log = PartitionedStateLog(folder / "landed", _LANDED_KEYS_SCHEMA)

    def ingest_batch(batch: DataFrame, threads: DataFrame, batch_id: int) -> None:
        comments = top_level_comments(batch, threads).dropDuplicates(
            ["object_id", "seen_at"]
        )
        posts = extract_job_posts(comments).select(
            *VERSION_COLUMNS, utc_date("seen_at").alias("run_date")
        )
        with Scratch() as scratch:
            posts = scratch.write(posts)
            if dates := distinct_dates(posts):
                existing_keys = key_log.read(dates).filter(col("batch") < batch_id)
                name = batch_name(datetime.now(UTC)).replace(
                    ".json", f"-stream-{batch_id}.json"
                )
                name = (folder / "names").remember(str(batch_id), name)
                new_posts = posts.join(existing_keys, ["id", "seen_at"], "left_anti")
                bronze.land(new_posts.select(*VERSION_COLUMNS), name)
                key_log.append(
                    new_posts.withColumn("batch", lit(batch_id).cast("bigint"))
                )

    return consume_thread_hits(
        stories, hits.filter(is_top_level()), ingest_batch, folder, interval
    )


class ThreadProgress:
    """Tracks the post count, latest posting time and last seen time of each hiring thread."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._table = MergeOnReadTable(
            folder / "table",
            "thread_id string, posts bigint, checkpoint string, last_seen_at timestamp",
            lambda df: df.groupBy("thread_id").agg(
                F.sum("posts").alias("posts"),
                F.max("checkpoint").alias("checkpoint"),
                F.max("last_seen_at").alias("last_seen_at"),
            ),
        )

    def start(
        self, stories: DataFrame, hits: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of hits. Each batch writes its per-thread increments."""
        top_level_hits = hits.filter(is_top_level())
        return consume_thread_hits(
            stories, top_level_hits, self._add, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return each thread's progress as of the last committed batch."""
        return self._table.read()

    def _add(self, hits: DataFrame, threads: DataFrame, batch_id: int) -> None:
        increments = job_posts(hits, threads).selectExpr(
            "thread_id",
            "1L AS posts",
            "created_at AS checkpoint",
            "seen_at AS last_seen_at",
        )
        self._table.apply(increments, batch_id)
