"""Consume a stream of hits while discovering new hiring threads."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from hiringlake.operators.job_posts import is_top_level, parse_story_id
from hiringlake.operators.joins import fits_broadcast, look_up
from hiringlake.operators.threads import is_hiring_thread
from hiringlake.session import materialize
from hiringlake.sources.folder import Folder
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.runner import start

# (hits, hiring threads known so far, batch id) -> None. A batch may be replayed.
HitConsumer = Callable[[DataFrame, DataFrame, int], None]


def consume_thread_hits(
    stories: DataFrame,
    hits: DataFrame,
    consume: HitConsumer,
    folder: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of hits to ``consume``. ``stories`` can be streaming or static.

    Top-level hits whose story has not arrived yet are also buffered, with no expiry. If the story
    turns out to be a hiring thread, they are redelivered in the batch in which it arrives. Each
    job post is therefore matched to its thread in exactly one batch.
    """
    seen_stories = MergeOnReadTable(
        folder / "stories",
        "story_id bigint, opened_in bigint",
        lambda df: df.groupBy("story_id").agg(F.min("opened_in").alias("opened_in")),
    )
    buffer_folder = folder / "waiting"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        story_id = parse_story_id(col("object_id")).alias("story_id")
        opened_in = when(is_hiring_thread(), batch_id).cast("bigint").alias("opened_in")
        if stories.isStreaming:
            # Extracting the stories scans every hit, so get the parent story ids in the same pass.
            parent_story_id = when(is_top_level(), col("story_id")).alias("answered")
            batch_stories = batch.select("story.*", parent_story_id).select(
                story_id, opened_in, "answered"
            )
            batch_stories = materialize(batch_stories.distinct())
            batch = batch.filter("story IS NULL").drop("story")
        else:
            batch_stories = stories.select(story_id, opened_in)
        seen_stories.apply(batch_stories.dropna(subset="story_id"), batch_id)
        known_stories = materialize(seen_stories.read())

        story_lookup = known_stories.select("story_id", lit(True).alias("is_known"))
        can_broadcast = fits_broadcast(story_lookup)

        def filter_unmatched(df: DataFrame, salt_column: str) -> DataFrame:
            joined = look_up(
                df, story_lookup, "story_id", [salt_column], "left", can_broadcast
            )
            return joined.filter("is_known IS NULL").select(*df.columns)

        missing_stories = unmatched_hits = filter_unmatched(
            batch.filter(is_top_level()), "object_id"
        )
        if stories.isStreaming:
            parent_stories = batch_stories.select(
                col("answered").alias("story_id")
            ).dropna()
            missing_stories = filter_unmatched(parent_stories, "story_id")
        new_threads = known_stories.filter(col("opened_in") == batch_id).select(
            "story_id"
        )
        prior_batches = [
            name for name in buffer_folder.names() if name != str(batch_id)
        ]
        if not missing_stories.isEmpty():
            unmatched_hits.write.parquet(
                (buffer_folder / str(batch_id)).path, mode="overwrite"
            )
        if prior_batches and not new_threads.isEmpty():
            reader = folder.spark.read.schema(hits.schema)
            buffered_hits = reader.parquet(
                *((buffer_folder / name).pattern for name in prior_batches)
            )
            batch = batch.unionByName(
                look_up(buffered_hits, new_threads, "story_id", ["object_id"])
            )
        threads = known_stories.dropna().select(
            col("story_id").cast("string").alias("thread_id")
        )
        consume(batch, threads, batch_id)

    events = hits
    if stories.isStreaming:
        events = hits.unionByName(stories.select(struct("*").alias("story")), True)
    return start(events.writeStream.foreachBatch(process_batch), folder, interval)
