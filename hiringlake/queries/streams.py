"""Streaming queries that process all available input and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.plans.layers import import_records
from hiringlake.queries.inputs import Inputs
from hiringlake.sources.lake import Lake
from hiringlake.streaming import refresh
from hiringlake.streaming.hits import (
    VERSION_COLUMNS,
    VERSION_KEYS_SCHEMA,
    ThreadProgress,
    ingest_hits,
)
from hiringlake.streaming.live import threads_to_gold
from hiringlake.streaming.replies import PostsWithReplies
from hiringlake.streaming.reposts import DistinctTexts
from hiringlake.streaming.tech_windows import TechWindows
from hiringlake.streaming.uploads import UploadProcessor


def refresh_on_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all records into a monitored bronze folder and return the refreshed gold table."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    import_records(inputs.bronze().read(), lake.bronze)
    refresh.refresh_on_arrival(
        lake.bronze, inputs.dictionary(), lake.silver, lake.gold, lake.streams
    )
    return lake.gold.read()


def stream_ingest_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream hits into bronze and return one row per job post version."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    ingest_hits(
        inputs.stories(), inputs.stream("comment_hits"), lake.bronze, lake.streams
    )
    return lake.bronze.read(extra=VERSION_KEYS_SCHEMA).select(*VERSION_COLUMNS)


def stream_thread_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hiring thread's high-water mark and post count."""
    inputs = Inputs(spark, sf_dir)
    progress = ThreadProgress(Lake.scratch(spark).streams)
    progress.start(inputs.stories(), inputs.stream("comment_hits", spread=True))
    return progress.read()


def stream_dedup_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate posts by text, tracking the first and latest landing dates."""
    distinct_texts = DistinctTexts(Lake.scratch(spark).streams)
    distinct_texts.start(Inputs(spark, sf_dir).stream("bronze_posts"))
    return distinct_texts.read()


def stream_tech_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count posts per technology in seven-day sliding windows over post creation time."""
    inputs = Inputs(spark, sf_dir)
    windows = TechWindows(Lake.scratch(spark).streams)
    hits = inputs.stream("comment_hits", spread=True)
    windows.start(inputs.stories(), hits, inputs.dictionary())
    return windows.read()


def stream_posts_with_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each (post, landing date) pair to its on-time model replies, or mark it unanswered."""
    inputs = Inputs(spark, sf_dir)
    reply_join = PostsWithReplies(Lake.scratch(spark).streams)
    replies = inputs.stream("model_replies", spread=True)
    reply_join.start(inputs.stream("bronze_posts"), replies)
    return reply_join.read()


def stream_threads_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream stories and hits into gold, keeping the current version of each post."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    hits = inputs.stream("comment_hits", spread=True)
    threads_to_gold(inputs.stream("story_hits"), hits, inputs.dictionary(), lake)
    return lake.gold.read()


def recover_bronze_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process uploaded files through to gold and return each file's processing status."""
    inputs = Inputs(spark, sf_dir)
    processor = UploadProcessor(Lake.scratch(spark), inputs.dictionary())
    files = inputs.stream("bronze_files")
    processor.start(
        files.selectExpr("*", "_metadata.file_modification_time AS uploaded_at")
    )
    return processor.ledger()
