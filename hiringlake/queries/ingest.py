"""Queries for ingesting search hits into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiringlake.functions.text import word_count
from hiringlake.operators import checkpoints, job_posts, threads
from hiringlake.plans import ingest
from hiringlake.plans.current_posts import CurrentPosts
from hiringlake.queries.inputs import AS_OF, FIRST_DAY, Inputs
from hiringlake.schemas import BRONZE_FIELDS
from hiringlake.sources.lake import Lake

SOURCE = "forum"
THREAD_URL = "https://forum.example/item?id="
REPLAY_BATCHES = 3


def hiring_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the official hiring threads, flagging the latest one."""
    return threads.build_thread_records(
        Inputs(spark, sf_dir).threads(), SOURCE, THREAD_URL
    )


def resolve_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the checkpoint from which ingestion resumes for each hiring thread."""
    inputs = Inputs(spark, sf_dir)
    stored_checkpoints = inputs.read("thread_checkpoints")
    return checkpoints.resolve_checkpoints(inputs.threads(), stored_checkpoints, AS_OF)


def top_level_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hits that are direct replies to a hiring thread."""
    inputs = Inputs(spark, sf_dir)
    comments = job_posts.top_level_comments(
        inputs.read("comment_hits"), inputs.threads()
    )
    return comments.select("thread_id", "object_id", "author", "seen_at")


def filter_since_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-level comments posted after their thread's checkpoint."""
    hits = Inputs(spark, sf_dir).read("comment_hits")
    comments = checkpoints.filter_comments_since_checkpoint(
        hits, resolve_checkpoints(spark, sf_dir)
    )
    return comments.select("thread_id", "object_id", "created_at_i", "checkpoint_epoch")


def coalesce_body(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coalesce each hit's HTML body fields, dropping hits with no body."""
    hits = Inputs(spark, sf_dir).read("comment_hits")
    return hits.select("object_id", "seen_at", job_posts.body().alias("body")).dropna(
        subset="body"
    )


def clean_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each hit's HTML body to plain text and add its word count."""
    text = col("text")
    return job_posts.with_plain_text(Inputs(spark, sf_dir).hits()).select(
        "object_id", "seen_at", text.alias("cleaned"), word_count(text).alias("words")
    )


def project_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project hits above the word threshold to the bronze schema, regardless of story or parent."""
    return job_posts.extract_job_posts(Inputs(spark, sf_dir).hits()).select(
        *BRONZE_FIELDS
    )


def batch_high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest post timestamp and job post count for each hiring thread."""
    return checkpoints.compute_high_water_marks(Inputs(spark, sf_dir).job_posts())


def ingest_latest_thread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one daily ingestion from the stored checkpoints and return the batch it writes."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    lake.checkpoints.publish(inputs.read("thread_checkpoints"))
    result = ingest.ingest_latest_thread(
        inputs.stories(), inputs.hits(), lake.bronze, lake.checkpoints, AS_OF
    )
    return lake.bronze.read_batch(result.batch).select(*BRONZE_FIELDS)


def ingest_daily_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all daily ingestion runs, starting without checkpoints, and return bronze."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    ingest.catch_up(
        inputs.stories(),
        inputs.hits(),
        lake.bronze,
        lake.checkpoints,
        FIRST_DAY,
        AS_OF.date(),
    )
    return lake.bronze.read(extra=ingest.THREAD_KEY_SCHEMA).select(
        "run_date", *ingest.LANDED_COLUMNS
    )


def ingest_all_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the job posts of all hiring threads as a single batch and return it."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    batch = ingest.load_history(
        inputs.stories(), inputs.hits(), lake.bronze, AS_OF.date()
    )
    return lake.bronze.read_batch(batch, ingest.THREAD_KEY_SCHEMA).select(
        *ingest.LANDED_COLUMNS
    )


def advance_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each hiring thread's checkpoint from its new posts and return the merged table."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.scratch(spark)
    lake.checkpoints.publish(inputs.read("thread_checkpoints"))
    return ingest.advance_checkpoints(
        inputs.stories(), inputs.hits(), lake.checkpoints, AS_OF
    )


def upsert_current_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all hits in several batches and return the current version of each job post."""
    inputs = Inputs(spark, sf_dir)
    table = CurrentPosts(Lake.scratch(spark).current_posts)
    table.replay(inputs.stories(), inputs.hits(), REPLAY_BATCHES)
    return table.read()
