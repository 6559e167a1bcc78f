"""Extract fields from a table of posts using LLM batch inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    now,
    pmod,
    xxhash64,
)

from hiringlake.operators.ranking import number_rows, top
from hiringlake.operators.replies import (
    LIST_FIELDS,
    PROMPT,
    TEXT_FIELDS,
    has_failed,
    get_latest_replies,
    build_model_requests,
    parse_replies,
)
from hiringlake.session import Scratch, materialize_as_parquet
from hiringlake.sources.logs import ReplyStore
from hiringlake.sources.model import ModelClient

TRIAL_SIZE = 10
ATTEMPTS = 2


def select_trial_sample(posts: DataFrame, size: int = TRIAL_SIZE) -> DataFrame:
    """Return the first posts by id and text, as a deterministic sample to test a model or prompt."""
    return top(
        posts.select("id", "text"), [asc_nulls_last("id"), asc_nulls_last("text")], size
    )


def extract_with_model(
    posts: DataFrame, client: ModelClient, prompt: str = PROMPT
) -> DataFrame:
    """Send one request per post with an id. Returns its ``status`` and, if "ok", typed fields."""
    return parse_replies(client.answer(build_model_requests(posts, prompt)))


def process_backlog(
    posts: DataFrame,
    client: ModelClient,
    store: ReplyStore,
    prompt: str = PROMPT,
    wave_size: int = 1_000_000,
) -> DataFrame:
    """Run inference on posts without a reply, retrying failures once. Post ids must be unique.

    Replies and failures are stored in batches of about ``wave_size``, so an interruption loses at
    most one batch and rerunning a completed job sends no requests. Returns each post's prior reply
    count (``stored_before``), its request count for this run (``asked``), and the ``status`` and
    fields of its latest non-failed reply.
    """
    with Scratch() as scratch:
        posts = scratch.write(
            _with_reply_counts(posts.select("id", "text").dropna(subset="id"), store)
        )
        backlog = posts
        while backlog_size := (
            backlog := _stage_pending_posts(backlog, scratch)
        ).count():
            num_batches = -(-backlog_size // wave_size)
            for batch_index in range(num_batches):
                batch = backlog.filter(
                    pmod(xxhash64("id"), lit(num_batches)) == batch_index
                )
                _append_replies(
                    client.answer(build_model_requests(batch, prompt, "attempt")), store
                )
            backlog = _with_reply_counts(backlog.select("id", "text"), store)

        counts = _with_reply_counts(
            posts.selectExpr("id", "stored AS stored_before"), store
        )
        replies = parse_replies(get_latest_replies(store.read().filter(~has_failed())))
        return materialize_as_parquet(
            counts.join(
                replies.withColumnRenamed("post_id", "id"), "id", "left"
            ).select(
                "id",
                "stored_before",
                (col("stored") - col("stored_before")).alias("asked"),
                coalesce("status", lit("failed")).alias("status"),
                *LIST_FIELDS,
                *TEXT_FIELDS,
            )
        )


def _with_reply_counts(posts: DataFrame, store: ReplyStore) -> DataFrame:
    """Add each post's total (``stored``) and ``failed`` reply counts."""
    replies = store.read().groupBy(col("post_id").alias("id"))
    counts = replies.agg(
        count("*").alias("stored"), count_if(has_failed()).alias("failed")
    )
    return posts.join(counts, "id", "left").fillna(0, ["stored", "failed"])


def _stage_pending_posts(posts: DataFrame, scratch: Scratch) -> DataFrame:
    is_pending = (col("failed") == col("stored")) & (col("stored") < ATTEMPTS)
    return scratch.write(
        posts.filter(is_pending).selectExpr("id", "text", "stored + 1 AS attempt")
    )


def _append_replies(replies: DataFrame, store: ReplyStore) -> None:
    (last_id,) = store.read().agg(F.max("request_id")).first()
    numbered = number_rows(replies, [asc("id")]).withColumnRenamed("id", "post_id")
    request_id = col("position") + (last_id or 0)
    store.append(numbered.withColumns({"request_id": request_id, "replied_at": now()}))
