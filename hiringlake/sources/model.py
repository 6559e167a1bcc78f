"""Clients for extraction requests, backed by a live language model or recorded replies."""

import json
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, when

from hiringlake.operators.ranking import top_per_group
from hiringlake.operators.replies import get_latest_replies
from hiringlake.sources.remote import call_per_row


class ModelClient(Protocol):
    """Interface for clients that return replies for a DataFrame of requests."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return ``id``, ``reply`` and ``error`` for each input row of ``id`` and ``request``."""


@dataclass(frozen=True)
class LiveModel:
    """Sends each request once with ``send``, which returns the reply text or raises."""

    send: Callable[[str], str]
    concurrency: int = 4

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Call the model with ``concurrency`` requests in flight per core."""
        return call_per_row(
            requests_df, self.send, ["request"], ["id"], self.concurrency
        )


@dataclass(frozen=True)
class RecordedModel:
    """Serves recorded replies so they can be reprocessed without calling the model again."""

    replies: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return each post's latest recorded reply or failure, or an error if there is none."""
        return _join_recorded_replies(
            requests_df, get_latest_replies(self.replies), ["id"]
        )


@dataclass(frozen=True)
class ReplayedModel:
    """Replays each post's recorded replies in order to simulate a run, including its retries."""

    replies: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the reply matching each request's ``attempt``, or an error if there is none."""
        (max_attempt,) = requests_df.agg(F.max("attempt")).first()
        order_by = [asc("replied_at"), asc("request_id")]
        ranked_df = top_per_group(self.replies, ["post_id"], order_by, max_attempt or 0)
        ranked_df = ranked_df.withColumnRenamed("position", "attempt")
        return _join_recorded_replies(requests_df, ranked_df, ["id", "attempt"])


def chat_endpoint(
    url: str, model: str, api_key: str | None = None, timeout: float = 120
) -> Callable[[str], str]:
    """Build a :class:`LiveModel` ``send`` function that posts to a chat completions endpoint."""
    headers = {"Content-Type": "application/json"}
    if api_key:
        headers["Authorization"] = f"Bearer {api_key}"

    def send(request: str) -> str:
        body = json.dumps({"model": model, **json.loads(request)}).encode()
        http_request = urllib.request.Request(url, body, headers)
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return send


def _join_recorded_replies(
    requests_df: DataFrame, replies_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    error = when(col("request_id").isNull(), "no recorded reply").otherwise(
        col("error")
    )
    joined_df = requests_df.join(
        replies_df.withColumnRenamed("post_id", "id"), join_keys, "left"
    )
    return joined_df.select("id", "reply", error.alias("error"))
