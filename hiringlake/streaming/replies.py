"""Incrementally join ingested posts with model replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from hiringlake.functions.times import utc_date
from hiringlake.operators.joins import look_up
from hiringlake.operators.replies import parse_replies
from hiringlake.operators.silver import with_run_date, drop_null_text
from hiringlake.session import Scratch
from hiringlake.sources.dated import distinct_dates, shifted_dates
from hiringlake.sources.folder import Folder
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.runner import start

# A reply matches a post within this many days of the start of the post's ingestion date.
REPLY_WINDOW_DAYS = 3
UNANSWERED = "unanswered"

# Posts have no request_id. run_date is the reply date for replies, the ingestion date for matches.
_EVENT_SCHEMA = "id string, run_date date, request_id bigint, status string"


class PostsWithReplies:
    """Matches each ingestion of a post to the replies in its window, or marks it unanswered.

    A stream-stream outer join would need a watermark, which drops late data. Instead, post and
    reply events are logged without their text, and each batch is joined with the log partitions
    for nearby dates. Either side can therefore arrive arbitrarily late.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._log = PartitionedStateLog(folder / "log", _EVENT_SCHEMA)
        self._table = MergeOnReadTable(
            folder / "table", _EVENT_SCHEMA, DataFrame.distinct
        )

    def start(
        self, records: DataFrame, replies: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming the streams of bronze records and replies."""
        posts = drop_null_text(with_run_date(records)).select("id", "run_date")
        keys = col("post_id").alias("id"), utc_date("replied_at").alias("run_date")
        replies = parse_replies(replies).select(*keys, "request_id", "status")
        events = replies.unionByName(posts, True).dropna(subset=["id", "run_date"])
        return start(events.writeStream.foreachBatch(self._add), self._folder, interval)

    def read(self) -> DataFrame:
        """Return the matches and unanswered posts as of the last committed batch."""
        events = self._table.read()
        unanswered = (
            events.groupBy("id", "run_date")
            .agg(F.max("request_id").alias("request_id"))
            .filter(col("request_id").isNull())
            .withColumn("status", lit(UNANSWERED))
        )
        return events.filter(col("request_id").isNotNull()).unionByName(unanswered)

    def _add(self, events: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            events = scratch.write(events.distinct())
            window_dates = shifted_dates(
                distinct_dates(events), range(1 - REPLY_WINDOW_DAYS, REPLY_WINDOW_DAYS)
            )
            prior_events = self._log.read(window_dates)
            matches = _matches(events, events.union(prior_events)).union(
                _matches(prior_events, events)
            )
            self._log.append(events)
            self._table.apply(
                matches.union(events.filter("request_id IS NULL")), batch_id
            )


def _matches(post_events: DataFrame, reply_events: DataFrame) -> DataFrame:
    """Join each reply to the ingestions of its post whose reply window contains it."""
    join_key = struct("id", "run_date").alias("landing")
    candidate_dates = explode(
        sequence(date_sub("run_date", REPLY_WINDOW_DAYS - 1), "run_date")
    )
    replies = reply_events.filter("request_id IS NOT NULL").withColumn(
        "run_date", candidate_dates
    )
    posts = post_events.filter("request_id IS NULL").select(join_key)
    matches = look_up(replies.select("*", join_key), posts, "landing", ["request_id"])
    return matches.select("id", "run_date", "request_id", "status")
