"""Sliding-window counts of technology demand by posting time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lit,
    lower,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from hiringlake.functions.times import valid_epoch_or_null, utc_date
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.job_posts import is_top_level, job_posts
from hiringlake.session import Scratch
from hiringlake.sources.dated import distinct_dates, shifted_dates
from hiringlake.sources.folder import Folder
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.threads import consume_thread_hits

WINDOW_DAYS = 7
MAX_DELAY_HOURS = 48


class TechWindows:
    """Counts distinct posts per technology in multi-day sliding windows starting each midnight.

    A hit is dropped as late if it was seen more than ``max_delay_hours`` after it was posted.
    This depends only on the hit itself; a watermark would make the counts depend on arrival order.

    Each distinct (post, technology, posting date) is logged. A batch checks the log for nearby
    dates and skips windows that already count a post, so duplicates and edits are not recounted.
    """

    def __init__(
        self,
        folder: Folder,
        days: int = WINDOW_DAYS,
        max_delay_hours: int = MAX_DELAY_HOURS,
    ):
        self._folder = folder
        self._days = days
        self._max_delay_hours = max_delay_hours
        self._log = PartitionedStateLog(
            folder / "log", "run_date date, id string, tech string, batch bigint"
        )
        self._table = MergeOnReadTable(
            folder / "table",
            "window_start date, tech string, posts bigint",
            lambda df: df.groupBy("window_start", "tech").agg(
                F.sum("posts").alias("posts")
            ),
        )

    def start(
        self,
        stories: DataFrame,
        hits: DataFrame,
        dictionary: AliasMatcher,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of hits. Each batch writes its increments to the counts."""
        deadline = (
            valid_epoch_or_null(col("created_at_i")) + self._max_delay_hours * 3600
        )
        on_time_hits = hits.filter(
            is_top_level() & (col("seen_at") <= timestamp_seconds(deadline))
        )
        process_batch = partial(self._add, dictionary)
        return consume_thread_hits(
            stories, on_time_hits, process_batch, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch, including open windows."""
        return self._table.read()

    def _add(
        self,
        dictionary: AliasMatcher,
        hits: DataFrame,
        threads: DataFrame,
        batch_id: int,
    ) -> None:
        posted_date = utc_date(timestamp_seconds("posted_epoch")).alias("run_date")
        posts = job_posts(hits, threads).select(
            posted_date, "id", lower("text").alias("text_clean")
        )
        mentions = dictionary.mentions(posts).selectExpr(
            "run_date", "id", "standard_name AS tech"
        )
        with Scratch() as scratch:
            mentions = scratch.write(mentions.distinct())
            window_dates = shifted_dates(
                distinct_dates(mentions), range(1 - self._days, self._days)
            )
            prior_mentions = self._log.read(window_dates).filter(
                col("batch") < batch_id
            )
            prior_mentions = prior_mentions.join(mentions, ["id", "tech"], "left_semi")
            increments = self._windows(mentions).subtract(self._windows(prior_mentions))
            self._log.append(mentions.withColumn("batch", lit(batch_id).cast("bigint")))
            self._table.apply(increments.withColumn("posts", lit(1)), batch_id)

    def _windows(self, mentions: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("run_date", self._days - 1), "run_date")
        return mentions.select(
            "id", "tech", explode(window_starts).alias("window_start")
        )
