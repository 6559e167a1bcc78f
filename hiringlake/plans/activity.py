"""Compact daily summaries of active authors that can be merged over any date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from hiringlake.analytics.sketches import daily_authors
from hiringlake.functions.times import midnight_epoch
from hiringlake.sources.versioned import VersionedTable


def summarize_authors(
    hits: DataFrame, summaries: VersionedTable, since: date | None = None
) -> None:
    """Rebuild all daily summaries, or read and recompute only the days from ``since`` onward."""
    if since is None:
        summaries.publish(daily_authors(hits))
        return
    recent_hits = hits.filter(
        col("seen_at") >= timestamp_seconds(midnight_epoch(lit(since)))
    )
    earlier_summaries = summaries.read().filter(col("seen_on") < since)
    summaries.publish(earlier_summaries.unionByName(daily_authors(recent_hits)))
