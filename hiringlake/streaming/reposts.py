"""Incrementally deduplicate post texts across all dates as bronze records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from hiringlake.operators.frames import nulls_last
from hiringlake.operators.silver import with_run_date, drop_null_text
from hiringlake.sources.folder import Folder
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.runner import start

_ENTRY_SCHEMA = "text string, id string, created_at string, first_date date, last_date date, copies bigint"


class DistinctTexts:
    """Tracks each text's first post id, first and last ingestion dates, and occurrence count.

    Texts never expire, so the state store would hold a second copy of the whole corpus. The
    stream is therefore stateless: it writes per-batch aggregates that the table merges on read.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._table = MergeOnReadTable(folder / "table", _ENTRY_SCHEMA, _merge_entries)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of bronze records, which must include ``file_name``."""
        entries = drop_null_text(with_run_date(records)).withColumns(
            {
                "first_date": col("run_date"),
                "last_date": col("run_date"),
                "copies": lit(1),
            }
        )
        return start(
            entries.writeStream.foreachBatch(self._table.apply), self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return one row per distinct text as of the last committed batch."""
        return self._table.read().select(
            "text", "id", "first_date", "last_date", "copies"
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy("text").agg(
        F.min(struct(*nulls_last("first_date", "created_at", "id"))).alias("first"),
        F.max("last_date").alias("last_date"),
        F.sum("copies").alias("copies"),
    )
    return merged.select(
        "text",
        "first.id",
        "first.created_at",
        "first.first_date",
        "last_date",
        "copies",
    )
