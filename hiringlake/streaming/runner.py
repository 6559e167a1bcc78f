"""Shared helper for starting the library's streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hiringlake.session import scoped_settings
from hiringlake.sources.folder import Folder, listing_settings


def start(
    writer: DataStreamWriter, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``folder`` if there is one.

    The query triggers every ``interval`` (such as "1 minute") until it is stopped. Without an
    interval, this call blocks until all available data has been processed.
    """
    spark = folder.spark
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    with scoped_settings(spark, listing_settings(spark)):
        if interval:
            return writer.trigger(processingTime=interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
