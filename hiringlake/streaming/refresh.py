"""Incrementally refresh silver and gold as bronze files arrive."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.plans.layers import build_derived, build_silver_dates
from hiringlake.session import materialize
from hiringlake.sources.array_files import file_date
from hiringlake.sources.bronze import BronzeFolder
from hiringlake.sources.dated import DatePartitionedTable, Dates, distinct_dates
from hiringlake.sources.folder import Folder
from hiringlake.sources.versioned import VersionedTable
from hiringlake.streaming.runner import start


def unreadable_files(folder: Folder) -> VersionedTable:
    """Return the quarantine table of files that the refresh job in ``folder`` could not read."""
    return VersionedTable(folder / "quarantine", "file_path string, run_date date")


def refresh_on_arrival(
    bronze: BronzeFolder,
    dictionary: AliasMatcher | Callable[[], AliasMatcher],
    silver: DatePartitionedTable,
    gold: DatePartitionedTable,
    folder: Folder,
    interval: str | None = None,
    files_per_batch: int | None = None,
    gold_pairs: DatePartitionedTable | None = None,
) -> StreamingQuery:
    """Watch bronze for new files and rebuild their date partitions in silver and then gold.

    New files only identify stale partitions, which are rebuilt from all their files. The stream is
    therefore stateless, needs no late-data handling, and replays batches idempotently.
    For long-running jobs, ``dictionary`` can be a callable that reloads it for each batch.

    A file stream does not detect re-uploaded files, so unreadable files are recorded in
    :func:`unreadable_files` and rechecked on startup and with every batch.
    """
    quarantine = unreadable_files(folder)

    def rebuild_partitions(dates: Dates) -> None:
        if dates:
            matcher = dictionary() if callable(dictionary) else dictionary
            build_silver_dates(bronze, matcher, silver, dates)
            build_derived(silver, gold, gold_pairs, dates)

    def refresh(batch_dates: Dates) -> None:
        quarantined = quarantine.read()
        quarantined_dates = distinct_dates(quarantined) if quarantine.version() else []
        if not quarantined_dates and not bronze.has_dropped_files(batch_dates):
            return rebuild_partitions(batch_dates)
        unreadable = bronze.unreadable({*batch_dates, *quarantined_dates})
        unreadable = materialize(
            unreadable.select("file_path", file_date().alias("run_date"))
        )
        stale_dates = {*batch_dates, *distinct_dates(quarantined.subtract(unreadable))}
        rebuild_partitions(stale_dates)
        if stale_dates:
            quarantine.publish(unreadable)

    silver.folder.create()
    gold.folder.create()
    refresh([])
    arrivals = bronze.arrivals(files_per_batch).dropna()
    writer = arrivals.writeStream.foreachBatch(
        lambda batch, _: refresh(distinct_dates(batch))
    )
    return start(writer, folder, interval)
