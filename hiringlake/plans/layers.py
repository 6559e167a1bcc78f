"""Jobs that build and maintain silver and gold.

The unit of work is a landing date partition. Each partition is fully rebuilt from the upstream
layer, so every job is idempotent and a second batch for a date never overwrites the first.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from hiringlake import schemas
from hiringlake.operators.dictionary import AliasMatcher, build_alias_map
from hiringlake.operators.gold import pair_by_position, pair_roles_with_stack
from hiringlake.operators.silver import (
    ACROSS_DATES,
    WITHIN_DATE,
    diff_tech_stacks,
    deduplicate,
    enrich,
    retag_tech_stacks,
    drop_null_text,
)
from hiringlake.plans.scans import read_delivery
from hiringlake.session import (
    BALANCED_SCAN_SETTINGS,
    Scratch,
    materialize,
    scoped_settings,
    filter_unset_settings,
    text_write_settings,
)
from hiringlake.sources.bronze import Bronze, BronzeFolder
from hiringlake.sources.dated import (
    DatePartitionedTable,
    Dates,
    DateSizes,
    repartition_by_date,
    distinct_dates,
    find_large_dates,
    run_date_in,
    sorted_dates,
)
from hiringlake.sources.folder import Folder
from hiringlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def publish_dictionary(entries: DataFrame, alias_map: VersionedTable) -> None:
    """Build the alias map from dictionary entries and publish it for silver jobs to use."""
    alias_map.publish(build_alias_map(entries))


def import_records(
    records: DataFrame, bronze: BronzeFolder, label: str = "import"
) -> None:
    """Import external records into bronze unchanged, each under its own ``run_date``."""
    bronze.land_by_date(
        records.select("run_date", *schemas.BRONZE_FIELDS), label, gzip=True
    )


def build_silver(
    bronze: Bronze,
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    day: date | str | None = None,
) -> list[date | None]:
    """Run the daily job for ``day``, or a full backfill if omitted. Returns the dates written."""
    if not day:
        return backfill_silver(bronze, dictionary, silver)
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return build_silver_dates(bronze, dictionary, silver, [day])


def build_silver_dates(
    bronze: Bronze,
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    dates: Dates | None = None,
) -> list[date | None]:
    """Run the daily job for ``dates``, or for all landing dates, in one pass.

    Records are deduplicated within each date, and undated records are excluded.
    """
    dates = sorted(filter(None, bronze.dates() if dates is None else dates))
    return replace_silver_dates(
        bronze.read(dates), dictionary, silver, dates, bronze.sizes(dates)
    )


def replace_silver_dates(
    records: DataFrame,
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    dates: list[date | None],
    sizes: DateSizes | None = None,
) -> list[date | None]:
    """Overwrite the silver partitions for ``dates`` using the daily job's logic.

    ``records`` must hold all records for those dates. It may be read more than once, so materialize
    it first if it is expensive to compute. Passing ``sizes`` avoids an extra pass to measure it.
    """
    if len(dates) < 2 or dictionary.needs_shuffle:
        return _write_silver(
            deduplicate(records, WITHIN_DATE), dictionary, silver, dates
        )
    silver.replace(enrich(_deduplicate_within_dates(records, sizes), dictionary), dates)
    return _log_written_dates("silver", dates)


def backfill_silver(
    bronze: Bronze, dictionary: AliasMatcher, silver: DatePartitionedTable
) -> list[date | None]:
    """Rebuild silver from all of bronze, keeping only the first occurrence of each post."""
    dates = bronze.dates()
    return _write_silver(
        deduplicate(bronze.read(), ACROSS_DATES), dictionary, silver, dates
    )


def build_gold(
    silver: DatePartitionedTable, gold: DatePartitionedTable, dates: Dates | None = None
) -> list[date | None]:
    """Rebuild gold for ``dates``, or for all silver dates. Returns the dates written."""
    dates = silver.dates() if dates is None else sorted_dates(dates)
    gold.replace(pair_by_position(silver.read(dates)), dates)
    return _log_written_dates("gold", dates)


def build_gold_pairs(
    silver: DatePartitionedTable,
    gold_pairs: DatePartitionedTable,
    dates: Dates | None = None,
) -> list[date | None]:
    """Like :func:`build_gold`, for the table that pairs each role with the whole stack."""
    dates = silver.dates() if dates is None else sorted_dates(dates)
    gold_pairs.replace(pair_roles_with_stack(silver.read(dates)), dates)
    return _log_written_dates("gold pairs", dates)


def build_derived(
    silver: DatePartitionedTable,
    gold: DatePartitionedTable,
    gold_pairs: DatePartitionedTable | None,
    dates: Dates | None = None,
) -> None:
    """Rebuild gold after a silver change, along with ``gold_pairs`` if that table exists."""
    build_gold(silver, gold, dates)
    if gold_pairs and gold_pairs.folder.exists():
        build_gold_pairs(silver, gold_pairs, dates)


def merge_delivery(
    files: DataFrame,
    name: str,
    bronze: BronzeFolder,
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    quarantine: Folder,
) -> list[date | None]:
    """Add the delivery ``name`` to bronze, then rebuild and return the affected silver dates.

    The records must be stored in bronze: a delivered row can displace an existing post and restore
    a previously dropped duplicate, and the next daily run for that date must also see them.
    """
    delivered = materialize(read_delivery(files, quarantine / name))
    import_records(delivered, bronze, f"delivery-{name}")
    return build_silver_dates(bronze, dictionary, silver, distinct_dates(delivered))


def retag(
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    gold: DatePartitionedTable,
    gold_pairs: DatePartitionedTable | None = None,
) -> DataFrame:
    """Retag silver and gold after a dictionary change and return the affected posts.

    Each post is matched once, and only affected partitions are rewritten. Silver is written last
    so that, after an interruption, a rerun still sees the old tags and detects the same changes.

    The new tags are staged with their posts, since joining them back would shuffle all the text.
    """
    spark = silver.folder.spark
    with scoped_settings(
        spark, filter_unset_settings(spark, BALANCED_SCAN_SETTINGS)
    ), Scratch() as scratch:
        with text_write_settings(spark):
            retagged = scratch.write(retag_tech_stacks(silver.read(), dictionary))
        changes = materialize(diff_tech_stacks(retagged))
        if dates := distinct_dates(changes):
            posts = retagged.filter(run_date_in(dates))
            gold.replace(pair_by_position(posts), dates)
            if gold_pairs and gold_pairs.folder.exists():
                gold_pairs.replace(pair_roles_with_stack(posts), dates)
            silver.replace(posts, dates)
    _log_written_dates("silver and gold", dates)
    return changes


def enrich_by_date(posts: DataFrame, dictionary: AliasMatcher) -> DataFrame:
    """Convert deduplicated posts to silver rows, repartitioned by date for writing."""
    if dictionary.needs_shuffle:
        return repartition_by_date(enrich(posts, dictionary))
    # Repartition before enriching, so the shuffled rows are half the size.
    return enrich(repartition_by_date(posts), dictionary)


def _deduplicate_within_dates(records: DataFrame, sizes: DateSizes | None) -> DataFrame:
    """Deduplicate records within each date and repartition them by date for writing.

    A date that fits in one task is shuffled once and deduplicated within its partition. Larger
    dates need three shuffles: by id, by text and for the write.
    """
    records = drop_null_text(records)
    large_dates = find_large_dates(records, sizes)
    small_date_records = records.filter(~run_date_in(large_dates)).repartition(
        "run_date"
    )
    posts = deduplicate(small_date_records, WITHIN_DATE)
    if not large_dates:
        return posts
    return posts.unionByName(
        repartition_by_date(
            deduplicate(records.filter(run_date_in(large_dates)), WITHIN_DATE)
        )
    )


def _write_silver(
    posts: DataFrame,
    dictionary: AliasMatcher,
    silver: DatePartitionedTable,
    dates: list[date | None],
) -> list[date | None]:
    to_silver = enrich_by_date if len(dates) > 1 else enrich
    silver.replace(to_silver(posts, dictionary), dates)
    return _log_written_dates("silver", dates)


def _log_written_dates(table: str, dates: list[date | None]) -> list[date | None]:
    log.info("Wrote %d dates of %s: %s", len(dates), table, ", ".join(map(str, dates)))
    return dates
