"""Process erasure requests by deleting the posts of the given accounts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, zeroifnull

from hiringlake.functions.expressions import first_match
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.joins import broadcast_if_small, size_in_bytes
from hiringlake.plans.layers import build_derived, replace_silver_dates
from hiringlake.session import Scratch, row_count_settings, materialize
from hiringlake.sources.dated import Dates, distinct_dates, run_date_in
from hiringlake.sources.lake import Lake


def erase_accounts(
    authors: Sequence[str], lake: Lake, dictionary: AliasMatcher
) -> DataFrame:
    """Erase the authors' posts from bronze, silver, both gold tables and the model's replies.

    Any record sharing an id with those posts is also deleted, regardless of its author. Only the
    affected date partitions are rebuilt, using the daily job's logic. Returns ``rows_before`` and
    ``rows_after`` for each ``layer`` and ``run_date``.

    The ids to erase come from the authors' own records, so those are deleted last to let an
    interrupted run resume. Unreadable files, exported reports and streaming state are not scanned.
    """
    author_matches = coalesce(col("author").isin(list(authors)), lit(False))
    columns = (
        "file_name",
        "run_date",
        "id",
        "author",
        octet_length("text").alias("text_bytes"),
    )
    with Scratch() as scratch:
        records = scratch.write(lake.bronze.read().select(*columns))
        ids = (
            records.filter(author_matches)
            .select(col("id").alias("their_id"))
            .dropna()
            .distinct()
        )
        ids = broadcast_if_small(scratch.write(ids))
        batch_stats = _compute_batch_stats(records, ids, author_matches)
        retained = batch_stats.filter("kind = 'kept'")
        dates = distinct_dates(batch_stats.filter("kind != 'kept'"))
        with row_count_settings(lake.root.spark):
            before = materialize(_count_layer_rows(lake, batch_stats))

        id_matches = col("id") == col("their_id")

        def drop_id_only_matches(df: DataFrame) -> DataFrame:
            return df.join(ids, id_matches & ~author_matches, "left_anti")

        def drop_all_matches(df: DataFrame) -> DataFrame:
            return df.filter(~author_matches).join(ids, id_matches, "left_anti")

        if lake.replies.folder.exists():
            lake.replies.erase(ids)
        if silver_dates := [day for day in lake.silver.dates() if day in dates]:
            sizes = dict(
                retained.filter(run_date_in(silver_dates))
                .groupBy("run_date")
                .sum("bytes")
                .collect()
            )
            remaining = drop_all_matches(lake.bronze.read(silver_dates))
            replace_silver_dates(
                remaining, dictionary, lake.silver, silver_dates, sizes
            )
            build_derived(lake.silver, lake.gold, lake.gold_pairs, silver_dates)
        lake.bronze.rewrite(
            batch_stats.filter("kind = 'namesake'"), drop_id_only_matches
        )
        lake.bronze.rewrite(batch_stats.filter("kind = 'theirs'"), drop_all_matches)

    unaffected = before.filter((col("layer") != "replies") & ~run_date_in(dates))
    with row_count_settings(lake.root.spark):
        after = unaffected.union(
            _count_layer_rows(lake, retained.filter(run_date_in(dates)), dates)
        )
        combined = before.withColumnRenamed("count", "earlier").unionByName(after, True)
        return materialize(
            combined.groupBy("layer", "run_date").agg(
                zeroifnull(F.sum("earlier")).alias("rows_before"),
                zeroifnull(F.sum("count")).alias("rows_after"),
            )
        )


def _compute_batch_stats(
    records: DataFrame, ids: DataFrame, author_matches: Column
) -> DataFrame:
    """Compute the record ``count`` and ``bytes`` per batch and ``kind``.

    ``kind`` is "theirs" (author match), "namesake" (id-only match) or "kept" (no match). With at
    most three rows per batch, the result fits in one partition, which avoids downstream shuffles.
    """
    kind = first_match(
        [(author_matches, "theirs"), (col("their_id").isNotNull(), "namesake")], "kept"
    )
    size_bytes = size_in_bytes(records) + zeroifnull(F.sum("text_bytes"))
    batch_stats = (
        records.join(ids, col("id") == col("their_id"), "left")
        .groupBy("file_name", "run_date", kind.alias("kind"))
        .agg(count("*").alias("count"), size_bytes.alias("bytes"))
    )
    return materialize(batch_stats).coalesce(1)


def _count_layer_rows(
    lake: Lake, batch_stats: DataFrame, dates: Dates | None = None
) -> DataFrame:
    """Return row counts labeled by layer and date.

    Bronze counts come from ``batch_stats``, silver and gold counts are limited to ``dates``, and
    replies are reported as one total with a null date.
    """
    tables = {"silver": lake.silver, "gold": lake.gold, "gold_pairs": lake.gold_pairs}
    counts = {"bronze": batch_stats}
    for name, table in tables.items():
        if table.folder.exists():
            counts[name] = table.read(dates).groupBy("run_date").count()
    if lake.replies.folder.exists():
        total = lake.replies.read().groupBy().count()
        counts["replies"] = total.withColumn("run_date", lit(None).cast("date"))
    layer_counts = (
        df.select(lit(name).alias("layer"), "run_date", "count")
        for name, df in counts.items()
    )
    return reduce(DataFrame.union, layer_counts).filter(col("count") > 0)
