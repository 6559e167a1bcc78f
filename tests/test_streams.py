"""Streaming tests on shuffled batches of the edge-case tables, with a restart and a batch replay.

Stories are also split into batches, so many hits arrive before their thread.
"""

import json
import os
import random
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hiringlake.plans.layers import import_records
from hiringlake.queries import streams_sql
from hiringlake.queries.inputs import Inputs
from hiringlake.session import scoped_settings
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.hits import VERSION_KEYS_SCHEMA, ThreadProgress, ingest_hits
from hiringlake.streaming.live import threads_to_gold
from hiringlake.streaming.refresh import refresh_on_arrival
from hiringlake.streaming.replies import PostsWithReplies
from hiringlake.streaming.reposts import DistinctTexts
from hiringlake.streaming.tech_windows import TechWindows
from tests import samples
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at
from tests.plans import executed_plans
from tests.samples import (
    dated_records,
    dictionary,
    hit,
    record,
    collect_rows,
    story,
    collect_values,
)

TABLES = samples.generate_edge_case_tables()
NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory) -> Path:
    return samples.write_tables(tmp_path_factory.mktemp("whole"), TABLES)


@pytest.fixture
def static(spark, whole) -> Inputs:
    return Inputs(spark, str(whole))


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes batches of a table to a directory and reads it as a stream."""

    def add_batches(table_name: str, *batch_indices: int):
        rows = random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        for batch_index in batch_indices:
            batch = samples.arrow_table(table_name, rows[batch_index::NUM_BATCHES])
            pq.write_table(batch, table_dir / f"{batch_index}.parquet")
        return Inputs(spark, str(tmp_path)).stream(table_name, files_per_batch=1)

    return add_batches


def assert_result_matches_sql(result_df, whole, sql):
    assert_matches_sql(result_df.columns, result_df.collect(), whole, sql)


def test_ingest_writes_each_version_exactly_once(lake, arrive, whole):
    def run_batch(index):
        stories_df = arrive("story_hits", index)
        hits_df = arrive("comment_hits", index)
        ingest_hits(stories_df, hits_df, lake.bronze, lake.streams)

    run_batch(0)
    with stopped_at(lake.bronze, "land_named", after=True):
        run_batch(1)
    run_batch(2)
    bronze_df = lake.bronze.read(extra=VERSION_KEYS_SCHEMA)
    assert None not in lake.bronze.dates()
    columns = ("id", "seen_at", "thread_id", "author", "text", "created_at")
    assert_result_matches_sql(
        bronze_df.select(*columns), whole, streams_sql.STREAM_INGEST_HITS
    )


def test_thread_progress_when_static_stories_table_grows(lake, static, arrive, whole):
    progress = ThreadProgress(lake.streams)
    with stopped_at(progress, "_add", after=True):
        progress.start(static.stories().limit(0), arrive("comment_hits", 0))
    with stopped_at(MergeOnReadTable, "apply", after=True):
        progress.start(static.stories(), arrive("comment_hits", 1))
    progress.start(static.stories(), arrive("comment_hits", 2))
    assert_result_matches_sql(
        progress.read(), whole, streams_sql.STREAM_THREAD_CHECKPOINTS
    )


def test_tech_windows(lake, static, arrive, whole):
    windows = TechWindows(lake.streams)
    aliases = static.dictionary()
    with stopped_at(windows, "_add", after=True):
        windows.start(arrive("story_hits", 0), arrive("comment_hits", 0), aliases)
    windows.start(arrive("story_hits", 1, 2), arrive("comment_hits", 1, 2), aliases)
    assert_result_matches_sql(windows.read(), whole, streams_sql.STREAM_TECH_WINDOWS)


def test_threads_to_gold(lake, static, arrive, whole):
    def run_batch(index):
        threads_to_gold(
            arrive("story_hits", index), arrive("comment_hits", index), aliases, lake
        )

    aliases = static.dictionary()
    run_batch(0)
    with stopped_at(lake.gold, "replace"):
        run_batch(1)
    run_batch(2)
    assert_result_matches_sql(
        lake.gold.read(), whole, streams_sql.STREAM_THREADS_TO_GOLD
    )


def test_running_pipeline_handles_late_thread_edit_and_deletion(
    spark, lake, arrive, tmp_path
):
    def process_rows(table_name, *rows):
        staged_file = tmp_path / f"sent-{len(list(tmp_path.iterdir()))}"
        pq.write_table(samples.arrow_table(table_name, rows), staged_file)
        (tmp_path / f"{table_name}.parquet" / staged_file.name).hardlink_to(staged_file)
        query.processAllAvailable()
        query.processAllAvailable()
        return [
            (job_id, day.day)
            for job_id, day in collect_rows(lake.gold.read(), "job_id", "run_date")
        ]

    streams = arrive("story_hits"), arrive("comment_hits")
    query = threads_to_gold(*streams, dictionary(spark), lake, "100 milliseconds")
    try:
        early_hits = [hit(n, 9, f"2026-01-0{n}", body=f"Go {n}") for n in (1, 2, 3)]
        assert process_rows("comment_hits", *early_hits) == []
        assert process_rows("story_hits", story(9, None)) == [
            ("1", 1),
            ("2", 2),
            ("3", 3),
        ]
        files_before = lake.gold.read([date(2026, 1, 3)]).inputFiles()
        edit = hit(1, 9, "2026-01-01", "2026-01-20", "Go")
        deletion = hit(2, 9, "2026-01-02", "2026-01-21", None)
        assert process_rows("comment_hits", edit, deletion) == [("1", 20), ("3", 3)]
    finally:
        query.stop()
    assert lake.gold.read([date(2026, 1, 3)]).inputFiles() == files_before


def test_pipeline_selects_latest_posts_without_shuffling_or_copying_text(
    spark, lake, arrive, tmp_path, event_log
):
    def run_batch(file_name, *rows):
        pq.write_table(samples.arrow_table("comment_hits", rows), hits_dir / file_name)
        threads_to_gold(stories_df, hits_df, aliases, lake)

    def make_hit(post_id, seen_day, body="Go"):
        return hit(
            post_id,
            9,
            "2026-01-01",
            f"2026-01-0{seen_day}",
            body and f"{body} {post_id}",
        )

    stories_df = arrive("story_hits")
    hits_df = arrive("comment_hits")
    aliases = dictionary(spark)
    stories_dir = tmp_path / "story_hits.parquet"
    hits_dir = tmp_path / "comment_hits.parquet"
    pq.write_table(
        samples.arrow_table("story_hits", [story(9, None)]), stories_dir / "first"
    )
    run_batch(
        "first",
        make_hit(1, 2),
        make_hit(2, 2),
        make_hit(3, 3),
        make_hit(4, 8, None),
        make_hit(5, 1),
    )
    duplicates = [make_hit(1, 2)] * 2
    edit = make_hit(2, 4)
    deletion = make_hit(3, 4, None)
    stale = make_hit(4, 2)
    null_id = (None, *make_hit(6, 1)[1:])
    null_timestamp = (*make_hit(7, 2)[:-1], None)
    files_before = lake.gold.read([date(2026, 1, 1)]).inputFiles()
    spark.sparkContext.addJobTag("second-batch")
    try:
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            run_batch(
                "second", *duplicates, edit, deletion, stale, null_id, null_timestamp
            )
    finally:
        spark.sparkContext.removeJobTag("second-batch")
    with stopped_at(PartitionedStateLog, "append", after=True):
        run_batch("third", make_hit(8, 2))
    run_batch("fourth")

    gold_rows = [
        (job_id, day.day)
        for job_id, day in collect_rows(lake.gold.read(), "job_id", "run_date")
    ]
    assert gold_rows == [("1", 2), ("2", 4), ("5", 1), ("8", 2)]
    assert lake.gold.read([date(2026, 1, 1)]).inputFiles() == files_before
    plans = [plan for _, plan in executed_plans(spark, event_log, "second-batch")]
    assert not any("SortMergeJoin" in plan for plan in plans)
    text_write_pattern = re.compile(r"Arguments: file:\S*/step-.*\btext\b")
    assert sum(bool(text_write_pattern.search(plan)) for plan in plans) == 1
    hit_scan_pattern = re.compile(r"Scan ExistingRDD.*\n.*comment_text#")
    assert sum(bool(hit_scan_pattern.search(plan)) for plan in plans) == 2


def test_distinct_texts(lake, arrive, whole):
    distinct_texts = DistinctTexts(lake.streams)
    with stopped_at(MergeOnReadTable, "apply", after=True):
        distinct_texts.start(arrive("bronze_posts", 0))
    distinct_texts.start(arrive("bronze_posts", 1, 2))
    assert_result_matches_sql(
        distinct_texts.read(), whole, streams_sql.STREAM_DEDUP_POSTS
    )


def test_posts_and_replies_join_regardless_of_arrival_order(lake, arrive, whole):
    reply_join = PostsWithReplies(lake.streams)
    reply_join.start(arrive("bronze_posts", 0), arrive("model_replies"))
    assert set(collect_values(reply_join.read(), "status")) == {"unanswered"}
    reply_join.start(arrive("bronze_posts"), arrive("model_replies", 0, 1))
    reply_join.start(arrive("bronze_posts", 1, 2), arrive("model_replies", 2))
    assert_result_matches_sql(
        reply_join.read(), whole, streams_sql.STREAM_POSTS_WITH_REPLIES
    )


def test_incremental_gold_refresh_matches_full_build(spark, lake, static, whole):
    def land_and_refresh(batch_index):
        records_df = dated_records(
            spark, *TABLES["bronze_posts"][batch_index::NUM_BATCHES]
        )
        import_records(records_df, lake.bronze, f"piece-{batch_index}")
        refresh_on_arrival(
            lake.bronze, static.dictionary, lake.silver, lake.gold, lake.streams
        )

    land_and_refresh(2)
    with stopped_at(lake.gold, "replace"):
        land_and_refresh(0)
    land_and_refresh(1)
    assert_result_matches_sql(lake.gold.read(), whole, streams_sql.REFRESH_ON_ARRIVAL)


def test_running_refresh_rewrites_only_partitions_with_new_data(spark, lake):
    unchanged_date = date(2026, 1, 5)
    cleared_date = date(2026, 1, 6)
    records = [
        record(1, "Go", unchanged_date),
        record(2, "Go", cleared_date, created="2"),
    ]
    import_records(dated_records(spark, *records), lake.bronze)
    query = refresh_on_arrival(
        lake.bronze, dictionary(spark), lake.silver, lake.gold, lake.streams, "1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_values(lake.gold.read(), "job_id") == ["1", "2"]
        files_before = lake.gold.read([unchanged_date]).inputFiles()
        # An earlier version with no technologies arrives late, in a file with an old mtime.
        late_file = Path(lake.root.path, f"jobs_{cleared_date}-late.json")
        late_file.write_text(
            json.dumps([{"id": "2", "text": "nothing", "created_at": "1"}])
        )
        os.utime(late_file, (1, 1))
        Path(lake.bronze.folder.path, late_file.name).hardlink_to(late_file)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(lake.gold.read(), "job_id") == ["1"]
    assert lake.gold.read([unchanged_date]).inputFiles() == files_before
