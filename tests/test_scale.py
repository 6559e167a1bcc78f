"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    spark_partition_id,
    when,
)

from hiringlake.operators.joins import BROADCAST_BYTES_KEY, fits_broadcast, look_up
from hiringlake.operators.ranking import number_rows
from hiringlake.operators.silver import WITHIN_DATE, deduplicate, enrich
from hiringlake.plans import layers
from hiringlake.plans.dashboard import run_dashboard_pipeline
from hiringlake.plans.erasure import erase_accounts
from hiringlake.queries.catalog import QUERIES
from hiringlake.queries.inputs import Inputs
from hiringlake.session import scoped_settings
from hiringlake.sources.dated import repartition_by_date, find_large_dates
from tests.plans import executed_plans
from tests.samples import (
    ALIASES,
    dated_records,
    dictionary,
    hit,
    record,
    collect_rows,
    story,
    table,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
DAYS = [date(2026, 1, 5), date(2026, 1, 6)]


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            if isinstance(query, str):
                query = QUERIES[query](spark, str(data_dir / "sf0.001"))
            query.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, event_log, request):
    """Provide a function that runs a job and returns its executed plans."""

    def capture_plans(job) -> list[str]:
        spark.sparkContext.addJobTag(request.node.name)
        try:
            job()
        finally:
            spark.sparkContext.removeJobTag(request.node.name)
        return [plan for _, plan in executed_plans(spark, event_log, request.node.name)]

    return capture_plans


@pytest.fixture
def text_steps(plans_run_by):
    """Provide a function that runs a job and counts, by type, the operators consuming post text."""

    def count_operators(job) -> Counter:
        pattern = r"\(\d+\) (\w+).*\nInput .*\b(?:text|text_clean|description|json)#"
        return Counter(
            name for plan in plans_run_by(job) for name in re.findall(pattern, plan)
        )

    return count_operators


def count_scans(plans: list[str]) -> Counter:
    return Counter(
        source for plan in plans for source in re.findall(r"\(\d+\) Scan (\w+)", plan)
    )


def test_erasure_avoids_extra_scans_for_counts_and_sizes(spark, lake, plans_run_by):
    records_df = dated_records(
        spark, *(record(n, f"Go {n}", DAYS[n % 2]) for n in range(1, 7))
    )
    layers.import_records(records_df.withColumn("author", col("id")), lake.bronze)
    layers.build_silver_dates(lake.bronze, dictionary(spark), lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    plans = plans_run_by(lambda: erase_accounts(["1", "2"], lake, dictionary(spark)))
    assert (count_scans(plans)["json"], count_scans(plans)["text"]) == (2, 1)
    (rewrite_plan,) = (plan for plan in plans if "Scan text" in plan)
    assert f"Arguments: file:{lake.bronze.folder.path}," in rewrite_plan
    assert sum(plan.count("PushedAggregation: [COUNT(*)]") for plan in plans) == 4


def test_erasure_shuffles_text_once_and_compresses_output(spark, lake, text_steps):
    records_df = dated_records(
        spark, *(record(n, f"Go {n}", DAYS[n % 2]) for n in range(1, 7))
    )
    layers.import_records(records_df.withColumn("author", col("id")), lake.bronze)
    assert all(file.endswith(".gz") for file in lake.bronze.read().inputFiles())
    layers.build_silver_dates(lake.bronze, dictionary(spark), lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    operators = text_steps(lambda: erase_accounts(["1", "2"], lake, dictionary(spark)))
    assert operators["Exchange"] == 1
    for layer, codec in (
        (lake.bronze, ".gz"),
        (lake.silver, ".zstd"),
        (lake.gold, ".zstd"),
    ):
        assert [codec in file for file in layer.read().inputFiles()] == [True, True]
        assert layer.read().count() == 4


def test_dashboard_pipeline_computes_runs_once_and_parses_bronze_once(
    spark, lake, plans_run_by
):
    stories_df = table(spark, "story_hits", [story(1, "2026-01-02T16:00:00Z")])
    posts = [hit(day, 1, f"2026-01-0{day}T10:00:00", body="Go") for day in (4, 5)]
    edge_cases = [hit(6, 1, "2026-01-04T11:00:00", body=None), (None, *posts[1][1:])]
    hits_df = table(spark, "comment_hits", [*posts, *posts, *edge_cases])
    plans = plans_run_by(
        lambda: run_dashboard_pipeline(
            stories_df, hits_df, dictionary(spark), lake, *DAYS
        )
    )
    assert lake.bronze.read().count() == 5
    assert collect_rows(lake.gold.read(), "job_id", "run_date") == [
        ("4", DAYS[0]),
        ("5", DAYS[1]),
    ]
    assert (
        sum("max(posted_epoch" in plan for plan in plans),
        count_scans(plans)["json"],
    ) == (1, 1)


def test_large_dates_are_detected_from_file_sizes_unless_compressed(spark, lake):
    large_date_rows = [record(n, f"Go {n}", DAYS[0]) for n in range(1, 100)]
    records_df = dated_records(spark, *large_date_rows, record(None, None, DAYS[1]))
    assert lake.bronze.sizes(DAYS) == {}
    lake.bronze.land_by_date(records_df, "plain")
    with mock.patch("hiringlake.sources.dated._MAX_TASK_BYTES", 2_000):
        assert find_large_dates(records_df, lake.bronze.sizes(DAYS)) == DAYS[:1]
    layers.import_records(dated_records(spark, *large_date_rows), lake.bronze)
    assert lake.bronze.sizes(DAYS) is None
    assert list(lake.bronze.sizes(DAYS[1:])) == DAYS[1:]


def test_gold_write_does_not_sort_text(spark, lake, text_steps):
    records_df = dated_records(spark, *(record(1, "Go, React", day) for day in DAYS))
    layers.replace_silver_dates(records_df, dictionary(spark), lake.silver, DAYS)
    operators = text_steps(lambda: layers.build_gold(lake.silver, lake.gold))
    assert (operators["WriteFiles"], operators["Sort"]) == (1, 0)


def test_retagging_does_not_shuffle_text_even_without_broadcast(
    spark, lake, text_steps
):
    records_df = dated_records(spark, *(record(1, "Go, Rust", day) for day in DAYS))
    layers.replace_silver_dates(records_df, dictionary(spark), lake.silver, DAYS)
    extended_dictionary = dictionary(spark, ALIASES | {"rust": "Rust"})
    no_broadcast = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, no_broadcast):
        operators = text_steps(
            lambda: layers.retag(extended_dictionary, lake.silver, lake.gold)
        )
    assert (operators["WriteFiles"], operators["Exchange"], operators["Sort"]) == (
        3,
        0,
        0,
    )
    assert collect_rows(lake.silver.read(), "tech_stack") == [(["Go", "Rust"],)] * 2


def test_silver_output_is_unchanged_when_date_exceeds_task_size_limit(spark, lake):
    large_date_rows = [
        record(n % 150 + 1, f"Go {n % 70}", DAYS[0], str(n % 7)) for n in range(300)
    ]
    small_date_rows = [
        record(*pair, DAYS[1])
        for pair in ((1, "Go 1"), (1, "b"), (2, "Go 1"), (None, "c"))
    ]
    records_df = dated_records(spark, *large_date_rows, *small_date_rows)
    with mock.patch("hiringlake.sources.dated._MAX_TASK_BYTES", 2_000):
        assert find_large_dates(records_df) == DAYS[:1]
        layers.replace_silver_dates(records_df, dictionary(spark), lake.silver, DAYS)
    expected_df = enrich(deduplicate(records_df, WITHIN_DATE), dictionary(spark))
    assert collect_rows(lake.silver.read()) == collect_rows(expected_df)


def test_silver_shuffles_only_to_deduplicate_with_partial_aggregation(inputs, plan_of):
    plan = plan_of(inputs.daily_posts(tagged=True))
    assert plan.count("Exchange") == plan.count("partial_min") == 2


def test_top_technologies_tokenizes_once_and_prunes_unused_fields(plan_of):
    plan = plan_of("top_technologies")
    assert plan.count("regexp_extract_all") == 1
    assert (
        "Contains(text_clean#" in plan
    ), "the text must not be lower-cased once per candidate"
    assert "TakeOrderedAndProject" in plan
    assert "hybrid" not in plan and "devrel" not in plan


def test_bodies_are_cleaned_once_after_thread_join(inputs, plan_of):
    plan = plan_of(inputs.job_posts())
    assert plan.count("script|style") == 1
    assert plan.index("script|style") < plan.index("Join")


@pytest.mark.parametrize(
    "name", ["approx_arrival_delay_quantiles", "top_level_comments"]
)
def test_unused_text_columns_are_pruned_from_scans(plan_of, name):
    assert not any(
        "text" in schema for schema in re.findall("ReadSchema: .*", plan_of(name))
    )


def test_date_filter_is_pushed_down_to_bronze_scan(inputs, plan_of):
    plan = plan_of(inputs.bronze().read([date(2026, 1, 3)]))
    assert "StringStartsWith(file_name,jobs_2026-01-03)" in plan


def test_top_n_per_group_applies_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_tech_per_role"))


def test_broadcast_decision_uses_measured_bytes(spark):
    with scoped_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(100))
        assert not fits_broadcast(table(spark, "text string", [("x" * 1000,), (None,)]))
        assert not fits_broadcast(
            table(spark, "texts array<string>", [(["x" * 1000],)])
        )


def test_skewed_join_key_is_distributed_across_partitions(spark, nothing_fits):
    join_key = when(col("id") < 9_000, 0).when(col("id") < 9_990, col("id"))
    skewed_df = spark.range(10_000).withColumn("key", join_key)
    lookup_df = spark.range(9_500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = look_up(skewed_df, lookup_df, "key", ["id"], "left")
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) < 4_500
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_repartition_splits_skewed_date_without_fragmenting_small_dates(spark):
    is_duplicate = col("id") % 2 == 0
    day = date_from_unix_date(
        when(is_duplicate, 50).otherwise(col("id") % 100).cast("int")
    )
    posts_df = spark.range(0, 40_000, 1, 16).select(
        day.alias("run_date"), when(is_duplicate, 0).otherwise(col("id")).alias("id")
    )
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        files = (
            repartition_by_date(posts_df)
            .groupBy(spark_partition_id(), "run_date")
            .count()
            .collect()
        )
    assert len(files) <= 51 + 8
    assert max(file["count"] for file in files) < 10_000


def test_rows_are_numbered_across_many_partitions(spark):
    df = spark.range(5_000).select((col("id") * 7919 % 1000).alias("value"))
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(df, [desc("value")])
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert sorted(numbered_df.collect()) == [
        (i + 1, 999 - i // 5) for i in range(5_000)
    ]
