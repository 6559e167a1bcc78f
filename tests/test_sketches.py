"""Tests comparing sketch-based estimates with exact results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, timestamp_seconds, when

from hiringlake.analytics import sketches
from hiringlake.plans.activity import summarize_authors
from hiringlake.queries import forum, forum_sql, market, market_sql
from tests import samples
from tests.comparison import fetch_sql_rows


@pytest.fixture(scope="module", params=["supplied", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "supplied":
        return data_dir / "sf0.1"
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


def assert_last_column_close(estimated_df, exact_rows):
    estimates = {row[:-1]: row[-1] for row in estimated_df.collect()}
    assert estimates == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact_rows
    }
    assert min(estimates.values()) >= 1


def test_approx_companies_per_tech(spark, tables):
    exact = fetch_sql_rows(tables, market_sql.EXACT_COMPANIES_PER_TECH)
    assert_last_column_close(
        market.approx_companies_per_tech(spark, str(tables)), exact
    )


def test_approx_rolling_authors(spark, tables):
    exact = fetch_sql_rows(tables, forum_sql.EXACT_ROLLING_AUTHORS)
    assert_last_column_close(forum.approx_rolling_authors(spark, str(tables)), exact)


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark, lake):
    start = samples.parse_utc("2026-01-01")
    hits_df = spark.range(400_000).select(
        (col("id") % 150_000).cast("string").alias("author"),
        timestamp_seconds(col("id") * 0.864 + start.timestamp()).alias("seen_at"),
    )
    summarize_authors(
        hits_df.filter(col("seen_at") < start + timedelta(2.5)), lake.daily_authors
    )
    summarize_authors(hits_df, lake.daily_authors, since=start.date() + timedelta(2))
    summaries_df = lake.daily_authors.read()
    assert summaries_df.count() == 4
    assert summaries_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    first_day = start.date() + timedelta(1)
    count, authors = sketches.estimate_authors_between(
        summaries_df, first_day, first_day + timedelta(1)
    ).first()
    assert (count, authors) == (200_000, pytest.approx(150_000, rel=0.05))


def test_approx_arrival_delay_quantiles(spark, tables):
    exact = dict(fetch_sql_rows(tables, forum_sql.EXACT_ARRIVAL_DELAYS))
    estimated = forum.approx_arrival_delay_quantiles(spark, str(tables)).collect()
    assert {row[0]: row[1] for row in estimated} == {
        key: len(delays) for key, delays in exact.items()
    }
    for story_id, count, *values in estimated:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank for rank, delay in enumerate(exact[story_id], 1) if delay == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_frequent_roles(spark, tables):
    exact = dict(fetch_sql_rows(tables, market_sql.EXACT_ROLE_MENTIONS))
    total = sum(exact.values())
    estimated = market.approx_frequent_roles(spark, str(tables)).collect()
    frequent_roles = {role for role, count in exact.items() if count >= 0.005 * total}
    assert frequent_roles <= {row["role"] for row in estimated}
    for role, mentions, reported_total in estimated:
        assert reported_total == total
        assert exact[role] >= 0.004 * total
        assert abs(mentions - exact[role]) <= 0.001 * total


def test_frequent_roles_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 2000
    role = (
        when(bucket < 10, "at 0.5%")
        .when(bucket < 17, "at 0.35%")
        .otherwise(F.hex("id"))
    )
    posts_df = spark.range(1_000_000).select(array(role).alias("roles"))
    assert sketches.frequent_roles(posts_df).collect() == [
        ("at 0.5%", pytest.approx(5_000, abs=1_000), 1_000_000)
    ]
