import json
from datetime import date

import pytest

from hiringlake.cli import EXIT_NO_NEW_DATA, main
from hiringlake.plans.current_posts import CurrentPosts
from hiringlake.plans.layers import publish_dictionary
from hiringlake.queries import (
    ingest_sql,
    layers_sql,
    market_sql,
    reports_sql,
    streams_sql,
)
from hiringlake.sources.tables import RawTables
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows


@pytest.fixture
def tables(spark, tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("tables"), samples.generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def run(lake):
    return lambda command, *options: main(
        [command, "--lake", lake.root.path, *map(str, options)]
    )


def assert_result_matches_sql(df, tables, statement):
    assert_matches_sql(df.columns, df.collect(), tables, statement)


def test_daily_pipeline_end_to_end(spark, lake, run, tables, tmp_path, capsys):
    assert run("import", "--tables", tables) == 0
    run("silver", "--daily")
    run("gold")
    assert_result_matches_sql(lake.gold.read(), tables, layers_sql.GOLD_BUILD)
    run("analyze", "--name", "market-cube", "--output", tmp_path / "cube")
    assert_result_matches_sql(
        spark.read.parquet(str(tmp_path / "cube")), tables, market_sql.MARKET_CUBE
    )

    assert run("ingest", "--tables", tables, "--as-of", "2026-01-20T01:00+02:00") == 0
    assert (
        run("ingest", "--tables", tables, "--as-of", "2026-01-20") == EXIT_NO_NEW_DATA
    )
    run("silver", "--date", "2026-01-19")
    run("gold", "--date", "2026-01-19")
    run("sql", "--statement", "SELECT max(run_date) FROM gold")
    assert "2026-01-19" in capsys.readouterr().out

    dictionary_path = tmp_path / "aliases.json"
    dictionary_path.write_text(
        json.dumps([{"name_stack": "zamtal", "standard_name": "Zamtal"}])
    )
    run("publish-dictionary", "--file", dictionary_path)
    run("retag", "--output", tmp_path / "changes")
    assert set(samples.collect_values(lake.gold.read(), "tech")) == {"Zamtal", None}
    run("dashboard")
    assert "Zamtal" in capsys.readouterr().out
    run("dashboard", "--role", "Founder's Office Lead", "--role", "Product Manager")
    explorer = spark.read.json((lake.reports / "explorer").path)
    assert set(samples.collect_values(explorer, "role")) == {
        "Founder's Office Lead",
        "Product Manager",
    }


def test_lists_and_runs_queries(spark, tables, tmp_path, capsys):
    main(["queries"])
    assert "top_technologies: The ten technologies" in capsys.readouterr().out
    output = str(tmp_path / "top")
    main(
        [
            "query",
            "--name",
            "top_technologies",
            "--tables",
            str(tables),
            "--output",
            output,
        ]
    )
    expected = fetch_sql_rows(tables, reports_sql.TOP_TECHNOLOGIES)
    assert_same_rows(spark.read.parquet(output).collect(), expected)


def test_missing_input_reports_one_line_error(run, capsys):
    assert run("silver", "--date", "") == 1
    assert "error: No dictionary is published" in capsys.readouterr().err


def test_history_model_and_summary_commands(spark, lake, run, tables, tmp_path):
    run("import", "--tables", tables)
    run("load-history", "--tables", tables, "--day", "2026-01-19")
    run("refresh", "--boundary", "token")
    assert "C#" in samples.collect_values(lake.gold.read(), "tech")
    run("gold-pairs", "--date", "2026-01-19")
    assert lake.gold_pairs.dates() == [date(2026, 1, 19)]

    assert (
        run("train", "--tables", tables, "--target", "pay", "--test-from", "2020-01-01")
        == 1
    )
    assert (
        run("train", "--tables", tables, "--target", "pay", "--test-from", "2026-01-04")
        == 0
    )
    run("score", "--target", "pay", "--output", tmp_path / "pay")
    scored = spark.read.parquet(str(tmp_path / "pay")).dropna(subset="predicted")
    assert scored.count() == lake.silver.read().count()

    run("stream-threads", "--tables", tables, "--output", tmp_path / "threads")
    threads = spark.read.parquet(str(tmp_path / "threads"))
    assert_result_matches_sql(threads, tables, streams_sql.STREAM_THREAD_CHECKPOINTS)

    run("summarize-authors", "--tables", tables)
    run(
        "authors",
        "--first",
        "2020-01-01",
        "--last",
        "2030-01-01",
        "--output",
        tmp_path / "all",
    )
    expected = fetch_sql_rows(
        tables, "SELECT count(author), count(DISTINCT author) FROM comment_hits"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "all")).collect(), expected)


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("stream-demand", streams_sql.STREAM_TECH_WINDOWS),
        ("stream-texts", streams_sql.STREAM_DEDUP_POSTS),
        ("stream-replies", streams_sql.STREAM_POSTS_WITH_REPLIES),
    ],
    ids=["demand", "texts", "replies"],
)
def test_stream_output_matches_reference_sql(
    spark, lake, run, tables, tmp_path, command, statement
):
    publish_dictionary(
        RawTables(spark, str(tables)).read("tech_aliases"), lake.alias_map
    )
    run(command, "--tables", tables, "--output", tmp_path / "table")
    assert_result_matches_sql(
        spark.read.parquet(str(tmp_path / "table")), tables, statement
    )


def test_catch_up_stream_merge_and_upsert_ingestion(spark, lake, run, tables, tmp_path):
    publish_dictionary(
        RawTables(spark, str(tables)).read("tech_aliases"), lake.alias_map
    )
    november_args = (
        "--tables",
        tables,
        "--first",
        "2025-11-01",
        "--last",
        "2025-11-30",
    )
    assert [run("catch-up", *november_args) for _ in range(2)] == [0, EXIT_NO_NEW_DATA]
    backfill_count = lake.bronze.read().count()
    run("stream-ingest", "--tables", tables)
    stream_count = len(fetch_sql_rows(tables, streams_sql.STREAM_INGEST_HITS))

    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "jobs_2026-02-01.json").write_text(
        '[{"id": 1, "text": "Acme | SWE"}]'
    )
    run("merge-delivery", "--folder", tmp_path / "sent", "--name", "late")
    assert samples.collect_rows(lake.gold.read(), "company", "role") == [
        ("Acme", "SWE")
    ]

    run("validate", "--output", tmp_path / "faults")
    counts = samples.collect_values(
        spark.read.parquet(str(tmp_path / "faults")), "records"
    )
    assert sum(counts) == backfill_count + stream_count + 1

    run("upsert-posts", "--tables", tables)
    assert_result_matches_sql(
        CurrentPosts(lake.current_posts).read(), tables, ingest_sql.UPSERT_CURRENT_POSTS
    )


def test_first_run_does_not_require_dictionary_file(spark, lake, run, tmp_path, capsys):
    (tmp_path / "sent").mkdir()
    post = {"id": 1, "author": "ann", "text": "Acme | Sr. SWE | Oslo | Postgres on k8s"}
    (tmp_path / "sent" / "jobs_2026-02-01.json").write_text(json.dumps([post]))
    run("publish-dictionary")
    run("uploads", "--folder", tmp_path / "sent")
    assert samples.collect_values(lake.gold.read(), "tech") == [
        "Kubernetes",
        "PostgreSQL",
    ]

    # Synthetic model reply.
    reply = (1, "1", samples.parse_utc("2026-02-01"), '{"location": "Oslo"}', None)
    lake.replies.append(samples.table(spark, "model_replies", [reply]))
    run("extract", "--url", "https://model.example", "--model", "unused")
    assert lake.replies.read().count() == 1
    run("analyze-replies", "--name", "places")
    assert "oslo" in capsys.readouterr().out
