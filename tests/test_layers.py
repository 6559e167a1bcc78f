import json
import random
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, md5, size

from hiringlake.operators.gold import pair_by_position, pair_roles_with_stack
from hiringlake.operators.silver import (
    ACROSS_DATES,
    deduplicate,
    deduplicate_across_dates,
    with_extracted_fields,
)
from hiringlake.plans import layers
from hiringlake.plans.dashboard import dashboard, run_dashboard_pipeline
from hiringlake.plans.scans import validate_records
from hiringlake.sources.array_files import read_files
from hiringlake.sources.bronze import BronzeTable
from tests.faults import stopped_at
from tests.samples import (
    ALIASES,
    dated_records,
    dictionary,
    hit,
    record,
    collect_rows,
    story,
    table,
    collect_values,
)

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
RECORDS = [
    record(1, "Acme | Founder's Lead | SWE\nGo, React, Postgres", MONDAY),
    record(2, "Beta | SWE\nRust", TUESDAY),
    record(3, "Acme | Founder's Lead | SWE\nGo, React, Postgres", TUESDAY),
    record(4, "Undated | SWE", "manual"),
]


def list_partition_files(layer, run_date) -> set[Path]:
    return set(Path(layer.folder.path, f"run_date={run_date}").iterdir())


@pytest.fixture
def built(spark, lake):
    layers.import_records(dated_records(spark, *RECORDS), lake.bronze)
    layers.build_silver_dates(lake.bronze, dictionary(spark), lake.silver)
    layers.build_gold(lake.silver, lake.gold)
    return lake


def test_deduplicates_by_id_then_text_regardless_of_row_order(spark):
    pairs = [
        (1, None),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "A"),
        (None, ""),
        (None, "c"),
        (4, "b"),
    ]
    records = [
        record(*pair, MONDAY, created=str(index)) for index, pair in enumerate(pairs)
    ]
    records.append(record(3, "0 has no time and so comes last", MONDAY))
    for partitions in (1, 5):
        random.Random(partitions).shuffle(records)
        posts = deduplicate(
            dated_records(spark, *records).repartition(partitions), ACROSS_DATES
        )
        assert collect_rows(posts, "id", "text") == [
            ("1", "a"),
            ("3", "A"),
            ("4", "b"),
            (None, ""),
        ]
        assert collect_rows(deduplicate(posts, ACROSS_DATES)) == collect_rows(posts)


def test_deduplication_keeps_distinct_texts_on_hash_collision(spark):
    texts = spark.range(300_000).select(md5(col("id").cast("string")).alias("text"))
    by_hash = texts.groupBy(F.hash("text")).agg(collect_list("text").alias("texts"))
    colliding_texts = by_hash.filter(size("texts") == 2).first()["texts"]
    records = [
        record(post_id, text, MONDAY) for post_id, text in enumerate(colliding_texts, 1)
    ]
    keys = collect_values(
        with_extracted_fields(deduplicate(dated_records(spark, *records), ())),
        "comment_key",
    )
    assert len(keys) == 2 and keys[0] == keys[1]


def test_roles_and_technologies_are_paired(spark):
    rows = [
        ("1", ["A", "A"], list("xyz")),
        ("2", ["A"], None),
        ("3", None, ["x"]),
        ("4", [], []),
    ]
    posts = table(
        spark, "id string, roles array<string>, tech_stack array<string>", rows
    )
    unused_columns = ("run_date", "company", "location", "seniority", "text_clean")
    posts = posts.withColumns(dict.fromkeys(unused_columns, lit(None)))
    null_padded_rows = [("2", "A", None), ("3", None, "x")]
    assert collect_rows(pair_by_position(posts), "job_id", "role", "tech") == [
        *[("1", "A", "x"), ("1", "A", "y"), ("1", None, "z")],
        *null_padded_rows,
    ]
    assert collect_rows(pair_roles_with_stack(posts), "job_id", "role", "tech") == [
        *[("1", "A", tech) for tech in "xyz"],
        *null_padded_rows,
        ("4", None, None),
    ]


@pytest.mark.parametrize("no_day", [None, ""])
def test_build_silver_backfills_when_no_date_is_given(spark, built, no_day):
    dates = layers.build_silver(built.bronze, dictionary(spark), built.silver, no_day)
    assert dates == [MONDAY, TUESDAY, None]
    assert collect_rows(built.silver.read(), "id", "run_date", "tech_stack") == [
        ("1", MONDAY, ["Go", "PostgreSQL", "React"]),
        ("2", TUESDAY, []),
        ("4", None, []),
    ]


def test_empty_input_overwrites_only_target_partition(spark, built):
    before = list_partition_files(built.silver, MONDAY), list_partition_files(
        built.gold, MONDAY
    )
    monday_bronze = BronzeTable(dated_records(spark, RECORDS[0]))
    assert layers.build_silver(
        monday_bronze, dictionary(spark), built.silver, "2026-01-06"
    ) == [TUESDAY]
    layers.build_gold(built.silver, built.gold, [TUESDAY])
    assert collect_values(built.silver.read(), "id") == ["1"]
    assert collect_values(built.gold.read(), "job_id") == ["1"] * 3
    assert (
        list_partition_files(built.silver, MONDAY),
        list_partition_files(built.gold, MONDAY),
    ) == before


def test_daily_job_reads_only_files_for_its_run_date(spark, built):
    (batch_dir,) = Path(built.bronze.folder.path).glob(f"*{TUESDAY}*")
    (batch_dir / "part-9.json").write_text("made up to be unreadable")
    layers.build_silver(built.bronze, dictionary(spark), built.silver, MONDAY)
    with pytest.raises(Exception, match="part-9.json"):
        layers.build_silver(built.bronze, dictionary(spark), built.silver, TUESDAY)
    assert collect_values(built.silver.read(), "id") == ["1", "2", "3"]


def test_gold_fails_without_silver(lake):
    with pytest.raises(FileNotFoundError):
        layers.build_gold(lake.silver, lake.gold)


def test_late_delivery_can_restore_record_dropped_as_duplicate(
    spark, lake, folder, tmp_path
):
    existing = [
        record(1, "a", MONDAY, "2"),
        record(2, "a", MONDAY, "3"),
        record(3, "c", TUESDAY),
    ]
    layers.import_records(dated_records(spark, *existing), lake.bronze)
    layers.build_silver_dates(lake.bronze, dictionary(spark), lake.silver)
    tuesday_files = list_partition_files(lake.silver, TUESDAY)
    delivery_dir = tmp_path / "sent" / "from 100%+"
    delivery_dir.mkdir(parents=True)
    earlier_edit = {"id": 1, "text": "b", "created_at": "1"}
    (delivery_dir / f"jobs_{MONDAY}.json").write_text(json.dumps([earlier_edit]))
    (delivery_dir / f"jobs_{TUESDAY}-cut.json").write_text(
        '[{"id": 7, "text": "x"}, {"id"'
    )
    (delivery_dir / f"jobs_{TUESDAY}-empty.json").touch()
    (delivery_dir / f"jobs_{TUESDAY}.json.tmp").write_text("[{}]")

    for _ in range(2):
        files = read_files(folder / "sent")
        affected_dates = layers.merge_delivery(
            files, "late", lake.bronze, dictionary(spark), lake.silver, lake.quarantine
        )
        assert affected_dates == [MONDAY]
        assert collect_rows(lake.silver.read(), "id", "text") == [
            ("1", "b"),
            ("2", "a"),
            ("3", "c"),
        ]
    assert lake.bronze.read().count() == 4
    assert list_partition_files(lake.silver, TUESDAY) == tuesday_files
    quarantined = spark.read.json((lake.quarantine / "late" / "unreadable_files").path)
    assert collect_values(quarantined, "file_path") == [
        f"file:{delivery_dir}/jobs_{TUESDAY}-{suffix}.json"
        for suffix in ("cut", "empty")
    ]


def test_retag_rewrites_only_affected_partitions_after_interruption(
    spark, built, either_size
):
    extended_aliases = dictionary(spark, ALIASES | {"rust": "Rust"})
    before = list_partition_files(built.silver, MONDAY), list_partition_files(
        built.gold, MONDAY
    )
    layers.build_gold_pairs(built.silver, built.gold_pairs)
    target_layers = built.silver, built.gold, built.gold_pairs
    with stopped_at(built.silver, "replace"):
        layers.retag(extended_aliases, *target_layers)
    with mock.patch.object(
        extended_aliases, "tag", wraps=extended_aliases.tag
    ) as tag_spy:
        changes = layers.retag(extended_aliases, *target_layers)
    assert tag_spy.call_count == 1
    assert collect_rows(changes) == [(TUESDAY, "2", ["Rust"], ["Rust"], [])]
    assert (
        list_partition_files(built.silver, MONDAY),
        list_partition_files(built.gold, MONDAY),
    ) == before

    retagged = [collect_rows(layer.read()) for layer in target_layers]
    layers.build_silver_dates(built.bronze, extended_aliases, built.silver)
    layers.build_derived(*target_layers)
    assert [collect_rows(layer.read()) for layer in target_layers] == retagged


def test_deduplicates_ids_and_texts_across_dates(spark):
    posts = [record(1, "a", MONDAY), record(2, "a", TUESDAY), record(1, "b", TUESDAY)]
    assert collect_rows(
        deduplicate_across_dates(dated_records(spark, *posts)), "id", "text"
    ) == [("1", "a")]


def test_dashboard_treats_role_filters_as_literals(built):
    page = dashboard(built.gold, ["Founder's Lead", "swe", "') OR ('1'='1"]).export(
        built.reports
    )
    assert collect_values(page.roles, "role") == ["Founder's Lead", "SWE"]
    assert collect_rows(page.panels) == [
        ("seniority", 1, "Lead", 2),
        ("technologies", 1, "Go", 2),
    ]
    assert collect_rows(page.explorer, "position", "run_date") == [
        (1, TUESDAY),
        (2, MONDAY),
    ]
    assert dashboard(built.gold).explorer.count() == 7


@pytest.mark.parametrize(
    ("store", "step"), [("checkpoints", "publish"), ("gold", "replace")]
)
def test_dashboard_pipeline_recovers_from_interruption(spark, lake, store, step):
    stories = table(spark, "story_hits", [story(1, "2026-01-02T16:00:00Z")])
    hits = table(
        spark,
        "comment_hits",
        [hit(5, 1, "2026-01-04T10:00:00", body="A | SWE | Go")] * 2,
    )

    def run():
        return run_dashboard_pipeline(
            stories, hits, dictionary(spark), lake, MONDAY, TUESDAY
        )

    with stopped_at(getattr(lake, store), step):
        run()
    assert collect_rows(run().panels) == [
        ("seniority", 1, "Mid", 1),
        ("technologies", 1, "Go", 1),
    ]
    before_rerun = list_partition_files(lake.silver, MONDAY), list_partition_files(
        lake.gold, MONDAY
    )
    run()
    assert (
        list_partition_files(lake.silver, MONDAY),
        list_partition_files(lake.gold, MONDAY),
    ) == before_rerun


def test_validation_outputs_one_row_per_record_with_all_errors(spark, folder):
    valid = record(1, "word " * 51, MONDAY)
    records = dated_records(
        spark, valid, valid, record(None, "word " * 50, MONDAY, "yesterday")
    )
    counts = validate_records(records, folder)
    assert collect_rows(counts) == [(valid[-1], MONDAY, 3, 1, 0, 1, 1, 2)]
    assert collect_rows(
        spark.read.parquet((folder / "checked_records").path), "verdict", "faults"
    ) == [
        ("quarantine", ["no_id", "short_text", "bad_time"]),
        *[("valid", [])] * 2,
    ]
