"""Test that upload, model backlog and erasure jobs recover when interrupted and rerun."""

import json
import os
import time
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from hiringlake.plans import layers
from hiringlake.plans.erasure import erase_accounts
from hiringlake.plans.model_extraction import process_backlog
from hiringlake.sources.lake import Lake
from hiringlake.sources.model import LiveModel
from hiringlake.streaming.refresh import refresh_on_arrival, unreadable_files
from hiringlake.streaming.uploads import UploadProcessor
from tests.faults import stopped_at
from tests.samples import dictionary, parse_utc, collect_rows, table, collect_values

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
FRIDAY = date(2026, 1, 9)


def build_json_array(*ids: int, author: str = "ann") -> str:
    return json.dumps(
        [{"id": n, "author": author, "text": f"Go {n}", "own": [n]} for n in ids]
    )


def test_truncated_file_is_quarantined_until_complete(spark, lake):
    def refresh():
        refresh_args = (
            lake.bronze,
            dictionary(spark),
            lake.silver,
            lake.gold,
            lake.streams,
        )
        refresh_on_arrival(*refresh_args, gold_pairs=lake.gold_pairs)
        return collect_values(unreadable_files(lake.streams).read(), "run_date")

    lake.bronze.folder.create()
    lake.gold_pairs.folder.create()
    file = Path(lake.bronze.folder.path, f"jobs_{MONDAY}.json")
    file.write_text(build_json_array(1)[:-4])
    assert refresh() == [MONDAY] and lake.gold.read().isEmpty()
    file.write_text(build_json_array(1))
    assert refresh() == []
    for derived_layer in (lake.gold, lake.gold_pairs):
        assert collect_values(derived_layer.read(), "job_id") == ["1"]


def test_latest_upload_replaces_earlier_uploads_to_same_path(
    spark, lake, folder, tmp_path
):
    def upload(day, content, mtime):
        file = tmp_path / "in box" / f"jobs_{day}.json"
        file.write_text(content)
        os.utime(file, (mtime, mtime))

    (inbox := folder / "in box").create()
    processor = UploadProcessor(lake, dictionary(spark))
    for day, content in (
        (MONDAY, ""),
        (TUESDAY, build_json_array(2, 3)),
        (FRIDAY, build_json_array(4)),
    ):
        upload(day, content, 2_000)
    processor.poll(inbox)
    assert collect_values(processor.quarantine(), "content") == [""]
    friday_files = lake.gold.read([FRIDAY]).inputFiles()

    upload(MONDAY, build_json_array(1, 1), 3_000)
    upload(TUESDAY, build_json_array(2, 3)[:-1], 1_000)
    with stopped_at(lake.gold, "replace"):
        processor.poll(inbox)
    query = processor.watch(inbox, "1 hour")
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    assert collect_rows(processor.ledger().drop("file_path")) == [
        (MONDAY, "loaded", 2, 1, 1),
        (TUESDAY, "quarantined", 0, 0, 0),
        (FRIDAY, "loaded", 1, 1, 1),
    ]
    assert collect_values(lake.gold.read(), "job_id") == ["1", "4"]
    assert lake.gold.read([FRIDAY]).inputFiles() == friday_files


def test_backlog_rerun_does_not_resend_completed_requests(spark, lake, tmp_path):
    call_log = tmp_path / "asked"

    # Stub model that always times out for "down" and times out on the first attempt for "flaky".
    def send(request):
        prompt, text = (
            message["content"] for message in json.loads(request)["messages"]
        )
        with call_log.open("a") as log:
            log.write(f"{text}\n")
        if text == "down" or (
            text == "flaky" and call_log.read_text().count(text) == 1
        ):
            raise TimeoutError
        return json.dumps({"company": prompt})

    post_ids = ("answered", "failed", "new", "flaky", "down")
    posts = table(
        spark, "id string, text string", [*zip(post_ids, post_ids), (None, "no id")]
    )
    existing_replies = [
        (7, "answered", parse_utc("2025-01-01"), "?", None),
        (9, "failed", parse_utc("2025-02-01"), None, "x"),
    ]
    lake.replies.append(table(spark, "model_replies", existing_replies))
    with stopped_at(lake.replies, "append", after=True):
        process_backlog(posts, LiveModel(send), lake.replies, "Own", wave_size=2)
    process_backlog(posts, LiveModel(send), lake.replies, "Own")
    rerun_result = process_backlog(posts, LiveModel(send), lake.replies, "Own")

    assert sorted(call_log.read_text().split()) == [
        "down",
        "down",
        "failed",
        "flaky",
        "flaky",
        "new",
    ]
    assert collect_rows(
        rerun_result, "id", "stored_before", "asked", "status", "company"
    ) == [
        ("answered", 1, 0, "not_json", None),
        ("down", 2, 0, "failed", None),
        ("failed", 2, 0, "ok", "Own"),
        ("flaky", 2, 0, "ok", "Own"),
        ("new", 1, 0, "ok", "Own"),
    ]
    assert sorted(collect_values(lake.replies.read(), "request_id")) == [
        7,
        *range(9, 16),
    ]


@pytest.mark.parametrize("layer, step", [("silver", "replace"), ("bronze", "rewrite")])
def test_interrupted_erasure_deletes_all_copies_on_rerun(spark, lake, layer, step):
    def write_bronze(day, *records):
        df = table(
            spark, "id string, author string, text string, thread_id string", records
        )
        lake.bronze.land(df, f"jobs_{day}-landed.json")

    write_bronze(
        MONDAY,
        ("1", "gone", "Go", "t"),
        ("2", "ann", "Go", "t"),
        (None, "gone", "R", "t"),
    )
    write_bronze(TUESDAY, ("1", None, "Go edited", "t"))
    write_bronze(FRIDAY, (None, None, "Go on", "t"))
    external_file = Path(lake.bronze.folder.path, f"jobs_{MONDAY}-a.json")
    external_file.write_text(build_json_array(1, 5))
    Path(lake.bronze.folder.path, f"jobs_{MONDAY}-b.json").write_text(
        build_json_array(6, author="gone")[1:-1]
    )
    layers.build_silver_dates(lake.bronze, dictionary(spark), lake.silver)
    lake.gold_pairs.folder.create()
    layers.build_derived(lake.silver, lake.gold, lake.gold_pairs)
    post_by_request = {1: "1", 2: "2", 3: None}
    replies = [
        (n, post, parse_utc(f"2025-0{n}-01"), "", None)
        for n, post in post_by_request.items()
    ]
    lake.replies.append(table(spark, "model_replies", replies))
    friday_files = [
        store.read([FRIDAY]).inputFiles() for store in (lake.bronze, lake.gold)
    ]

    with stopped_at(getattr(lake, layer), step, after=True):
        erase_accounts(["gone"], lake, dictionary(spark))
    report = erase_accounts(["gone"], lake, dictionary(spark))

    expected_rows = [("2", "t"), ("5", None), (None, "t")]
    assert (
        collect_rows(lake.bronze.read(extra="thread_id string"), "id", "thread_id")
        == expected_rows
    )
    assert json.loads(external_file.read_text())[0]["own"] == [5]
    for derived_layer in (lake.gold, lake.gold_pairs):
        assert collect_values(derived_layer.read(), "job_id") == ["2", "5", None]
    assert collect_values(lake.replies.read(), "request_id") == [2, 3]
    assert collect_values(report.filter("layer = 'bronze'"), "rows_after")[-2:] == [
        1,
        2,
    ]
    assert friday_files == [
        store.read([FRIDAY]).inputFiles() for store in (lake.bronze, lake.gold)
    ]


def test_erasure_report_matches_stored_row_counts(spark, folder, either_size):
    def count_stored_rows() -> Counter:
        layer_names = ("bronze", "silver", "gold", "gold_pairs")
        run_dates = {
            name: collect_values(getattr(lake, name).read(), "run_date")
            for name in layer_names
        }
        run_dates["replies"] = [None] * lake.replies.read().count()
        return Counter(
            (name, run_date) for name in run_dates for run_date in run_dates[name]
        )

    lake = Lake(spark, (folder / "odd [name] 100%").path)
    aliases = dictionary(spark)
    batches = {
        f"jobs_{MONDAY}T10:00.json": [("1", "gone", "Go"), ("2", "ann", "Go, R")] * 2,
        f"jobs_{MONDAY}-b.json": [
            (None, "gone", None),
            (None, None, "R"),
            ("1", "ann", ""),
        ],
        f"jobs_{TUESDAY}.json": [("1", None, "Go edited")],
        f"jobs_{FRIDAY}.json": [("3", "Gone", None), ("4", "ann", "Go")],
        "undated.json": [("5", "gone", "C"), ("6", "ann", "C")],
    }
    records = [
        (*record, file_name) for file_name, batch in batches.items() for record in batch
    ]
    schema = "id string, author string, text string, file_name string"
    lake.bronze.land_named(table(spark, schema, records))
    layers.backfill_silver(lake.bronze, aliases, lake.silver)
    lake.gold_pairs.folder.create()
    layers.build_derived(lake.silver, lake.gold, lake.gold_pairs)
    lake.replies.append(table(spark, "model_replies", [(1, "1", None, "", None)] * 2))

    for _ in range(2):
        before = count_stored_rows()
        report = erase_accounts(["gone"], lake, aliases)
        after = count_stored_rows()
        expected = [(*key, before[key], after[key]) for key in before | after]
        assert collect_rows(report) == sorted(expected, key=repr)
    assert before == after and lake.replies.read().isEmpty()
    assert collect_values(lake.bronze.read(), "id") == ["2", "2", "3", "4", "6", None]
