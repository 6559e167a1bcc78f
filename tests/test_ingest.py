import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest

from hiringlake.operators.catchup import get_ingested_posts
from hiringlake.operators.checkpoints import merge_checkpoints
from hiringlake.operators.job_posts import extract_archived_posts, job_posts
from hiringlake.operators.threads import filter_hiring_threads
from hiringlake.plans import ingest
from hiringlake.plans.current_posts import CurrentPosts
from tests.faults import stopped_at
from tests.samples import (
    FILLER,
    hit,
    parse_utc,
    collect_rows,
    story,
    table,
    collect_values,
)

NOON = datetime(2026, 1, 19, 12)
STORIES = [story(1, "2025-12-01T16:00:00Z"), story(2, "2026-01-02T16:00:00Z")]
HITS = [
    hit(11, 1, "2025-12-02T10:00:00"),
    hit(12, 1, "2026-01-01T10:00:00"),
    hit(21, 2, "2026-01-02T17:00:00"),
    hit(22, 2, "2026-01-04T10:00:00"),
]
FIRST, LAST = date(2025, 12, 1), date(2026, 1, 19)
EXPECTED_CATCH_UP_ROWS = [
    ("11", date(2025, 12, 3)),
    ("12", date(2026, 1, 2)),
    ("21", date(2026, 1, 3)),
    ("22", date(2026, 1, 5)),
]
FINAL_CHECKPOINTS = [("1", "2026-01-01T10:00:00"), ("2", "2026-01-04T10:00:00")]


@pytest.fixture
def stories(spark):
    return table(spark, "story_hits", STORIES)


@pytest.fixture
def daily(spark, stories, lake):
    def run(hits, run_time=NOON):
        source = hits if callable(hits) else table(spark, "comment_hits", hits)
        return ingest.ingest_latest_thread(
            stories, source, lake.bronze, lake.checkpoints, run_time
        )

    return run


@pytest.fixture
def catch_up(spark, stories, lake):
    def run(start_date, end_date, hits=HITS):
        source = table(spark, "comment_hits", hits)
        return ingest.catch_up(
            stories, source, lake.bronze, lake.checkpoints, start_date, end_date
        )

    return run


def test_word_count_thresholds_are_exclusive(spark, stories):
    hits = [hit(1, 2, "2026-01-03", body="<i></i>"), hit(2, 2, "2026-01-03", body="|")]
    posts = job_posts(
        table(spark, "comment_hits", hits), filter_hiring_threads(stories)
    )
    assert collect_values(posts, "id") == ["2"]
    children = [(count, "ann", "word " * count, 0) for count in (30, 31)] + [None]
    documents = table(
        spark, "thread_documents", [(9, parse_utc("2026-01-03"), children)]
    )
    assert collect_rows(extract_archived_posts(documents), "id", "created_at") == [
        ("31", None)
    ]


def test_daily_ingest_loads_only_posts_after_checkpoint(spark, lake, daily):
    checkpoints = [("1", "junk"), ("2", "2026-01-02T17:00:00")]
    lake.checkpoints.publish(table(spark, "thread_checkpoints", checkpoints))
    assert daily(HITS) == ingest.IngestResult("jobs_2026-01-19-12-00-00.json", 1)
    assert collect_rows(lake.bronze.read(), "id", "run_date") == [("22", NOON.date())]
    assert collect_rows(lake.checkpoints.read()) == [
        ("1", "junk"),
        ("2", "2026-01-04T10:00:00"),
    ]


def test_daily_ingest_writes_nothing_without_new_posts(lake, daily, tmp_path):
    assert not daily(HITS[:2])
    assert not lake.root.exists()
    daily(HITS)
    files_before = set(tmp_path.rglob("*"))
    assert not daily(HITS, NOON + timedelta(days=1))
    assert set(tmp_path.rglob("*")) == files_before


def test_failed_write_does_not_advance_checkpoint(lake, daily):
    with stopped_at(lake.bronze, "land"):
        daily(HITS)
    assert lake.checkpoints.version() == 0
    assert daily(HITS).posts == 2


def test_retry_with_later_run_time_creates_no_duplicates(lake, daily):
    with stopped_at(lake.checkpoints, "publish"):
        daily(HITS[:3])
    daily(HITS, NOON + timedelta(minutes=5))
    assert collect_values(lake.bronze.read(), "id") == ["21", "22"]


def test_second_run_with_same_run_time_preserves_existing_posts(lake, daily):
    daily(HITS[:3])
    daily(HITS)
    assert collect_values(lake.bronze.read(), "id") == ["21", "22"]


def test_partially_fetched_thread_is_not_ingested(lake, daily):
    text = f"Acme {FILLER}"

    def make_source(available_pages):
        def fetch(thread_id, checkpoint, page, hits_per_page):
            if page >= available_pages or hits_per_page != 1000:
                raise TimeoutError
            ids = {
                "objectID": str(page),
                "story_id": int(thread_id),
                "parent_id": int(thread_id),
            }
            comment_hit = {
                **ids,
                "comment_text": text,
                "created_at_i": checkpoint + 1 + page,
            }
            return json.dumps({"hits": [comment_hit], "nbPages": 2})

        return ingest.make_live_hit_source(fetch, lake.quarantine)

    with pytest.raises(ingest.IncompleteThreadError, match="Page 1"):
        daily(make_source(available_pages=1))
    assert lake.checkpoints.version() == 0
    assert daily(make_source(available_pages=2)).posts == 2
    assert collect_rows(lake.checkpoints.read()) == [("2", "2026-01-01T00:00:02")]


@pytest.mark.parametrize("restart", [FIRST, date(2026, 1, 4)])
@pytest.mark.parametrize("completes", [True, False])
def test_catch_up_resumes_after_completed_or_interrupted_run(
    lake, catch_up, restart, completes
):
    if completes:
        catch_up(FIRST, date(2026, 1, 3))
    else:
        with stopped_at(lake.checkpoints, "publish"):
            catch_up(FIRST, date(2026, 1, 3))
    assert catch_up(restart, LAST)
    assert collect_rows(lake.bronze.read(), "id", "run_date") == EXPECTED_CATCH_UP_ROWS
    assert collect_values(lake.bronze.read(), "file_name") == [
        f"jobs_{run_date}-00-00-00.json" for _, run_date in EXPECTED_CATCH_UP_ROWS
    ]
    assert collect_rows(lake.checkpoints.read()) == FINAL_CHECKPOINTS


def test_catch_up_after_interrupted_daily_run_ingests_each_post_once(
    lake, daily, catch_up
):
    with stopped_at(lake.checkpoints, "publish"):
        daily(HITS[:3])
    catch_up(FIRST, LAST)
    assert collect_values(lake.bronze.read(), "id") == ["11", "12", "21", "22"]


def test_daily_run_completes_interrupted_catch_up(lake, daily, catch_up):
    with stopped_at(lake.checkpoints, "publish"):
        catch_up(FIRST, LAST)
    assert daily(HITS)
    assert collect_rows(lake.bronze.read(), "id", "run_date") == EXPECTED_CATCH_UP_ROWS
    assert collect_rows(lake.checkpoints.read()) == FINAL_CHECKPOINTS


def test_catch_up_rerun_preserves_existing_batches(lake, catch_up):
    catch_up(FIRST, LAST)
    assert not catch_up(FIRST, LAST)
    catch_up(FIRST, LAST, [*HITS, hit(23, 2, "2026-01-04T11:00:00")])
    assert collect_rows(lake.bronze.read(), "id", "run_date") == [
        *EXPECTED_CATCH_UP_ROWS,
        ("23", date(2026, 1, 5)),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_single_pass_catch_up_matches_sequential_daily_runs(spark, seed):
    rng = random.Random(seed)
    start = parse_utc("2025-10-20")

    def timestamp_at(offset_hours: int) -> str:
        return (start + timedelta(hours=offset_hours)).strftime("%Y-%m-%dT%H:%M:%S")

    stories = [
        story(story_id, timestamp_at(rng.randrange(2000))) for story_id in range(1, 6)
    ]
    hits = []
    for post_id in range(rng.choice([60, 400])):
        posted_hour = 12 * rng.randrange(180)
        seen_hour = posted_hour + rng.choice([-30, 0, 1, 24, 400])
        hits.append(
            hit(
                post_id,
                rng.randint(1, 5),
                timestamp_at(posted_hour),
                timestamp_at(seen_hour),
            )
        )
    checkpoints = {
        str(story_id): timestamp_at(rng.randrange(2000)) for story_id in (1, 2)
    }

    expected = []
    state = {thread: parse_utc(ts).timestamp() for thread, ts in checkpoints.items()}
    for day in (start + timedelta(days) for days in range(92)):
        threads = [
            (created, thread)
            for thread, _, _, created in stories
            if created < f"{day:%F}"
        ]
        if threads:
            thread = max(threads)[1]
            checkpoint = state.get(
                thread, datetime(day.year, day.month, 1, tzinfo=UTC).timestamp()
            )
            new_hits = [
                h
                for h in hits
                if str(h[1]) == thread and h[7] < day and h[6] > checkpoint
            ]
            expected += [(h[0], day.date()) for h in new_hits]
            if new_hits:
                state[thread] = max(h[6] for h in new_hits)

    ingested_posts = get_ingested_posts(
        table(spark, "comment_hits", hits),
        filter_hiring_threads(table(spark, "story_hits", stories)),
        table(spark, "thread_checkpoints", checkpoints.items()),
        start.date(),
        LAST,
    )
    assert expected
    assert collect_rows(ingested_posts, "id", "run_date") == sorted(expected, key=repr)


def test_history_load_is_idempotent(spark, stories, lake):
    hits = table(spark, "comment_hits", HITS)
    for action in ("inserted", "unchanged"):
        ingest.load_history(stories, hits, lake.bronze, LAST)
        merged = ingest.advance_checkpoints(stories, hits, lake.checkpoints, LAST)
        assert collect_values(merged, "action") == [action, action]
    assert collect_values(lake.bronze.read(), "id") == ["11", "12", "21", "22"]
    assert collect_rows(lake.checkpoints.read()) == FINAL_CHECKPOINTS


def test_valid_checkpoint_never_moves_backward(spark):
    stored = table(
        spark, "thread_checkpoints", [("1", "2026-01-01 00:30:00-01:00"), ("2", "2027")]
    )
    updates = [(thread, "2026-01-01T01:00:00", 1) for thread in "12"]
    batch = table(spark, "thread_id string, checkpoint string, posts long", updates)
    merged = merge_checkpoints(stored, batch)
    assert collect_rows(merged, "thread_id", "action") == [
        ("1", "unchanged"),
        ("2", "updated"),
    ]


def test_current_posts_handles_out_of_order_and_replayed_batches(spark, stories, lake):
    def make_version(post_id, day, body):
        return hit(post_id, 2, "2026-01-03", f"2026-01-{day:02d}", body)

    newer = [make_version(1, 5, "Edited"), make_version(2, 5, None)]
    older = [
        make_version(1, 4, "First"),
        make_version(2, 4, "Deleted later"),
        make_version(3, 4, "Only"),
    ]
    posts = CurrentPosts(lake.current_posts)
    for batch in (newer, older, older):
        posts.apply(stories, table(spark, "comment_hits", batch))
    assert collect_rows(posts.read(), "id", "text") == [
        ("1", f"Edited\n{FILLER}"),
        ("3", f"Only\n{FILLER}"),
    ]
