"""Test the model and search clients against mock services, without network access."""

import io
import json
import uuid
from unittest import mock

import pytest

from hiringlake.operators.replies import parse_replies
from hiringlake.operators.threads import HIRING_ACCOUNT, HIRING_TITLE
from hiringlake.plans.model_extraction import extract_with_model
from hiringlake.plans.scans import read_search_hits, read_thread_pages
from hiringlake.sources.model import LiveModel, chat_endpoint
from hiringlake.sources.search_service import fetch_pages, http_pages, http_stories
from tests.samples import parse_utc, collect_rows, table


def mock_urlopen(body: str):
    return mock.patch("urllib.request.urlopen", return_value=io.BytesIO(body.encode()))


def test_parse_replies_validates_schema(spark):
    # Synthetic model replies.
    cases = {
        ' {"roles": ["A", "A"], "company": "5", "x": {"k": 1, "k": 2}}\n': (
            "ok",
            ["A", "A"],
            "5",
        ),
        '{"r\\u006fles": ["_\\"\\\\", ""], "_company": 5}': ("ok", ['_"\\', ""], None),
        '{"Roles": 5, "tech_stack": null}': ("ok", [], None),
        '{"roles": 5, "roles": ["B"], "company": "x", "company": null}': (
            "ok",
            ["B"],
            None,
        ),
        '{"roles": [{"k": 1, "k": 2}], "roles": ["\\u00e9"]}': ("ok", ["é"], None),
        None: ("failed", None, None),
    }
    for reply in (
        "",
        "[{}]",
        "{} Done.",
        "Here: {}",
        "```\n{}\n```",
        "{'roles': []}",
        '{"a": 1',
    ):
        cases[reply] = ("not_json", None, None)
    for value in (
        '"A"',
        '"[\\"A\\"]"',
        "[1]",
        '["A", null]',
        "[null]",
        "{}",
        '[{"k": 1, "k": 2}]',
    ):
        cases[f'{{"roles": {value}}}'] = ("bad_schema", None, None)
    for value in ("5", "true", '["Acme"]', "1e999"):
        cases[f'{{"company": {value}}}'] = ("bad_schema", None, None)
    replies = table(
        spark, "raw string, reply string, error string", [(r, r, None) for r in cases]
    )
    parsed = parse_replies(replies).select("raw", "status", "roles", "company")
    assert {row[0]: row[1:] for row in parsed.collect()} == cases


def test_extraction_sends_each_post_once_and_records_failures(spark, tmp_path):
    def fake_send(request):
        (tmp_path / uuid.uuid4().hex).write_text(request)
        text = json.loads(request)["messages"][-1]["content"]
        if text == "down":
            raise ConnectionError("refused")
        return {"chatty": "Sure!", "silent": None}.get(
            text, json.dumps({"company": text[-4:]})
        )

    texts = {
        "1": "word " * 20_000 + "Acme",
        "2": "down",
        "3": "chatty",
        "4": "silent",
        None: "x",
    }
    posts = table(spark, "id string, text string", texts.items())
    result = extract_with_model(posts, LiveModel(fake_send))
    for _ in range(2):
        assert collect_rows(result, "id", "status", "company") == [
            ("1", "ok", "Acme"),
            ("2", "failed", None),
            ("3", "not_json", None),
            ("4", "failed", None),
        ]
    requests = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert [request["temperature"] for request in requests] == [0] * 4
    prompt = requests[0]["messages"][0]["content"]
    assert all(
        f'"{key}"' in prompt for key in ("roles", "tech_stack", "location", "company")
    )


def test_chat_endpoint():
    # Dummy URL and API key.
    send = chat_endpoint(
        "https://model.example/v1/chat/completions", "small", "made-up-key"
    )
    with mock_urlopen('{"choices": [{"message": {"content": "{}"}}]}') as urlopen:
        assert send('{"temperature": 0}') == "{}"
    (request,) = urlopen.call_args.args
    assert json.loads(request.data) == {"model": "small", "temperature": 0}
    assert request.get_header("Authorization") == "Bearer made-up-key"


def test_search_requests(spark):
    with mock_urlopen("{}") as urlopen:
        assert http_pages("https://search.example")("7", 99, 2, 1000) == "{}"
    assert urlopen.call_args.args[0].split("?")[1].split("&") == [
        "tags=comment%2Cstory_7",
        "numericFilters=created_at_i%3E99",
        "hitsPerPage=1000",
        "page=2",
    ]
    with mock_urlopen('{"hits": [{"objectID": "7", "title": "Hi"}]}'):
        assert collect_rows(http_stories(spark, "https://search.example")) == [
            ("7", None, "Hi", None)
        ]
    with mock_urlopen("<html>"), pytest.raises(ValueError, match="not_json"):
        http_stories(spark, "https://search.example")


def test_story_pagination_stops_at_first_hiring_thread(spark):
    def make_page(title):
        hits = [{"objectID": title[:3], "author": HIRING_ACCOUNT, "title": title}]
        return io.BytesIO(json.dumps({"hits": hits, "nbPages": 9}).encode())

    with mock.patch(
        "urllib.request.urlopen",
        side_effect=map(make_page, ["One", HIRING_TITLE, "Old"]),
    ):
        stories = http_stories(spark, "https://search.example")
    assert collect_rows(stories, "object_id") == [("Ask",), ("One",)]


def test_pagination_retries_up_to_limit_and_handles_growing_page_count(
    spark, folder, tmp_path
):
    def fake_service(thread, checkpoint, page, hits_per_page):
        request_marker = tmp_path / f"{thread}-{page}"
        is_retry = request_marker.exists()
        request_marker.touch()
        if page == 1 and (thread == "broken" or (thread == "flaky" and not is_retry)):
            raise TimeoutError
        hits = (
            []
            if thread == "hollow" and page == 1
            else [{"objectID": f"{thread}{page}"}]
        )
        return json.dumps(
            {"hits": hits, "nbPages": 2 if (thread, page) == ("grows", 0) else 3}
        )

    threads = [(name, 0) for name in ("broken", "flaky", "grows", "hollow")]
    checkpoints = table(spark, "thread_id string, checkpoint_epoch long", threads)
    responses = fetch_pages(checkpoints, fake_service)
    hits, failed = read_thread_pages(responses, folder)
    assert collect_rows(hits, "thread_id", "page_no") == [
        *[(thread, page) for thread in ("flaky", "grows") for page in range(3)],
        ("hollow", 0),
    ]
    assert collect_rows(failed, "lacking_page") == [(1,)]
    assert responses.filter("thread_id = 'broken' AND page_no = 1").count() == 3
    assert collect_rows(
        spark.read.json((folder / "failed_fetches").path)
    ) == collect_rows(failed)


def test_reports_invalid_responses_and_nulls_only_mistyped_fields(spark, folder):
    responses = [
        (200, '{"hits": [{"objectID": "1", "story_id": [1], "parent_id": 5}]}'),
        (None, None),
        (503, '{"hits": [{}]}'),
        (200, '{"hits": [{}, {"objectID"'),
        (200, '{"hits": [{}, 5]}'),
    ]
    pages = [
        (i, 1, "1", 0, parse_utc("2026-01-05"), *response)
        for i, response in enumerate(responses)
    ]
    hits = read_search_hits(table(spark, "search_pages", pages), folder)
    assert collect_rows(hits, "response_id", "story_id", "parent_id") == [(0, None, 5)]
    reported = spark.read.json((folder / "unusable_responses").path)
    problems = ["no_response", "http_error", "not_json", "bad_hits"]
    assert collect_rows(reported, "response_id", "problem") == list(
        enumerate(problems, 1)
    )


def test_pagination_requires_integer_page_count(spark, folder):
    cases = {2: 2, 10**25: 2, 1: 1, -5: 1, 2.5: 1, "2": 1, None: 1}
    pages = [
        (
            2 * fetch_id + page,
            fetch_id,
            "1",
            page,
            parse_utc("2026-01-05"),
            200,
            json.dumps(body),
        )
        for fetch_id, page_count in enumerate(cases)
        for page, body in enumerate(
            [{"hits": [{}], "nbPages": page_count}, {"hits": [{}]}]
        )
    ]
    hits, _ = read_thread_pages(table(spark, "search_pages", pages), folder)
    assert collect_rows(hits.groupBy("fetch_id").count()) == list(
        enumerate(cases.values())
    )
