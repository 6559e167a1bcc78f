from datetime import date

import pytest

from hiringlake.functions import times
from hiringlake.session import scoped_settings
from hiringlake.sources.bronze import batch_date
from tests.samples import evaluate, parse_utc

NEW_YEAR_EPOCH = 1767225600


@pytest.fixture(autouse=True)
def zone_with_summer_time(spark):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


def test_iso_time(spark):
    cases = {
        NEW_YEAR_EPOCH: "2026-01-01T00:00:00",
        1741487400: "2025-03-09T02:30:00",
        -1: "1969-12-31T23:59:59",
        -62135596800: "0001-01-01T00:00:00",
        253402300799: "9999-12-31T23:59:59",
        **dict.fromkeys([None, 0, -62135596801, 253402300800, 2**63 - 1]),
    }
    assert evaluate(spark, times.iso_time, cases, "bigint") == list(cases.values())


def test_checkpoint_epoch(spark):
    cases = {
        "2026-01-01": NEW_YEAR_EPOCH,
        "2026-01-01T00:00:07.999": NEW_YEAR_EPOCH + 7,
        "2026-01-01 02:00:00+02:00": NEW_YEAR_EPOCH,
        "2026-01-01T00:00:00.5-23:59": NEW_YEAR_EPOCH + 86_340,
        "1969-12-31T23:59:59.5Z": -1,
        **dict.fromkeys(
            [
                None,
                "",
                "2026",
                str(NEW_YEAR_EPOCH),
                "2026-02-30",
                "2026-1-1",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2026-01-01T24:00:00", "2026-01-01T10:00", "2026-01-01Z", "2026-01-01\n"]
        ),
    }
    assert evaluate(spark, times.checkpoint_epoch, cases) == list(cases.values())


def test_is_iso_time(spark):
    texts = [
        "2024-02-29T23:59:59",
        "2025-02-29T00:00:00",
        "2024-02-29 00:00:00",
        "",
        "2024-02-29",
    ]
    assert evaluate(spark, times.is_iso_time, texts) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_spark_and_python_parse_same_landing_date_from_file_names(spark):
    cases = {
        "jobs_2026-01-03-00-00-05.json": date(2026, 1, 3),
        "jobs_2026-01-03.json": date(2026, 1, 3),
        "jobs_2026-01-035\n.json": date(2026, 1, 3),
        **dict.fromkeys(["jobs_2026-13-40.json", "jobs_0000-01-01.json"]),
        "jobs_2026-01-03.json.tmp": None,
        **dict.fromkeys(["old_jobs_2026-01-03.json", "jobs_2026-01-03.json\n", ""]),
    }
    assert evaluate(spark, times.landing_date, cases) == list(cases.values())
    assert list(map(batch_date, cases)) == list(cases.values())


def test_utc_date(spark):
    timestamps = [parse_utc("2026-01-01T00:00:00"), parse_utc("1969-12-31T23:59:59.5")]
    assert evaluate(spark, times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
