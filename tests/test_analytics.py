"""Edge case tests for each analysis, with hand-computed expected results."""

from datetime import date
from fractions import Fraction

import pytest

from hiringlake.analytics import demand, employers, forum, stacks, trends
from tests.samples import dated_records, record, collect_rows, table

POST_SCHEMA = (
    "run_date date, company string, tech_stack array<string>, author string, id string, "
    "text string, created_at string, location string, seniority string, roles array<string>"
)


def post(
    month, company="Acme", stack="", author=None, text="", location="Remote"
) -> tuple:
    """Build a silver post row, treating each character of ``stack`` as a technology."""
    run_date = month and date.fromisoformat(f"{month}-15")
    return (
        run_date,
        company,
        list(stack),
        author,
        "1",
        text,
        None,
        location,
        None,
        ["SWE", "SWE"],
    )


@pytest.fixture
def silver(spark):
    return lambda *posts: table(spark, POST_SCHEMA, posts)


def test_hiring_streak_spans_year_boundary_and_ends_at_gap(silver):
    months = ["2025-10", "2025-12", "2026-01", "2026-01", None]
    posts = silver(*map(post, months), post("2026-02", "Unknown"))
    assert collect_rows(employers.hiring_streaks(posts)) == [
        ("Acme", "2025-10", "2025-10", 1, 1, False),
        ("Acme", "2025-12", "2026-01", 2, 3, True),
    ]


def test_stack_changes_span_months_without_posts(silver):
    posts = silver(
        post("2025-01", stack="ab"), post("2025-06", stack="bc"), post("2025-07")
    )
    assert collect_rows(
        employers.stack_changes(posts), "month", "tech", "previous_month", "change"
    ) == [
        ("2025-06", "a", "2025-01", "dropped"),
        ("2025-06", "c", "2025-01", "added"),
        ("2025-07", "b", "2025-06", "dropped"),
        ("2025-07", "c", "2025-06", "dropped"),
    ]


def test_profile_uses_latest_work_mode(silver):
    posts = silver(
        post("2025-01", stack="ab"), post("2025-02", stack="b", location="Hybrid")
    )
    profile = employers.profiles(posts)
    assert collect_rows(
        profile, "authors", "titles", "latest_location", "top_techs"
    ) == [(0, 1, "Hybrid", "b|a")]


def test_agency_posts_are_counted_but_do_not_link_employers(silver, either_size):
    companies = {"ann": "AB", "bob": "BC", "agency": "CDE", None: "DE"}
    posts = [
        post("2025-01", name, "", author)
        for author in companies
        for name in companies[author]
    ]
    assert collect_rows(employers.employer_groups(silver(*posts), max_employers=2)) == [
        *[(name, "A", 3, 5) for name in "ABC"],
        *[(name, name, 1, 2) for name in "DE"],
    ]


def test_opening_is_tracked_across_edits_and_reposts(spark):
    records = dated_records(
        spark,
        record(9, "first", "2025-01-30"),
        record(10, "first", "2025-02-01"),
        record(10, "edited", "2025-02-02"),
        record(11, "edited", "undated"),
        record(12, "", "2025-03-01"),
    )
    assert collect_rows(forum.summarize_openings(records)) == [
        ("10", 3, 2, date(2025, 1, 30), date(2025, 2, 2), 3, 2)
    ]


def test_trend_and_forecast_handle_month_without_posts(silver):
    posts = silver(post("2025-01"), post("2025-03", stack="a"), post("2025-03"))
    assert collect_rows(trends.monthly_trend(posts)) == [
        ("2025-01", "a", 0, 0.0, 1, None),
        ("2025-03", "a", 1, 0.5, 1, None),
    ]
    assert collect_rows(
        trends.forecast_demand(posts), "month", "slope", "forecast_share"
    ) == [
        ("2025-04", 0.25, 0.75),
        ("2025-05", 0.25, 1.0),
        ("2025-06", 0.25, 1.0),
    ]
    assert collect_rows(trends.biggest_movers(posts)) == []
    assert (
        collect_rows(trends.forecast_demand(silver(post("2025-01", stack="a")))) == []
    )


def test_equal_share_changes_tie_despite_floating_point_error(silver):
    def make_posts(month, a_count, b_count):
        return [
            post(month, stack="a" * (n < a_count) + "b" * (n < b_count) + "c")
            for n in range(10)
        ]

    assert 0.3 - 0.2 < 0.1 - 0.0
    posts = silver(*make_posts("2025-01", 2, 0), *make_posts("2025-04", 3, 1))
    assert collect_rows(trends.biggest_movers(posts), "position", "tech") == [
        (1, "a"),
        (2, "b"),
    ]


def test_market_cube_distinguishes_null_dates_from_subtotals(silver):
    cube = demand.market_cube(silver(post("2025-01", ""), post(None)))
    assert collect_rows(cube, "posts", "companies") == [(1, 0)] * 8


def test_pay_quartiles_keep_duplicates_and_group_by_currency(silver):
    ranges = ["$10-10k", "$10-10k", "$10-30k", "$50k-70k", "€90-90k"]
    quartiles = demand.pay_quartiles(
        silver(*(post(None, stack="a", text=pay) for pay in ranges))
    )
    assert collect_rows(quartiles, "currency", "posts", "p25", "p50", "p75") == [
        ("$", 4, 10_000, 15_000, 30_000),
        ("€", 1, 90_000, 90_000, 90_000),
    ]


def test_support_counts_empty_stacks_and_threshold_is_inclusive(silver):
    posts = silver(
        *(post(None, stack=stack) for stack in ["ab"] * 7 + ["cd"] * 6 + [""] * 87)
    )
    assert collect_rows(stacks.frequent_stacks(posts, Fraction(7, 100))) == [
        ("a|b", 2, 7, 0.07)
    ]
