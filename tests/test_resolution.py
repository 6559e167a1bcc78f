"""Tests for normalizing job titles to canonical roles and resolving company names to employers."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import lit, regexp_extract

from hiringlake.analytics.identities import resolve_companies, with_employer
from hiringlake.analytics.resolved import market_report
from hiringlake.analytics.titles import canonical_roles
from hiringlake.operators.silver import with_extracted_fields
from hiringlake.queries.employers import resolution_scores
from hiringlake.queries.inputs import Inputs
from hiringlake.queries.market import normalize_role_titles
from tests.samples import dictionary, collect_rows, table, collect_values


@pytest.mark.parametrize("copies", [1, 100])
def test_title_normalization_is_independent_of_input_size(spark, copies):
    cases = {
        "Backend Engineer": ("Backend Engineer", None),
        "Sr. Back-end Developers (Team X)": ("Backend Engineer", "Senior"),
        "Engineer Backend, Maps": ("Backend Engineer", None),
        "Payments Backend Engineer": ("Backend Engineer", None),
        "Senior/Staff SWE": ("Software Engineer", "Staff"),
        "founding software engineer II": ("Software Engineer", None),
        "SRE Engineer Intern": ("Site Reliability Engineer", "Intern"),
        "Tech Lead, Mobile Engineer": ("Mobile Engineer", "Lead"),
        "Manager, Mobile Engineer": ("Mobile Engineer", "Manager"),
        "Mobile Engineer Manager": ("Mobile Engineer", "Manager"),
        "Manager, Product Manager": ("Product Manager", "Manager"),
        "Senior Ingénieur Mobile": ("Mobile Engineer", "Senior"),
        "Tech Lead": ("Tech Lead", "Lead"),
        "Tech Lead, Senior Researcher": ("Researcher", "Lead"),
        "Founder's Office Lead": ("Founder's Office Lead", "Lead"),
        "Product Manager, Payments": ("Product Manager", None),
        "Jr UI Engineer": ("UI Engineer", "Junior"),
        "HTTP://a.example/engineer": ("Other", None),
        "Remote": ("Other", None),
    }
    posts = [([title, title],) for title in cases]
    posts += [(["Backend Engineer"],)] * 5 + [([],), (None,)]
    roles = canonical_roles(
        table(spark, "roles array<string>", posts * copies)
    ).collect()
    assert {row[0]: row[1:3] for row in roles} == cases
    assert sum(row["posts"] for row in roles) == (len(cases) + 5) * copies


def test_sample_titles_normalize_to_few_roles_with_high_coverage(spark, data_dir):
    titles = normalize_role_titles(spark, str(data_dir / "sf0.1")).collect()
    posts_by_role = defaultdict(int)
    for title in titles:
        posts_by_role[title["canonical_role"]] += title["posts"]
    assert len(titles) > 1_500 and len(posts_by_role) < 50
    assert posts_by_role["Other"] < 0.05 * sum(posts_by_role.values())


def test_resolves_company_names_to_employers(spark):
    posts = [("ann", "Jundov Café | SWE")] * 3 + [
        ("bob", "JUNDOV CAFE, Inc. | SWE"),
        ("ann", "Junov Café | SWE"),
        ("ann", "Jnudov Café | SWE https://jundov.example/1"),
        (None, "Jnudov Cafés | SWE https://www.jundov.example/2"),
        ("cy", "At Jundov Café we need you"),
        ("cy", "We are Jundov Café and want you"),
        ("cy", "We are Beta and want you"),
        ("cy", "Beta is hiring: SWE"),
        ("dee", "Junkov Café | SWE"),
        ("eve", "No name here"),
        ("eve", ""),
        ("eve", "Staff SWE (Maps) | Lead Bank | Oslo"),
        ("eve", "Lead Bank | Oslo | SWE"),
        ("eve", "Gamma | SWE"),
        ("ann", "| SWE"),
        ("dee", "| SWE https://jundov.example/3"),
    ]
    records_df = table(spark, "author string, text string", posts).withColumn(
        "id", lit("1")
    )
    resolved_df = resolve_companies(with_extracted_fields(records_df))
    assert set(collect_rows(resolved_df, "company", "employer", "match", "posts")) == {
        ("Jundov Café", "Jundov Café", "exact", 3),
        ("JUNDOV CAFE, Inc.", "Jundov Café", "normalized", 1),
        ("Junov Café", "Jundov Café", "typo", 1),
        ("Jnudov Café", "Jundov Café", "typo", 1),
        ("Jnudov Cafés", "Jundov Café", "typo", 1),
        ("jundov café we need you", "Jundov Café", "recovered", 1),
        ("[UNKNOWN]We are", None, "ambiguous", 2),
        ("[UNKNOWN]Beta is", "Beta", "recovered", 1),
        ("Junkov Café", "Junkov Café", "exact", 1),
        ("[UNKNOWN]No name", None, "unresolved", 1),
        ("Unknown", None, "unresolved", 1),
        ("Staff SWE", "Lead Bank", "recovered", 1),
        ("Lead Bank", "Lead Bank", "exact", 1),
        ("Gamma", "Gamma", "exact", 1),
        ("", "Jundov Café", "inferred", 2),
    }


def test_resolved_employers_match_held_out_link_domains(spark, data_dir):
    domain = regexp_extract("text", r"https://(\w+)\.example/jobs", 1)
    posts_df = Inputs(spark, str(data_dir / "sf0.1")).daily_posts()
    resolved_df = with_employer(
        posts_df.withColumns({"truth": domain, "text_clean": lit("")})
    )
    counts = (
        resolved_df.filter("truth <> ''")
        .groupBy("truth", "employer_id")
        .count()
        .collect()
    )
    total = sum(row["count"] for row in counts)
    for column in ("truth", "employer_id"):
        max_overlap = defaultdict(int)
        for row in counts:
            if row["employer_id"]:
                max_overlap[row[column]] = max(max_overlap[row[column]], row["count"])
        assert sum(max_overlap.values()) >= 0.98 * total


def test_resolves_many_typos_and_long_names_without_merging_agency_clients(spark):
    name = "Brightwaterlogistics"
    long_name = "Verylong " * 5_000 + "Name"
    typos = {
        name[:i] + letter + name[i + 1 :]
        for i in range(1, 20)
        for letter in "dfjkmnpquxz"
    }
    clients = [letter * 5 for letter in "ABCDEFGHIJKLMNOPQRSTUV"] + ["Norda", "Nordo"]
    posts = [
        ("own", company)
        for company in (name, name, *typos, *[long_name] * 2, long_name[1:])
    ]
    posts += [("agency", company) for company in clients]
    records_df = table(
        spark, "author string, text string", [(a, f"{c} | SWE") for a, c in posts]
    )
    resolved_df = resolve_companies(
        with_extracted_fields(records_df.withColumn("id", lit("1")))
    )
    assert len(typos) > 200 and set(collect_values(resolved_df, "employer")) == {
        name,
        long_name,
        *clients,
    }


def test_canonical_role_filter_matches_all_title_variants(spark):
    texts = [
        "Acme | Backend Engineer | Sr. Back-end Developer | Go, Postgres",
        "ACME, Inc. | Backend Engineer | Go",
        "Beta | Manager, Backend Engineer | Go",
        "Gamma | Frontend Engineer | React",
        "Delta | Oslo | R",
    ]
    rows = [
        (date(2026, 1, 5), str(post_id), "ann", text)
        for post_id, text in enumerate(texts)
    ]
    records_df = table(
        spark, "run_date date, id string, author string, text string", rows
    )
    posts_df = dictionary(spark).tag(with_extracted_fields(records_df))
    report = market_report(posts_df, ["Backend Engineer"])
    assert collect_values(report.roles, "canonical_role") == [
        "Backend Engineer",
        "Frontend Engineer",
    ]
    assert report.panels.orderBy("panel", "position").collect() == [
        ("months", "2026-01", 1, 3, 2),
        ("seniority", "Manager", 1, 1, 1),
        ("seniority", "Mid", 2, 1, 1),
        ("seniority", "Senior", 3, 1, 1),
        ("technologies", "Go", 1, 3, 2),
        ("technologies", "PostgreSQL", 2, 1, 1),
        ("titles", "Backend Engineer", 1, 2, 1),
        ("titles", "Manager, Backend Engineer", 2, 1, 1),
        ("titles", "Sr. Back-end Developer", 3, 1, 1),
    ]
    assert ("months", "2026-01", 1, 5, 4) in market_report(posts_df).panels.collect()


def test_employer_and_role_mappings_match_manual_labels(spark, data_dir):
    rows = resolution_scores(spark, str(data_dir / "sf0.1")).collect()
    scores = {row["mapping"]: row for row in rows}
    for mapping in ("employer_id", "canonical_role"):
        assert min(scores[mapping]["precision"], scores[mapping]["recall"]) > 0.9
    assert scores["employer_id"]["recall"] > scores["company"]["recall"]
