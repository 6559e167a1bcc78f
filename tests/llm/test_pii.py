"""Test PII detection against reference regexes. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from hiringlake.llm import pii
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    by_id,
    documents,
    map_results_to_rows,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "𝐀﻿ mail ann@a.example.com﻿!": "𝐀﻿ mail [EMAIL]﻿!",
    "ring +1 (415) 555-0134 now": "ring [PHONE] now",
    "from 10.0.0.1@a.example": "from [IP][EMAIL]",
    "card 4111 1111 1111 1111.": "card [CARD].",
    "amex 3782 822463 10005": "amex [SHORT_CARD]",
    "call (415) 555-0134": "call [LOCAL_PHONE]",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "Dear Maria Smith, hello": "Dear [NAME], hello",
    "ask Mr. Zorblat Quux": "ask Mr. [NAME]",
    "she lives at 12 Quux Street": "she lives at [ADDRESS]",
    "write to ann [at] example [dot] org": "write to [SPELLED_EMAIL]",
    "or bob at example dot org, password=madeup12": "or [SPELLED_EMAIL], password=[SECRET]",
    "host 2001:db8:0:0:0:0:0:1 is up": "host [IPV6] is up",
    'token = "madeup0for9tests7x"': 'token = "[SECRET]"',
}

NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The General Public knows Bade Kilo Muna.",
    "see commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "order 123-456-7890 and 000-00-0000",
    "build 1.2.3.400 costs 4111 1111 1111 1112",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return {
        "email": True,
        "ip": kind == "ip" and all(float(part) <= 255 for part in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def brute_force_pii_spans(text):
    patterns = {
        kind: p
        for kind, p in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
    }
    matches = [
        (kind, match) for kind, p in patterns.items() for match in re.finditer(p, text)
    ]
    return sorted(
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.fit(
        add_conflicting_columns(
            documents(spark, build_rows_with_edge_cases([*REDACTIONS, *NON_PII_TEXTS]))
        )
    )


def test_base_spans_match_reference_patterns(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"@@..--  +_(𝐀é\n",
        "a",
        "b.c",
        "0",
        "7",
        "255",
        "256",
        "0001",
        "1.2.3",
        "+44 20",
    ]
    fragments += ["4111111111111111", "4111-1111", "1111 1111", "x@y.z", "٣"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = build_rows_with_edge_cases([*texts, "a@b.c_d@e.f", "1.1.1.1 x " * 3_000])
    actual = pii.find(
        add_conflicting_columns(documents(spark, rows)), classifier
    ).collect()
    base_spans = [
        (r[0], [tuple(span) for span in r[1] if span["kind"] in REFERENCE_PATTERNS])
        for r in actual
    ]
    assert_same_rows(
        base_spans,
        map_results_to_rows(
            rows, {n: (brute_force_pii_spans(t),) for n, t in by_id(rows).items()}
        ),
    )
    assert {span[2] for _, spans in base_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_redacts_additional_pii_types_without_false_positives(spark, classifier):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    actual = sorted(
        pii.find(documents(spark, enumerate(expected)), classifier).collect()
    )
    assert [row["redacted"] for row in actual] == list(expected.values())


def test_very_long_matches_do_not_hang_or_overflow(spark, classifier):
    texts = ["a" * 300_000 + "@", "1 " * 100_000, "+1" + "(" * 300_000, "7" * 300_000]
    texts += ["a-" * 100_000 + "é", "1-" * 100_000 + "é", "a@b" + ".c" * 100_000]
    actual = sorted(pii.find(documents(spark, enumerate(texts)), classifier).collect())
    assert [len(row["spans"]) for row in actual] == [0, 0, 0, 0, 0, 0, 1]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < expected, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    reliabilities, _ = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(expected, abs=0.02)


def test_detection_plan_has_no_python_udf_or_shuffle(spark, classifier, capsys):
    pii.find(
        spark.range(1).selectExpr("id AS doc_id", "string(id) AS text"), classifier
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_table(spark):
    empty_model = pii.fit(documents(spark, []))
    assert pii.find(documents(spark, []), empty_model).collect() == []
    result_df = pii.find(documents(spark, [(1, "a@b.c Bade Kilo")]), empty_model)
    assert result_df.first()["redacted"] == "[EMAIL] Bade Kilo"
