"""Test scoring and training of the factorisation machine quality classifier."""

import random
from itertools import combinations

import numpy as np
import pytest

from hiringlake.llm import quality
from tests.llm.corpora import (
    documents,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.samples import table

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corpus(count):
    """Generate clean text for even IDs and synthetically corrupted text for odd IDs."""
    rng = random.Random(0)
    corruptions = [
        " | ".join,
        lambda w: "!! ".join(w).upper(),
        lambda w: " ".join(w[:1] * len(w)),
    ]
    formatters = [rng.choice(corruptions) if n % 2 else " ".join for n in range(count)]
    return [
        (n, formatters[n](generate_words(rng, rng.randint(20, 200))))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (999, 0),
    ]
    docs = add_conflicting_columns(documents(spark, generate_corpus(300)))
    return quality.fit(docs, table(spark, LABEL_SCHEMA, labels), metadata=["n_chars"])


def test_linear_time_score_matches_pairwise_sum():
    terms = np.random.default_rng(0).normal(size=(9, 5))
    expected = [
        doc_terms[:, 0].sum()
        + sum(a[1:] @ b[1:] for a, b in combinations(doc_terms, 2))
        for doc_terms in (terms[:1], terms[1:])
    ]
    assert quality.compute_margins(terms, np.array([0, 1, 9]))[0] == pytest.approx(
        expected
    )


def test_filter_drops_low_quality_held_out_rows_and_preserves_the_rest(spark, model):
    docs = add_conflicting_columns(documents(spark, generate_corpus(300)[200:]))
    assert (
        sorted(quality.filter_by_quality(docs, model).collect())
        == sorted(docs.collect())[::2]
    )


def test_scores_edge_case_rows(spark, model):
    rows = build_rows_with_edge_cases(["some words"])
    scored = quality.score(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) - 1 and len(set(scored)) == len(rows) - 2
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_end_of_long_text_affects_score(spark, model):
    rng = random.Random(1)
    clean_text = " ".join(generate_words(rng, 3_000))
    rows = [(1, clean_text), (2, clean_text + " | ".join(generate_words(rng, 60_000)))]
    scores = dict(quality.score(documents(spark, rows), model).collect())
    assert scores[2] < 0.5 < scores[1]


def test_learns_nonlinear_feature_interaction(spark):
    rows = [
        (n, ["tea", "jam"][n % 2], None, ["a", "b"][n // 2 % 2]) for n in range(2000)
    ]
    labels = [(n, int(n % 4 in (0, 3))) for n in range(2000)]
    docs = documents(spark, rows)
    fitted_model = quality.fit(
        docs, table(spark, LABEL_SCHEMA, labels), metadata=["source"]
    )
    assert (
        sorted((n, round(s)) for n, s in quality.score(docs, fitted_model).collect())
        == labels
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, f"word{n}") for n in range(400)])
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(400)])
    first, second = (
        quality.fit(docs.repartition(n), labels, sample_rows=30) for n in (1, 5)
    )
    assert np.array_equal(first.parameters, second.parameters)
    assert np.count_nonzero(first.parameters[256:, 0]) == 30
    byte_limited_model = quality.fit(docs, labels, sample_bytes=4000)
    assert 0 < np.count_nonzero(byte_limited_model.parameters[256:, 0]) < 80


def test_empty_labels_and_documents(spark):
    empty_model = quality.fit(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert quality.score(documents(spark, [(1, "text")]), empty_model).collect() == [
        (1, 0.5)
    ]
    assert quality.score(documents(spark, []), empty_model).collect() == []
