"""Test language identification against a plain Python reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hiringlake.llm import language
from tests.llm.corpora import (
    documents,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba de sch ün ge", "cc": "lo mu ção ré qui"}


def generate_corpus(count):
    rng = random.Random(0)
    langs = rng.choices(list(SYLLABLES), [5, 2, 2], k=count)
    return [
        (
            n,
            " ".join(generate_words(rng, rng.randint(3, 30), SYLLABLES[lang])).title(),
            lang,
        )
        for n, lang in enumerate(langs)
    ]


def terms(word, size):
    padded = f" {word} "
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def brute_force_language(train_rows, text):
    counts, scores = defaultdict(Counter), []
    for _, train_text, lang in train_rows:
        for size in range(5):
            words = train_text.lower().split()
            counts[size, lang].update(
                t for word in words for t in terms(word, size) if t != " "
            )

    def compute_log_frequencies(term, size):
        unseen_freq = 0.1 / max(counts[size, lang].total() for lang in SYLLABLES)
        counters = [counts[size, lang] for lang in SYLLABLES]
        return [
            math.log(counter[term] / counter.total() or unseen_freq)
            for counter in counters
        ]

    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for size in (0, 4, 3, 2, 1):
            train_text = [
                t
                for t in terms(word, size)
                if any(counts[size, k][t] for k in SYLLABLES)
            ]
            if train_text:
                break
        scores.append(
            np.mean(
                [compute_log_frequencies(term, size) for term in train_text]
                or [[0] * 3],
                axis=0,
            )
        )
    likelihoods = np.exp(np.mean(scores, axis=0))
    return list(SYLLABLES)[likelihoods.argmax()], likelihoods.max() / likelihoods.sum()


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, "zzz", None),
        (-2, None, "dd"),
        (-3, "123", "ee"),
        (None, "yyy", "ff"),
    ]
    return language.fit(
        add_conflicting_columns(documents(spark, generate_corpus(60) + invalid_rows))
    )


def test_matches_brute_force_at_every_backoff_level(spark, model, either_size):
    texts = [
        "bade",
        "Bade, xbadekix",
        "xünx qx",
        "xçãx",
        "xéx xxx 42",
        generate_corpus(60)[5][1],
    ]
    actual = sorted(
        language.detect_language(documents(spark, enumerate(texts)), model).collect()
    )
    for (_, lang, score), text in zip(actual, texts, strict=True):
        assert (lang, score) == pytest.approx(
            brute_force_language(generate_corpus(60), text), abs=1e-4
        )


def test_held_out_accuracy(spark, model):
    rows = generate_corpus(400)[60:]
    unlabeled_df = documents(spark, [row[:2] for row in rows])
    predictions = {
        row[0]: row[1]
        for row in language.detect_language(unlabeled_df, model).collect()
    }
    assert sum(predictions[n] == lang for n, _, lang in rows) >= 0.98 * len(rows)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(1)
    bilingual_words = generate_words(rng, 500, SYLLABLES["aa"]) + generate_words(
        rng, 50_000, SYLLABLES["bb"]
    )
    rows = build_rows_with_edge_cases([" ".join(bilingual_words), "12 ?! ́", "日本語"])
    actual = sorted(
        language.detect_language(
            add_conflicting_columns(documents(spark, rows)), model
        ).collect()
    )
    assert model.languages[0] == "aa" and set(model.languages) == set(SYLLABLES)
    assert [row["lang_pred"] for row in actual[:8]] == [
        "bb",
        "bb",
        "und",
        "aa",
        *["und"] * 4,
    ]
    assert [row["score"] for row in actual[2:5]] == [0, pytest.approx(1 / 3), 0]
    assert len(actual) == len(rows) - 1 and all(
        row["lang_pred"] != "und" for row in actual[8:]
    )


def test_empty_tables(spark, model):
    empty_model = language.fit(documents(spark, []))
    assert language.detect_language(
        documents(spark, [(1, "text")]), empty_model
    ).collect() == [(1, "und", 0)]
    assert language.detect_language(documents(spark, []), model).collect() == []
