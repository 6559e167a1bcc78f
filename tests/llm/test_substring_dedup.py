"""Test substring deduplication against a brute-force set of all sliding windows."""

import random

import numpy as np
import pyarrow as pa

from hiringlake.llm import substring_dedup
from hiringlake.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    by_id,
    documents,
    generate_words,
    map_results_to_rows,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in by_id(rows).items():
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        results[doc_id] = kept_words, len(words), len(duplicate_positions)
    return map_results_to_rows(rows, results)


def test_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    shared = generate_words(rng, 60)
    long_doc = generate_words(rng, 50_000)
    texts = [
        [*generate_words(rng, n), *shared[n % 50 :], *generate_words(rng, 9)]
        for n in range(90)
    ]
    texts += [
        ["la"] * 45,
        long_doc + long_doc[100:130],
        shared[:19],
        shared[:20],
        shared[::-1],
    ]
    rows = build_rows_with_edge_cases(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    )
    actual = remove_repeated_substrings(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(r[0], split_words(r[1]), r[2], r[3]) for r in actual],
        brute_force_substring_dedup(rows, 20),
    )


def test_merges_adjacent_windows_and_preserves_other_whitespace(spark):
    rows = [(1, "a b . c d"), (2, " x\ta b c d\n y  z a  b ")]
    (actual,) = (
        remove_repeated_substrings(documents(spark, rows), window=2)
        .filter("doc_id = 2")
        .collect()
    )
    assert (actual["text"], actual["removed"]) == (" x\ty  z ", [(1, 5), (7, 9)])


def test_keeps_first_occurrence_when_batches_arrive_out_of_order():
    def make_batch(doc_id):
        positions = {"doc_id": [doc_id], "part": [0], "start": np.array([4], np.int32)}
        hashes = np.array([99], np.uint64)
        return substring_dedup._pack_positions(
            np.array([0]), pa.record_batch(positions), hash=hashes
        )

    duplicates = substring_dedup._find_repeated_windows(map(make_batch, [5, 7, 2, 2]))
    assert sorted(
        row["doc_id"] for batch in duplicates for row in batch.to_pylist()
    ) == [5, 7]


def test_rows_with_same_id_only_drop_their_own_duplicate_spans(spark, either_size):
    rows = [
        (1, "a b"),
        (2, "p q r a b"),
        (2, "p q r a b"),
        (2, "s t u v w"),
        (2, "x"),
        (2, None),
    ]
    rows += [(3, "k l one"), (3, "k l two"), (4, "v w z")]
    actual = (
        remove_repeated_substrings(documents(spark, rows), window=2)
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (1, "a b"),
        (2, "p q r "),
        (2, "p q r "),
        (2, "s t u v w"),
        (2, "x"),
        (2, ""),
        (4, "z"),
    ]
    assert_same_rows([row for row in actual if row[0] != 3], expected)
    assert {text for doc_id, text in actual if doc_id == 3} in (
        {"k l one", "two"},
        {"one", "k l two"},
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
