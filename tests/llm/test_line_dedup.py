"""Test line deduplication against a brute-force index of all lines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hiringlake.llm import line_dedup
from hiringlake.llm.documents import ASCII_WHITESPACE
from hiringlake.llm.line_dedup import (
    DuplicateBloomFilters,
    might_contain,
    remove_repeated_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    by_id,
    documents,
    generate_words,
    map_results_to_rows,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)


def brute_force_line_dedup(rows, min_length, min_documents, select_canonical_id):
    doc_ids_by_line, results = defaultdict(set), {}
    for doc_id, text in by_id(rows).items():
        for line in text.split("\n"):
            doc_ids_by_line[ascii_lower(line).strip(ASCII_WHITESPACE)].add(doc_id)

    def should_keep(doc_id, key):
        is_common = (
            len(key) >= min_length and len(doc_ids_by_line[key]) >= min_documents
        )
        return not is_common or doc_id == select_canonical_id(doc_ids_by_line[key])

    for doc_id, text in by_id(rows).items():
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if should_keep(doc_id, ascii_lower(line).strip(ASCII_WHITESPACE))
        ]
        results[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return map_results_to_rows(rows, results)


@pytest.mark.parametrize("rule", [(40, 5, "last"), (0, 2, "first")])
def test_matches_brute_force(spark, either_size, rule):
    rng = random.Random(0)
    pool = [" ".join(generate_words(rng, rng.randint(3, 9))) for _ in range(150)]
    pool += ["é" * 39, "é" * 40, "É" * 40, "\xa0" + "é" * 40, "𝐀" * 20, ""] * 2
    formatters = [str, str, str.upper, " \t{}\r".format]
    lines = [
        [rng.choice(formatters)(x) for x in rng.choices(pool, k=9)] for _ in range(90)
    ]
    lines += [[pool[0]] * 7, rng.choices(pool[:20], k=30_000)]
    rows = build_rows_with_edge_cases(list(map("\n".join, lines)))
    actual = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows)), *rule
    ).collect()
    assert_same_rows(
        actual,
        brute_force_line_dedup(rows, *rule[:2], {"first": min, "last": max}[rule[2]]),
    )


@pytest.mark.parametrize(
    "find",
    [line_dedup._find_candidates_by_broadcast, line_dedup._find_candidates_by_shard],
)
def test_most_unique_lines_are_filtered_before_shuffle(spark, find):
    rows = [
        (n, "\n".join(["same", *(f"{n} {i}" for i in range(400))])) for n in range(100)
    ]
    candidates_df = find(line_dedup._with_text_hash(documents(spark, rows)), 10_000, 0)
    assert (
        candidates_df.filter("key = 'same'").count() == 100
        and candidates_df.count() < 100 + 400
    )


def test_merged_bloom_filters_detect_duplicates_across_tasks():
    hashes = np.random.default_rng(0).integers(2**64, size=3_000, dtype=np.uint64)
    first = DuplicateBloomFilters(1000)
    second = DuplicateBloomFilters(1000)
    first.add(hashes[:2_000])
    second.add(hashes[1_900:])
    first.merge(second.once, second.twice)
    is_candidate = might_contain(first.twice, hashes)
    assert is_candidate[1_900:2_000].all() and is_candidate.sum() < 130


def test_rows_with_same_id_only_drop_their_own_duplicate_lines(spark, either_size):
    rows = [
        (1, "menu"),
        (2, "a\nmenu\nmenu"),
        (2, "b\nc"),
        (2, None),
        (3, "own"),
        (3, "own\nd"),
    ]
    expected = [(1, "menu", 1, 0), (2, "a", 3, 2), (2, "b\nc", 2, 0), (2, "", 1, 0)]
    expected += [(3, "own", 1, 0), (3, "own\nd", 2, 0)]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), min_length=1).collect(), expected
    )


def test_empty_table(spark, either_size):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
