"""Test benchmark leak detection against brute-force edit distance over all passages."""

import random

import pytest

from hiringlake.llm.decontamination import (
    LeakSearchConfig,
    flag_contamination,
    find_leaks,
    drop_contaminated,
)
from tests.llm.corpora import (
    documents,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.samples import table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item, words):
    """Return the minimum edit distance between ``item`` and any contiguous span of ``words``."""
    costs = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[j] + (word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def edited(rng, item, num_edits):
    words = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = generate_words(rng, num_inserted)
    return words


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (5, 14, 14, 25, 40, 64)]
    item_ids = [n % len(items) for n in range(600)]
    texts = [
        generate_words(rng, rng.choice([0, 30]))
        + edited(rng, items[n], len(items[n]) // 5 + rng.choice([0, 0, 1]))
        + generate_words(rng, rng.choice([0, 30]))
        for n in item_ids
    ]
    distances = {
        (d, n): min_edit_distance(items[n], texts[d]) for d, n in enumerate(item_ids)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 5
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    return (
        docs,
        table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items)))),
        expected,
    )


def test_meets_recall_target_at_max_edit_distance_without_false_positives(planted):
    docs, benchmark, expected = planted
    actual = {row[:2]: row["edits"] for row in find_leaks(docs, benchmark).collect()}
    assert all(edits >= expected[pair] for pair, edits in actual.items())
    assert len(expected) > 350 and len(actual) >= 0.95 * len(expected)


def test_prefilter_does_not_change_results(planted):
    docs, benchmark, _ = planted
    full_scan_df = find_leaks(docs, benchmark, LeakSearchConfig(screen=False))
    assert sorted(full_scan_df.collect()) == sorted(
        find_leaks(docs, benchmark).collect()
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=1000)]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, search):
    rng = random.Random(1)
    long_item = generate_words(rng, 300)
    question = "what is two plus two"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, " ".join(long_item)),
        (4, "zzz"),
    ]
    items += [(5, None), (6, ""), (7, "?!"), (None, "one")]
    texts = [
        "Well: WHAT\nis «two», plus\xa0two?",
        " ".join([*generate_words(rng, 60_000), question]),
        " ".join(long_item[170:]),
        "a zzz",
        "so what is",
        "two plus two",
    ]
    rows = build_rows_with_edge_cases(texts)
    docs = add_conflicting_columns(documents(spark, rows))
    benchmark = add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    report = flag_contamination(docs, benchmark, search).collect()
    leaks = {row["doc_id"]: row["item_ids"] for row in report if row["contaminated"]}
    assert (
        leaks == {-7: [1, 2], -4: [1, 2], -1: [3], 2: [4]}
        and len(report) == len(rows) - 1
    )
    clean_rows = [row for row in docs.collect() if row["doc_id"] not in (*leaks, None)]
    assert sorted(drop_contaminated(docs, benchmark, search).collect()) == sorted(
        clean_rows
    )


def test_reports_first_passage_when_edit_distances_tie(spark):
    docs = documents(spark, [(1, "x a b ? d e y a b c d e a b c d e")])
    leaks_df = find_leaks(docs, table(spark, BENCHMARK_SCHEMA, [(9, "a b c d e")]))
    assert leaks_df.collect() == [(1, 9, 6, 11, 0)]


def test_empty_tables(spark):
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    docs = documents(spark, [(1, "a")])
    assert flag_contamination(docs, empty_benchmark).collect() == [(1, False, [], None)]
    assert (
        flag_contamination(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
