"""Test mix targets against iterative budget redistribution, and thresholds against a full sort."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from hiringlake.llm import mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.samples import table

WEIGHT_SCHEMA = "source string, weight double"


def redistribute_budget(sizes, weights, share, max_epochs):
    targets, budget = {}, share * sum(sizes.values())
    while True:
        uncapped = {s: w for s, w in weights.items() if s not in targets}
        scale = (budget - sum(targets.values())) / sum(uncapped.values())
        allocations = {s: scale * w for s, w in uncapped.items()}
        if not (
            capped := {
                s: max_epochs * sizes[s]
                for s in uncapped
                if allocations[s] > max_epochs * sizes[s]
            }
        ):
            return targets | allocations
        targets |= capped


def test_mix_meets_source_targets_with_edge_case_documents(spark, either_size):
    rng = random.Random(0)
    sources = ["", "B", "a", "ｚ", "𝐀", None]
    texts = ["w " * rng.randint(0, 40) for _ in range(500)] + EDGE_CASE_TEXTS
    rows = [
        (n, t, None, *rng.choices(sources, [1, 9, 3, 1, 5, 3]))
        for n, t in enumerate(texts)
    ]
    rows += [rows[0], (-1, "", None, "zero")]
    weights = dict(zip([*sources[:3], "zero", *sources[3:]], [3, 1, 2] * 3))
    totals = Counter({source: 0 for source in weights})
    for _, text, _, source in rows:
        totals[source] += len(split_words(text))

    docs = add_conflicting_columns(documents(spark, [*rows, (None, "left out")]))
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, [3, 1, 2]), [1.5], max_epochs=2
    )
    allocations = mixing.allocate_copies(sizes, plan, 1.5).collect()
    targets = redistribute_budget(totals, weights, 1.5, 2)
    assert {row["source"]: row["source_size"] for row in allocations} == totals
    assert {row["source"]: row["target"] for row in allocations} == pytest.approx(
        targets
    )
    assert len(allocations) == len(rows) and {row["copies"] for row in allocations} <= {
        0,
        1,
        2,
    }
    for source, target in targets.items():
        sampled_size = sum(
            row["size"] * row["copies"]
            for row in allocations
            if row["source"] == source
        )
        assert abs(sampled_size - target) <= 20

    mixed_df = mixing.sample_mix(docs, plan, 1.5)
    expected_copies = Counter(
        row["doc_id"] for row in allocations for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed_df.collect()) == expected_copies
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )


def test_refined_thresholds_match_full_sort_and_samples_are_nested(spark):
    sizes = spark.range(60_000).selectExpr(
        "id AS doc_id", "'s' AS source", "1 + id % 97 AS size"
    )
    shares = [0.1, 0.55, 1.0, 1.3]
    prev_copies = Counter()
    plan = mixing.plan_mix(
        sizes, table(spark, WEIGHT_SCHEMA, [("s", 1.0)]), shares, max_epochs=2
    )
    ordered_sizes = [
        row["size"] for row in sizes.orderBy(mixing._sample_hash(lit(0))).collect()
    ]
    for share in shares:
        rows, target = mixing.allocate_copies(
            sizes, plan, share
        ).collect(), share * sum(ordered_sizes)
        min_error = min(abs(total - target) for total in accumulate(ordered_sizes * 2))
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - target) == min_error
        )
        copies = Counter({row["doc_id"]: row["copies"] for row in rows})
        assert prev_copies <= copies
        prev_copies = copies


def test_excludes_unweighted_sources_and_caps_copies_at_max_epochs(spark):
    docs = documents(
        spark, [(n, "w " * 100_000, None, source) for n, source in enumerate("abc")]
    )
    sizes = mixing.document_sizes(docs)
    weights = table(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", None)])
    allocations_df = mixing.allocate_copies(
        sizes, mixing.plan_mix(sizes, weights, [5], max_epochs=2), 5
    )
    assert sorted(allocations_df.select("doc_id", "size", "copies").collect()) == [
        (n, 100_000, copies) for n, copies in enumerate([2, 0, 0])
    ]


def test_empty_table(spark):
    sizes = mixing.document_sizes(documents(spark, []))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, [1]))
    assert mixing.allocate_copies(sizes, plan, 1).collect() == []
