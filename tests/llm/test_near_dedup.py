"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from hiringlake.llm import near_dedup
from hiringlake.llm.near_dedup import (
    SimilarityConfig,
    deduplicate_documents,
    find_near_duplicate_groups,
)
from hiringlake.session import Scratch
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    by_id,
    documents,
    generate_words,
    map_results_to_rows,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.samples import collect_values


def brute_force_near_dedup(rows, threshold_pct):
    shingles = {}
    for doc_id, text in by_id(rows).items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return map_results_to_rows(
        rows, {doc_id: (len(shingles[doc_id]), groups[doc_id]) for doc_id in shingles}
    )


def generate_near_duplicate_corpus():
    """Generate near-threshold copies, a transitive chain, shared boilerplate and boundary pairs."""
    rng = random.Random(0)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base, chain_words, footer, long_doc = (
        generate_words(rng, count) for count in (150, 700, 70, 20_000)
    )
    texts = [replace_random_words(base, rng.choice([1, 2, 2, 3])) for _ in range(150)]
    texts += [chain_words[start : start + 200] for start in range(0, 500, 12)]
    texts += [generate_words(rng, rng.randint(1, 30)) + footer for _ in range(120)]
    texts += [
        long_doc,
        replace_random_words(long_doc, 250),
        replace_random_words(long_doc, 900),
    ]
    for num_shingles in (79, 80, 84, 85):
        words = generate_words(rng, 104)
        texts += [words, words[: num_shingles + 4]]
    texts += [
        ["Ab", "c"],
        ["aB", "C"],
        ["É", "c"],
        ["é", "c"],
        ["la"] * 5,
        ["la"] * 50,
    ] * 2
    rng.shuffle(texts)
    return build_rows_with_edge_cases(
        [rng.choice([" ", "\n "]).join(words) for words in texts]
    )


@pytest.mark.parametrize("percent, block_documents", [(80, 256), (85, 12)])
def test_matches_brute_force(spark, percent, block_documents):
    rows = generate_near_duplicate_corpus()
    config = SimilarityConfig(percent / 100, block_documents=block_documents)
    groups = find_near_duplicate_groups(
        add_conflicting_columns(documents(spark, rows)), config
    )
    assert_same_rows(groups.collect(), brute_force_near_dedup(rows, percent))


def test_keeps_one_document_per_group_with_broadcast_disabled(spark, nothing_fits):
    rows = generate_near_duplicate_corpus()
    docs = add_conflicting_columns(documents(spark, rows))
    canonical_ids = {group for _, _, group in brute_force_near_dedup(rows, 80)}
    deduped_df = deduplicate_documents(docs, SimilarityConfig(block_documents=40))
    assert sorted(deduped_df.collect()) == sorted(
        row for row in docs.collect() if row["doc_id"] in canonical_ids
    )


def test_skips_comparisons_within_large_connected_component(spark):
    doc_id = col("id").alias("doc_id")
    component = when(col("id") < 10, col("id")).otherwise(10).alias("component")
    members = spark.range(50_000).select(doc_id, component)
    members = members.withColumns({"hood": lit(0), "places": lit(1)})
    with Scratch() as scratch:
        assert (
            near_dedup._assign_cross_block_tiles(
                members, SimilarityConfig(), scratch
            ).count()
            < 55_000
        )


def test_pages_that_only_share_a_template_are_not_compared_across_blocks(spark):
    template = " ".join(generate_words(random.Random(0), 100))
    pages = [
        (n, " ".join([template, *(f"{n}-{i}" for i in range(20))])) for n in range(500)
    ]
    docs = documents(spark, [*pages, (500, pages[0][1] + " x")])
    sketches_df = near_dedup._compute_sketches(docs, SimilarityConfig(), None)
    members = sketches_df.select("doc_id", lit(0).alias("hood"))
    with Scratch() as scratch:
        candidates_df = near_dedup._filter_by_overlap_bound(
            members, sketches_df, 0.8, scratch
        )
        assert collect_values(candidates_df, "doc_id") == [0, 500]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rows_with_same_id_are_kept_or_dropped_together(spark):
    rows = [(1, "a b c"), (2, "a b c"), (2, "d e f"), (3, "g h"), (3, "i j"), (3, None)]
    deduped_df = deduplicate_documents(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df.collect(), [row for row in rows if row[0] != 2])
