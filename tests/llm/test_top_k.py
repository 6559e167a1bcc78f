"""Test bit-sliced top-k search against brute-force inner products."""

import math
import random
from operator import mul

import pytest

from hiringlake.llm import top_k
from tests.comparison import assert_same_rows
from tests.llm.corpora import add_conflicting_columns
from tests.samples import table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(mul, query, v)), n) for n, v in vectors.items() if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search(spark, rows, k, block_rows=70):
    vectors = top_k.quantize(
        add_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    )
    return top_k.search(
        top_k.build_index(vectors, block_rows), vectors, k, block_rows
    ).collect()


@pytest.mark.parametrize("spread, components", [(1, 33), (1 / 256, 3), (3e6, 7)])
def test_matches_brute_force_across_multiple_blocks(spark, spread, components):
    rng = random.Random(0)
    vectors = [
        [rng.uniform(-spread, spread) for _ in range(components)] for _ in range(209)
    ]
    rows = list(enumerate(vectors, -9))
    assert_same_rows(search(spark, rows, 5), list(brute_force_top_k(rows, 5)))


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid = [
        (1, [1.0, -1.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.5]),
        (5, [1.0, -1.0, 9.0]),
    ]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
    ]
    actual = search(spark, [*valid, valid[0], (None, [1.0]), *invalid], 9, block_rows=2)
    assert_same_rows(actual, list(brute_force_top_k(valid, 9)))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbors_for_fewer_than_two_vectors(spark, rows):
    assert search(spark, rows, 5) == []
