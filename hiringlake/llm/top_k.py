"""Exact top-k inner product search on a bit-sliced index.

The index partitions the vectors into blocks and stores one bitmap over the block's rows for each
bit of each component. A query sums shifted copies of those slices with bitwise adders, which scores
64 rows per machine word, and then scans the sum from its most significant slice down to select the
top rows. See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from hiringlake.llm.documents import get_parallelism
from hiringlake.operators.frames import with_column_once
from hiringlake.operators.ranking import top_per_group
from hiringlake.session import materialize_as_parquet

_INDEX_SCHEMA = "block bigint, vec_ids binary, floors binary, bits int, slices binary"
_QUERY_SCHEMA = "query_block bigint, query_ids binary, weights binary"
_TILES_PER_TASK = 32


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` as ``floor(scale * x)``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. So are
    vectors whose squared norm overflows 64 bits, since their scores could overflow too. The result
    is deduplicated.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**32, floor(scaled))

    df = embeddings.select(col("vec_id").cast("bigint"), "embedding").dropna()
    df = with_column_once(df, "vector", transform("embedding", quantize_component))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(squared_norm < 2.0**63).select("vec_id", "vector").distinct()


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Build a bit-sliced index of the quantized ``vectors``, with one row per block."""
    return materialize_as_parquet(
        _group_by_block(vectors, block_rows).applyInArrow(
            _bit_slice_block, _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 512
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` must be quantized vectors. Rows with the query's own id are excluded, ties go to the
    smaller id, and the shorter of two vectors is zero-padded. Each task processes one query block
    and one index block at a time, so neither side has to fit in memory.
    """
    queries = materialize_as_parquet(
        _group_by_block(queries, block_rows).applyInArrow(_pack_queries, _QUERY_SCHEMA)
    )
    last_block = index.agg(F.max("block")).first()[0] or 0
    last_query_block = queries.agg(F.max("query_block")).first()[0] or 0
    n_tiles = (last_block + 1) * (last_query_block + 1)
    n_partitions = max(
        min(n_tiles, 2 * get_parallelism(index)), n_tiles // _TILES_PER_TASK
    )

    def replicate_blocks(df: DataFrame, join_key: str, max_key: int) -> DataFrame:
        replicated = df.withColumn(
            join_key, explode(sequence(lit(0).cast("bigint"), lit(max_key)))
        )
        return replicated.repartition(n_partitions, "block", "query_block").hint(
            "merge"
        )

    tiles = replicate_blocks(index, "query_block", last_query_block).join(
        replicate_blocks(queries, "block", last_block), ["block", "query_block"]
    )
    candidates = tiles.mapInArrow(
        partial(_search_tiles, k=k), "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(candidates, ["query_id"], [desc("score"), asc("vec_id")], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


class _IndexBlock:
    """One index block. Each component is stored as a non-negative offset from its minimum."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["vec_ids"], np.int64)
        self.floors = np.frombuffer(row["floors"], np.int64)
        self.rows = _pack_bitmap(np.ones(len(self.ids), bool))
        self.bits = row["bits"]
        shape = len(self.floors), self.bits, len(self.rows)
        self.slices = np.frombuffer(row["slices"], np.uint64).reshape(shape)

    def best(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield the ids and scores of each query's top ``k`` rows in this block."""
        n_dims = min(weights.shape[1], len(self.floors))
        weights, magnitudes = weights[:, :n_dims], np.abs(weights[:, :n_dims])
        shifts = np.arange(int(magnitudes.max(initial=1)).bit_length())
        bit_width = self.bits + int(magnitudes.sum(axis=1).max(initial=1)).bit_length()
        shifted = self._shifted(n_dims, len(shifts), bit_width)
        for query_id, weight, magnitude in zip(query_ids, weights, magnitudes):
            component, shift = np.nonzero(magnitude[:, None] >> shifts & 1)
            sums = _add(shifted[(weight[component] < 0).astype(int), component, shift])
            top_idx = _select_top_k(sums, _pack_bitmap(self.ids != query_id), k)
            # A negative weight multiplies the bitwise complement, which is (2**bits - 1) - x.
            offset = weight @ (self.floors[:n_dims] + (weight < 0) * (2**self.bits - 1))
            yield np.full(len(top_idx), query_id), self.ids[top_idx], _decode_sums(
                sums, top_idx
            ) + offset

    def _shifted(self, n_dims: int, n_shifts: int, bit_width: int) -> np.ndarray:
        """Return a view where ``[is_complement, component, shift]`` is that component * 2**shift."""
        padded = np.zeros(
            (2, n_dims, n_shifts - 1 + bit_width, len(self.rows)), np.uint64
        )
        slices = self.slices[:n_dims]
        padded[:, :, n_shifts - 1 : n_shifts - 1 + self.bits] = slices, ~slices
        return sliding_window_view(padded, bit_width, axis=2).swapaxes(3, 4)[:, :, ::-1]


def _add(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced numbers, using 3:2 carry-save adders until two terms remain."""
    while len(terms) > 2:
        third = len(terms) // 3
        a = terms[:third]
        b = terms[third : 2 * third]
        c = terms[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        b[:, 0], b[:, 1:] = 0, carry[:, :-1]
        terms = terms[third:]
    sums = np.bitwise_xor.reduce(terms)
    if len(terms) == 2:
        carries = terms[0] & terms[1]
        for bit in range(1, len(sums)):
            carries[bit] |= sums[bit] & carries[bit - 1]
        sums[1:] ^= carries[:-1]
    return sums


def _select_top_k(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` candidates by sum, breaking ties by row order."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in sums[::-1]:
        tied_with_bit = tied & bitmap
        if np.bitwise_count(selected | tied_with_bit).sum() > k:
            tied = tied_with_bit
        else:
            selected = selected | tied_with_bit
            tied = tied ^ tied_with_bit
    return np.concatenate([_bitmap_to_indices(selected), _bitmap_to_indices(tied)])[:k]


def _decode_sums(sums: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Decode the given rows' sums modulo 2**64. They are exact once the score offset is added."""
    bits = sums[:64, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _group_by_block(vectors: DataFrame, block_rows: int):
    n_blocks = 1 + vectors.count() // block_rows
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block")
    return vectors.select(block, "vec_id", "vector").groupBy("block")


def _as_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("vec_id")
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    has_value = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(block["vector"]).to_numpy()
    return block["vec_id"].to_numpy(), matrix


def _bit_slice_block(block: pa.Table) -> pa.Table:
    ids, matrix = _as_matrix(block)
    min_values = matrix.min(axis=0)
    components = (matrix - min_values).T
    bits = int(components.max(initial=1)).bit_length()
    slices = np.stack(
        [_pack_bitmap(components >> bit & 1) for bit in range(bits)], axis=1
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "vec_ids": [ids.tobytes()],
            "floors": [min_values.tobytes()],
            "bits": pa.array([bits], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _pack_queries(block: pa.Table) -> pa.Table:
    ids, matrix = _as_matrix(block)
    columns = [block["block"][:1], [ids.tobytes()], [matrix.tobytes()]]
    return pa.table(columns, ["query_block", "query_ids", "weights"])


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (tile,) = batch.slice(row_idx, 1).to_pylist()
            ids = np.frombuffer(tile["query_ids"], np.int64)
            weights = np.frombuffer(tile["weights"], np.int64).reshape(len(ids), -1)
            columns = [
                np.concatenate(arrays)
                for arrays in zip(*_IndexBlock(tile).best(ids, weights, k))
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
