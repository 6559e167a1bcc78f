"""Executor-side near-deduplication: shingling, bottom-k sketching and per-tile comparison."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hiringlake.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    run_offsets,
)
from hiringlake.llm.words import TokenizedTexts, rolling_hashes


def min_sample_overlap(threshold: float, sample_size, unsampled_fraction=1):
    """Return the minimum plausible overlap in a sample of the union of two sets at the threshold.

    The bound is six standard deviations below the mean, minus two for the skew of small samples.
    ``unsampled_fraction`` is the share of the union outside the sample. Accepts arrays or columns.
    """
    return (
        threshold * sample_size
        - 6 * (sample_size * threshold * (1 - threshold) * unsampled_fraction) ** 0.5
        - 2
    )


def shingle_sets(text: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words."""
    words = TokenizedTexts(pc.ascii_lower(text))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
    hashes = rolling_hashes(
        words.hashes(), concat_ranges(words.bounds[:-1], counts), lengths
    )
    sorted_hashes = map(
        np.sort, np.split(hashes.view(np.int64), lengths_to_offsets(counts)[1:-1])
    )
    return [values[run_offsets(values)[:-1]] for values in sorted_hashes]


def sketches(
    batches: Iterator[pa.RecordBatch], words: int, size: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's cardinality, 128-bit digest and bottom-k sketch (k = ``size``)."""
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(values) for values in sets],
                "digest": [xxhash.xxh3_128_digest(values) for values in sets],
                "sketch": pa.array(
                    [values[:size] for values in sets], pa.list_(pa.int64())
                ),
            }
        )


def link_tile(tile: pa.Table, threshold: float, sketch_size: int) -> pa.Table:
    """Compare documents in blocks ``low`` and ``high``, and merge the components of similar pairs.

    Pairs that are already connected are skipped. The rest must pass a size filter, a similarity
    estimate from the sketch of their union, and then an exact Jaccard check. Returns one row for
    each component that was merged into a component with a smaller id.
    """
    sets = _RankEncodedSets(tile["sketch"], sketch_size)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    sizes = sets.sizes
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    blocks = tile["block"].to_numpy()
    is_pending = blocks == tile["high"][0].as_py()

    def meets_threshold(overlap: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold_ratio.denominator
            >= union_size * threshold_ratio.numerator
        )

    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[row] = False
        passes_size_filter = meets_threshold(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (components != components[row])
        )
        if len(candidates):
            overlap, sample_size = sets.sampled_overlaps(row, candidates)
            candidates = candidates[
                overlap >= min_sample_overlap(threshold, sample_size)
            ]
        if len(candidates):
            overlap = sets.overlaps(row, candidates)
            candidates = candidates[
                meets_threshold(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
        if len(candidates):
            merged_ids = components[np.append(candidates, row)]
            components[np.isin(components, merged_ids)] = merged_ids.min()
    nodes, first_rows = np.unique(initial_components, return_index=True)
    is_relabeled = components[first_rows] != nodes
    return pa.table(
        {"node": nodes[is_relabeled], "component": components[first_rows][is_relabeled]}
    )


class _RankEncodedSets:
    """A tile's shingle sets, with each hash encoded as its dense rank within the tile."""

    def __init__(self, sets: pa.ChunkedArray, sketch_size: int):
        uniques, self.ranks = np.unique(
            pc.list_flatten(sets).to_numpy(), return_inverse=True
        )
        self.bounds = lengths_to_offsets(pc.list_value_length(sets).to_numpy())
        self.sizes = np.diff(self.bounds)
        self._marks = np.zeros(len(uniques), bool)
        positions = self.bounds[:-1, None] + np.arange(sketch_size)
        self._padding = len(uniques)
        self._sketches = self.ranks.take(positions, mode="clip").astype(np.int32)
        self._sketches[positions >= self.bounds[1:, None]] = self._padding

    def sampled_overlaps(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's overlap within the sketch of its union, and that sketch's size."""
        size = self._sketches.shape[1]
        merged = np.empty((len(candidates), 2 * size), np.int32)
        merged[:, :size], merged[:, size:] = (
            self._sketches[row],
            self._sketches[candidates],
        )
        merged.sort(axis=1)
        is_valid = merged[:, 1:] != self._padding
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        rank = (is_valid & ~is_duplicate).cumsum(axis=1, dtype=np.int32)
        return (is_valid & is_duplicate & (rank < size)).sum(axis=1), np.minimum(
            rank[:, -1] + 1, size
        )

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the set at ``row`` and each candidate."""
        row_ranks = self.ranks[self.bounds[row] : self.bounds[row + 1]]
        self._marks[row_ranks] = True
        hits = self._marks.take(
            self.ranks.take(
                concat_ranges(self.bounds[candidates], self.sizes[candidates])
            )
        )
        self._marks[row_ranks] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
