"""Detect benchmark contamination in a corpus by fuzzy matching on word-level edit distance.

An item-length window slides over the corpus one word at a time. Windows and items that share a CGK
key (see ``cgk``) become candidate pairs, which are verified by exact edit distance. Computing keys
dominates the cost, so a prefilter skips windows that provably share too few bigrams with the
benchmark; this does not affect the results. The corpus is only scanned, never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hiringlake.llm.arrays import (
    CHUNK_BYTES,
    iter_chunks,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from hiringlake.llm.cgk import prefix_edit_distances, calibrate_walks
from hiringlake.llm.documents import texts, total, without
from hiringlake.llm.words import tokenize_normalized
from hiringlake.operators.joins import broadcast_if_small
from hiringlake.session import materialize_as_parquet

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_SEGMENT_WORDS = 64
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and search settings for contamination detection.

    A passage matches if its word-level edit distance (insertions, deletions and substitutions) is
    at most ``edit_share`` of the item's length. ``recall`` is the approximate recall at that
    threshold; it is higher for closer passages, and exact matches are always found. The benchmark
    is indexed in blocks of ``block_bytes`` of text, with one corpus scan per block. Disabling
    ``screen`` turns off the bigram prefilter, so keys are computed for every window.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    block_bytes: int = 2 * 1024 * 1024
    screen: bool = True
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.edit_share <= 1 / 3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_share must be from 0 to 1/3, and recall between 0 and 1."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find the closest matching passage for each document and benchmark item.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` and ``edits``. ``start`` and the exclusive
    ``end`` are word offsets, where words are lowercased sequences of letters and digits. Ties go to
    the earlier passage. Items longer than 64 words are split evenly into segments, and a match on
    any segment counts as a leak. Items with a null ID or no words never match.
    """
    valid_text = make_valid_utf8("text")
    docs = texts(docs).withColumn("text", valid_text)
    items = benchmark.select(
        col("item_id").cast("bigint"), valid_text.alias("text")
    ).dropna()
    num_blocks = 1 + total(items, octet_length("text") + 8) // config.block_bytes
    block_matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = _BenchmarkIndex(
            block_items.distinct().toArrow().sort_by("item_id"), config
        )
        block_matches.append(
            materialize_as_parquet(docs.mapInArrow(index.scan, _MATCH_SCHEMA))
        )
    closest_match = F.min(struct("edits", "start", "end")).alias("closest")
    leaks = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(closest_match)
    )
    return leaks.select(
        "doc_id", "item_id", "closest.start", "closest.end", "closest.edits"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and minimum ``edits`` per document.

    Null and empty texts never match, and an empty benchmark flags nothing. Duplicate rows each get
    their document's result, rows with a null ID are dropped, and other columns are ignored.
    """
    leaks = find_leaks(docs, benchmark, config).groupBy("doc_id")
    leaks = leaks.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    return (
        texts(docs)
        .join(broadcast_if_small(materialize_as_parquet(leaks)), "doc_id", "left")
        .select(
            "doc_id",
            col("edits").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "edits",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item, leaving the rest unchanged."""
    return without(docs, find_leaks(docs, benchmark, config))


class _BenchmarkSegments:
    """Equal-length benchmark segments and their sorted LSH keys."""

    def __init__(
        self, item_ids: np.ndarray, words: np.ndarray, config: LeakSearchConfig
    ):
        self.item_ids = item_ids
        self.words = words
        self.length = words.shape[1]
        self.edits = int(round(config.edit_share * self.length, 9))
        self.walks = calibrate_walks(words, self.edits, config.recall, config.seed)
        keys = self.walks.keys(words)
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == 0) :]
        self.keys = keys.take(order)
        self.owners = (order // keys.shape[1]).astype(np.int32)

    def possible_starts(
        self, bigram_positions: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return candidate start offsets, given that an edit breaks at most two item bigrams."""
        min_bigrams = self.length - 1 - 2 * self.edits
        max_span = self.length + self.edits - 2
        if min_bigrams < 1:
            return np.arange(num_words)
        min_starts = (bigram_positions[min_bigrams - 1 :] - max_span).clip(0)
        return np.unique(
            concat_ranges(
                min_starts,
                (bigram_positions[: len(min_starts)] - min_starts + 1).clip(0),
            )
        )

    def match(
        self, hashes: np.ndarray, starts: np.ndarray, doc_ends: np.ndarray
    ) -> np.ndarray:
        """Return (item ID, start, end, edits) for matches at ``starts``, bounded by ``doc_ends``."""
        positions = starts[:, None] + np.arange(self.length + self.edits)
        passages = hashes.take(positions, mode="clip") * (positions < doc_ends[:, None])
        keys = self.walks.keys(passages[:, : self.length])
        hit_starts = np.searchsorted(self.keys, keys.ravel())
        hit_counts = np.searchsorted(self.keys, keys.ravel(), "right") - hit_starts
        window_indices = np.repeat(np.arange(keys.size) // keys.shape[1], hit_counts)
        candidate_pairs = np.unique(
            window_indices * len(self.words)
            + self.owners[concat_ranges(hit_starts, hit_counts)]
        )
        window_indices, segment_indices = np.divmod(candidate_pairs, len(self.words))
        distances = prefix_edit_distances(
            self.words[segment_indices], passages[window_indices]
        )
        starts = starts[window_indices]
        edits = distances.min(axis=1)
        columns = [
            self.item_ids[segment_indices],
            starts,
            starts + distances.argmin(axis=1),
            edits,
        ]
        return np.column_stack(columns)[edits <= self.edits]


class _BenchmarkIndex:
    """Index of one benchmark block. A length-n segment sets bit n - 1 in its bigrams' buckets."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        words = tokenize_normalized(items["text"].combine_chunks(), digits=True)
        hashes = words.hashes()
        segments_by_length = defaultdict(list)
        for item_id, item in zip(
            items["item_id"].to_numpy(), np.split(hashes, words.bounds[1:])
        ):
            for segment in (
                np.array_split(item, -(-len(item) // _SEGMENT_WORDS))
                if len(item)
                else []
            ):
                segments_by_length[len(segment)].append((item_id, segment))
        self.groups = [
            _BenchmarkSegments(*map(np.array, zip(*rows)), config)
            for rows in segments_by_length.values()
        ]
        self.cells = np.zeros(2 ** (4 * len(hashes)).bit_length(), np.uint64)
        for group in self.groups:
            buckets = self._cells_of(group.words) if config.screen else slice(None)
            self.cells[buckets] |= 1 << (group.length - 1)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the closest matching passage for each document and item."""
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = tokenize_normalized(chunk["text"], digits=True)
            matches = [
                np.empty((0, 4), np.int64),
                *self._matches(words.hashes(), words.bounds),
            ]
            item_ids, starts, ends, edits = np.vstack(matches).T
            row_indices = np.searchsorted(words.bounds, starts, "right") - 1
            pair_keys = (
                np.unique(item_ids, return_inverse=True)[1] * len(chunk) + row_indices
            )
            order = np.lexsort((starts, edits, pair_keys))
            best_indices = order[run_offsets(pair_keys[order])[:-1]]
            doc_starts = words.bounds[row_indices]
            columns = (
                chunk["doc_id"].to_numpy()[row_indices],
                item_ids,
                starts - doc_starts,
                ends - doc_starts,
            )
            names = ["doc_id", "item_id", "start", "end", "edits"]
            yield pa.record_batch(
                [column[best_indices] for column in (*columns, edits)], names
            )

    def _matches(
        self, hashes: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        length_masks = self.cells.take(self._cells_of(hashes))
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        for group in self.groups:
            bigram_positions = hit_positions[
                length_masks & (1 << (group.length - 1)) != 0
            ]
            starts = group.possible_starts(bigram_positions, len(hashes))
            for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
                yield group.match(
                    hashes,
                    batch_starts,
                    doc_offsets[np.searchsorted(doc_offsets, batch_starts, "right")],
                )

    def _cells_of(self, hashes: np.ndarray) -> np.ndarray:
        bigram_hashes = splitmix64(hashes[..., :-1] * 3 + hashes[..., 1:])
        return (bigram_hashes & (len(self.cells) - 1)).view(np.int64)
