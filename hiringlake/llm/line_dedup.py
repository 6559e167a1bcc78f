"""Line-level deduplication across documents.

Two Bloom filters track the line hashes seen at least once and at least twice. Only candidate lines
that match the second filter are shuffled. Candidates are then counted by exact text, so a false
positive shuffles an extra row but never removes a line.

The filters are built map-side and merged, and the second one is broadcast. If it exceeds the
broadcast limit, the filters are sharded across tasks and the 8-byte hashes are shuffled to the
shards instead. Both strategies produce the same result.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from hiringlake.llm.arrays import (
    CHUNK_BYTES,
    pack_by_bucket,
    iter_chunks,
    pack,
    splitmix64,
    unpack,
)
from hiringlake.llm.documents import ASCII_WHITESPACE, get_parallelism, texts, total
from hiringlake.operators.joins import broadcast_if_small, broadcast_limit, look_up
from hiringlake.session import Scratch, materialize_as_parquet

# Each hash sets four bits in one 64-bit cell. At this load, the false positive rate is 1 in 200.
_LINES_PER_CELL = 4
_CELLS_PER_SEGMENT = 2**13
_CELLS_PER_SHARD = 2**19
_CANDIDATE_SCHEMA = "doc_id bigint, part bigint, line int, key string"


def find_lines_to_drop(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 2,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``dropped``, the sorted zero-based line numbers to remove.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If
    a key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents,
    its lines are kept only in the document with the lowest (``first``) or highest (``last``) id.
    ``part`` is the ``xxhash64`` of the text and distinguishes different texts that share an id.
    """
    docs = _with_text_hash(docs)
    keep_agg = {"first": F.min, "last": F.max}[keep]
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    cells = 1 + total(docs, newline_count + 1) // _LINES_PER_CELL
    find_candidates = (
        _find_candidates_by_broadcast
        if 8 * cells <= broadcast_limit(docs)
        else _find_candidates_by_shard
    )
    with Scratch() as scratch:
        candidates = scratch.write(find_candidates(docs, cells, min_length))
        duplicate_keys = candidates.groupBy("key").agg(
            count_distinct("doc_id").alias("documents"),
            keep_agg("doc_id").alias("keeper"),
        )
        duplicate_keys = scratch.write(
            duplicate_keys.where(col("documents") >= min_documents)
        )
        lines_to_drop = look_up(candidates, duplicate_keys, "key", ["doc_id"]).where(
            "doc_id != keeper"
        )
        line_numbers = sort_array(collect_set("line")).alias("dropped")
        return materialize_as_parquet(
            lines_to_drop.groupBy("doc_id", "part").agg(line_numbers)
        )


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 2,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds only, and null or empty text counts as one empty line. Lines found
    by :func:`find_lines_to_drop` are removed and the rest are unchanged. Rows that share an id
    count as one document, but the lines to drop are tracked separately for each text. Rows with a
    null id are dropped, and other columns are ignored.
    """
    lines_to_drop = broadcast_if_small(
        find_lines_to_drop(docs, min_length, min_documents, keep)
    )
    joined = _with_text_hash(docs).join(lines_to_drop, ["doc_id", "part"], "left")
    joined = joined.withColumn("lines", split("text", "\n"))
    n_lines = size("lines")
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return joined.select(
        "doc_id",
        coalesce(deduplicated_text, "text").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
    )


class DuplicateBloomFilters:
    """Bloom filters of the hashes seen at least ``once`` and at least ``twice``."""

    def __init__(self, cells: int):
        self.once, self.twice = np.zeros((2, cells), np.uint64)

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add hashes to the filters and return a boolean mask of probable duplicates."""
        cells, masks = _bloom_cells_and_masks(hashes, len(self.once))
        is_duplicate = might_contain(self.once, hashes) | pd.Index(hashes).duplicated()
        np.bitwise_or.at(self.twice, cells[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(self.once, cells, masks)
        return is_duplicate

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        """Merge another task's filters. Bits set in both ``once`` filters are set in ``twice``."""
        self.twice |= twice | (self.once & once)
        self.once |= once


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the Bloom filter."""
    cells, masks = _bloom_cells_and_masks(hashes, len(bloom_filter))
    return bloom_filter[cells] & masks == masks


class _HashedLines:
    """The lines in a batch whose keys meet ``min_length``, with a hash of each key."""

    def __init__(self, chunk: pa.RecordBatch, min_length: int):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), ASCII_WHITESPACE)
        row_indices = pc.list_parent_indices(lines)
        line_numbers = (
            np.arange(len(keys), dtype=np.int32)
            - lines.offsets.take(row_indices).to_numpy()
        )
        doc_columns = {
            name: chunk[name].take(row_indices) for name in ("doc_id", "part")
        }
        columns = {**doc_columns, "line": line_numbers, "key": keys}
        self.rows = pa.record_batch(columns).filter(
            pc.utf8_length(keys).to_numpy() >= min_length
        )
        self.doc_ids = self.rows["doc_id"].to_numpy()
        keys = self.rows["key"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)
        )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return texts(docs).withColumn("part", xxhash64("text"))


def _bloom_cells_and_masks(
    hashes: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_positions = hashes[:, None] >> np.array([40, 46, 52, 58], np.uint64) & 63
    return splitmix64(hashes) % cells, np.bitwise_or.reduce(
        np.uint64(1) << bit_positions, axis=1
    )


def _find_candidates_by_broadcast(
    docs: DataFrame, cells: int, min_length: int
) -> DataFrame:
    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = DuplicateBloomFilters(cells)
        for chunk in iter_chunks(batches):
            filters.add(_HashedLines(chunk, min_length).hashes)
        offsets = np.append(np.arange(0, cells, _CELLS_PER_SEGMENT), cells)
        columns = [
            offsets[:-1],
            pack(filters.once, offsets),
            pack(filters.twice, offsets),
        ]
        yield pa.record_batch(columns, ["segment", "once", "twice"])

    # Each task emits full-size filters, so coalesce to one task per core instead of one per file.
    partial_filters = docs.coalesce(get_parallelism(docs)).mapInArrow(
        build_filters, "segment long, once binary, twice binary"
    )
    merged = partial_filters.groupBy("segment").applyInArrow(
        _merge_segment, "segment long, twice binary"
    )
    duplicate_filter = unpack(merged.toArrow().sort_by("segment")["twice"], np.uint64)[
        0
    ]
    duplicate_filter = docs.sparkSession.sparkContext.broadcast(duplicate_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = _HashedLines(chunk, min_length)
            yield lines.rows.filter(might_contain(duplicate_filter.value, lines.hashes))

    return docs.mapInArrow(probe_filter, _CANDIDATE_SCHEMA)


def _merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = None
    for batch in batches:
        once, twice = (unpack(batch[name], np.uint64)[0] for name in ("once", "twice"))
        merged = merged or DuplicateBloomFilters(len(once) // len(batch))
        for filters in zip(once.reshape(len(batch), -1), twice.reshape(len(batch), -1)):
            merged.merge(*filters)
    yield pa.record_batch(
        {"segment": batch["segment"][:1], "twice": [merged.twice.tobytes()]}
    )


def _find_candidates_by_shard(
    docs: DataFrame, cells: int, min_length: int
) -> DataFrame:
    shards = max(get_parallelism(docs), cells // _CELLS_PER_SHARD)
    partition_by_shard = partial(
        _partition_hashes, shards=shards, min_length=min_length
    )
    candidates = (
        docs.mapInArrow(
            partition_by_shard,
            "bucket bigint, doc_ids binary, hashes binary, is_sure binary",
        )
        .groupBy("bucket")
        .applyInArrow(_probe_shard, "doc_id bigint, hash bigint")
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("suspected"))
    )

    def select_candidate_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = _HashedLines(chunk, min_length)
            candidate_hashes = chunk["suspected"].flatten().to_numpy()
            yield lines.rows.filter(
                np.isin(lines.hashes.view(np.int64), candidate_hashes)
            )

    return docs.join(candidates, "doc_id").mapInArrow(
        select_candidate_lines, _CANDIDATE_SCHEMA
    )


def _partition_hashes(
    batches: Iterator[pa.RecordBatch], shards: int, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Partition line hashes across shards.

    A shard needs only the first two occurrences of a hash per batch. Later occurrences are known
    duplicates that can go to any shard, so they are distributed by document id to avoid skew.
    """
    for chunk in iter_chunks(batches, 8 * CHUNK_BYTES):
        lines = _HashedLines(chunk, min_length)
        is_known_duplicate = (
            pd.Series(lines.hashes).groupby(lines.hashes).cumcount().to_numpy() > 1
        )
        shard_ids = (
            np.where(is_known_duplicate, splitmix64(lines.doc_ids), lines.hashes)
            % shards
        )
        yield pack_by_bucket(
            shard_ids,
            doc_ids=lines.doc_ids,
            hashes=lines.hashes,
            is_sure=is_known_duplicate,
        )


def _probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a shard's candidate hashes, buffering only first occurrences until the filters are built."""
    filters = DuplicateBloomFilters(_CELLS_PER_SHARD)
    pending = []
    for batch in batches:
        hashes = unpack(batch["hashes"], np.uint64)[0]
        is_known_duplicate = unpack(batch["is_sure"], bool)[0]
        columns = [unpack(batch["doc_ids"], np.int64)[0], hashes.view(np.int64)]
        rows = pa.record_batch(columns, ["doc_id", "hash"])
        is_duplicate = is_known_duplicate.copy()
        is_duplicate[~is_known_duplicate] = filters.add(hashes[~is_known_duplicate])
        yield rows.filter(is_duplicate)
        pending.append(rows.filter(~is_duplicate))
    for rows in pending:
        yield rows.filter(
            might_contain(filters.twice, rows["hash"].to_numpy().view(np.uint64))
        )
