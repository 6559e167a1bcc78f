"""Exact substring deduplication: remove passages that already occur earlier in the corpus.

Each sliding window of words gets a 64-bit Rabin-Karp hash. Tasks first deduplicate within each
batch, so the hash of a very common passage is shuffled only once per batch. The remaining windows
are shuffled to buckets, packed into one row per batch and bucket, and each bucket keeps the first
occurrence of every hash. A second, independent hash selects the bucket, and the bucket count scales
with the input, so the per-window collision probability stays near 1e-13 at any corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hiringlake.llm.arrays import (
    pack_by_bucket,
    iter_chunks,
    concat_ranges,
    splitmix64,
    unpack,
)
from hiringlake.llm.documents import get_parallelism, texts, total
from hiringlake.llm.words import TokenizedTexts, rolling_hashes
from hiringlake.operators.joins import broadcast_if_small, look_up
from hiringlake.schemas import column_names
from hiringlake.session import Scratch, materialize_as_parquet

# Bytes of text hashed per chunk, and the target amount of source text per bucket.
_BUCKET_BYTES = 4 * 1024 * 1024
_WINDOW_SCHEMA = "bucket bigint, doc_id binary, part binary, start binary, hash binary"
_WINDOW_COLUMNS = column_names(_WINDOW_SCHEMA)
_POSITION_SCHEMA = "doc_id bigint, part bigint, start int"


def find_removal_intervals(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``removed`` for each text that contains a duplicate window.

    A window is a duplicate if the same words occur in a document with a smaller id, or earlier in
    the same document. ``removed`` lists the maximal word intervals covered by duplicate windows,
    each with a ``start`` and an exclusive ``end``. Words are delimited by ASCII whitespace.

    ``part`` is 0 unless different texts share an id. In that case it is the text's ``xxhash64``,
    and the text with the smaller part is treated as the earlier one.
    """
    return _compute_intervals(*_get_texts_and_size(docs), window)


def remove_repeated_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed``.

    The intervals from :func:`find_removal_intervals` are removed along with their trailing
    whitespace; the rest of the text is unchanged. Texts shorter than one window are kept intact,
    and null texts are treated as empty. Duplicate rows count as one occurrence and get the same
    result, while different texts that share an id are processed separately. Rows with a null id
    are dropped, and other columns are ignored.
    """
    texts_df, size = _get_texts_and_size(docs)
    intervals = broadcast_if_small(_compute_intervals(texts_df, size, window))
    joined = texts_df.join(intervals, ["doc_id", "part"], "left")
    schema = (
        "doc_id bigint, text string, n_words bigint, n_removed bigint,"
        " removed array<struct<start: int, end: int>>"
    )
    return joined.withColumn("removed", coalesce("removed", array())).mapInArrow(
        _cut, schema
    )


def _get_texts_and_size(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's ``doc_id``, ``part`` and ``text``, and the total text size in bytes."""
    docs, text_hash = texts(docs), xxhash64("text")
    id_stats = docs.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("size"),
        (F.min(text_hash) < F.max(text_hash)).alias("split"),
    )
    with Scratch() as scratch:
        id_stats = scratch.write(id_stats)
        size, conflicting_ids = total(id_stats, "size"), id_stats.where("split").drop(
            "size"
        )
        if conflicting_ids.isEmpty():
            return docs.withColumn("part", lit(0).cast("bigint")), size
        conflicting_ids = materialize_as_parquet(conflicting_ids)
    flagged = look_up(docs, conflicting_ids, "doc_id", ["text"], "left")
    part = when(col("split"), text_hash).otherwise(0).alias("part")
    return flagged.select("doc_id", "text", part), size


def _compute_intervals(texts_df: DataFrame, size: int, window: int) -> DataFrame:
    buckets = max(get_parallelism(texts_df), size // _BUCKET_BYTES)
    windows = texts_df.mapInArrow(
        partial(_hash_windows, window=window, buckets=buckets), _WINDOW_SCHEMA
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        _find_repeated_windows, _POSITION_SCHEMA
    )
    starts = sort_array(collect_list("start")).alias("starts")
    # A document's duplicates are spread across all buckets, so map-side aggregation would not help.
    grouped = (
        duplicates.repartition("doc_id", "part").groupBy("doc_id", "part").agg(starts)
    )
    merged = _merge(col("starts"), window).alias("removed")
    return materialize_as_parquet(grouped.select("doc_id", "part", merged))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _BUCKET_BYTES):
        hashes, bucket_hashes, positions = _windows(chunk, window)
        first_idx, is_duplicate = _find_first_occurrences(hashes, positions)
        yield _pack_positions(
            bucket_hashes[first_idx] % buckets,
            positions.take(first_idx),
            hash=hashes[first_idx],
        )
        duplicates = positions.filter(is_duplicate)
        doc_keys = duplicates["doc_id"].to_numpy() ^ duplicates["part"].to_numpy()
        yield _pack_positions(splitmix64(doc_keys) % buckets, duplicates)


def _windows(
    chunk: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return the content hash, bucket hash and position of each window."""
    words = TokenizedTexts(chunk["text"])
    counts = np.maximum(words.counts - window + 1, 0)
    first_word_idx = concat_ranges(words.bounds[:-1], counts)
    word_hashes = words.hashes()
    hashes = rolling_hashes(word_hashes, first_word_idx, window)
    bucket_hashes = rolling_hashes(splitmix64(word_hashes), first_word_idx, window)
    key_columns = {
        name: np.repeat(chunk[name].to_numpy(), counts) for name in ("doc_id", "part")
    }
    starts = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
    return hashes, bucket_hashes, pa.record_batch({**key_columns, "start": starts})


def _pack_positions(
    buckets: np.ndarray, positions: pa.RecordBatch, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack positions into one row per bucket.

    To reduce shuffle size, ``part`` is null when all its values are 0, as they nearly always are.
    """
    columns = {name: positions[name].to_numpy() for name in positions.column_names}
    if not columns["part"].any():
        del columns["part"]
    packed = pack_by_bucket(buckets, **columns, **extra_columns)
    for missing_column in {"part", "hash"}.difference(packed.column_names):
        packed = packed.append_column(
            missing_column, pa.nulls(len(packed), pa.binary())
        )
    return packed.select(_WINDOW_COLUMNS)


def _unpack_positions(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack the output of :func:`_pack_positions` into one row per position."""
    doc_ids, offsets = unpack(packed["doc_id"], np.int64)
    has_parts = packed["part"].is_valid().to_numpy(zero_copy_only=False)
    parts = np.zeros_like(doc_ids)
    parts[np.repeat(has_parts, np.diff(offsets))] = unpack(
        packed["part"].drop_null(), np.int64
    )[0]
    starts = unpack(packed["start"], np.int32)[0]
    return pa.record_batch({"doc_id": doc_ids, "part": parts, "start": starts})


def _find_first_occurrences(
    hashes: np.ndarray, positions: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's earliest window and a mask of the windows that start later."""
    codes, uniques = pd.factorize(hashes)
    candidates = np.arange(len(hashes))
    for sort_key in (column.to_numpy() for column in positions.columns):
        min_by_hash = np.full(
            len(uniques), np.iinfo(sort_key.dtype).max, sort_key.dtype
        )
        np.minimum.at(min_by_hash, codes[candidates], sort_key[candidates])
        candidates = candidates[sort_key[candidates] == min_by_hash[codes[candidates]]]
        if len(candidates) == len(uniques):
            break
    first_idx = np.empty(len(uniques), np.int64)
    is_duplicate = np.ones(len(hashes), bool)
    first_idx[codes[candidates]], is_duplicate[candidates] = candidates, False
    return first_idx, is_duplicate


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows, keeping only each hash's earliest position in memory."""
    hashes = np.empty(0, np.uint64)
    first_positions = []
    for batch in batches:
        yield _unpack_positions(batch.filter(batch["hash"].is_null()))
        batch = batch.filter(batch["hash"].is_valid())
        hashes = np.concatenate([hashes, unpack(batch["hash"], np.uint64)[0]])
        positions = pa.concat_batches([*first_positions, _unpack_positions(batch)])
        first_idx, is_duplicate = _find_first_occurrences(hashes, positions)
        yield positions.filter(is_duplicate)
        hashes = hashes[first_idx]
        first_positions = [positions.take(first_idx)]


def _merge(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be sorted."""

    def is_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window, lit(True))

    first_starts = F.filter(starts, lambda start, i: is_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: is_gap(start, get(starts, i + 1)))
    return zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("start"), (b + window).alias("end")),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, deduped_texts, n_removed = TokenizedTexts(chunk["text"]), [], []
        for row_idx, removed in enumerate(chunk["removed"].to_pylist()):
            start = words.offsets[row_idx]
            end = words.offsets[row_idx + 1] - 1
            word_offsets = np.append(
                words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]], end
            )
            bounds = [
                start,
                *(word_offsets[i] for interval in removed for i in interval.values()),
                end,
            ]
            deduped_texts.append(
                b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
            n_removed.append(
                sum(interval["end"] - interval["start"] for interval in removed)
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": chunk["removed"],
            }
        )
