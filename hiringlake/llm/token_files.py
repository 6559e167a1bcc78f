"""Read and write token ids as compact binary shards, ordered by document id.

Token ids are replaced by their corpus frequency rank, so the most frequent take one byte. A token
folder contains:

``vocabulary``
    A Parquet table of each ``token_id`` in the corpus, with its ``count`` and ``rank``.
``shards``
    The shard files. Each contains the magic bytes ``SVB1``, the document count (uint32), the
    document ids (int64) and token counts (uint32), followed by the ``varbyte`` control and data
    bytes, all little-endian.
``manifest``
    A Parquet table with each shard's ``file``, its ``start`` token offset in the corpus, its token
    and document counts, its document id range and its ``crc32``. Spark commits it last and it lists
    only files from successful tasks, so orphaned files from a lost executor are never read.
"""

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    make_valid_utf8,
    octet_length,
    row_number,
    spark_partition_id,
)
from tokenizers import Tokenizer

from hiringlake.functions.expressions import nested_literal
from hiringlake.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    pack,
    run_offsets,
    unpack,
)
from hiringlake.llm.documents import get_parallelism, texts, total
from hiringlake.llm.encoding import (
    CachedWordEncoder,
    encode_texts,
    encodes_word_by_word,
)
from hiringlake.llm.varbyte import decode, encode
from hiringlake.schemas import column_names
from hiringlake.session import Scratch
from hiringlake.sources.folder import Folder

_MAGIC = b"SVB1"
_TEXT_BYTES_PER_TASK = 160 * 1024 * 1024
_SHARDS_PER_TASK = 32
_ENCODED_SCHEMA = (
    "doc_id bigint, part int, start bigint, ids binary, token_id bigint, count bigint"
)
_ENCODED_COLUMNS = column_names(_ENCODED_SCHEMA)
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_documents bigint,"
    " first_doc_id bigint, last_doc_id bigint, crc32 bigint"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 2**21,
) -> None:
    """Tokenize each text, append ``eos_id``, and write a new token folder at ``path``.

    No other special tokens are added, so a null or empty text encodes to just ``eos_id``. Duplicate
    rows are preserved, because a data mix upsamples documents on purpose. Rows with a null id are
    dropped, and other columns are ignored. Each shard holds whole documents totaling about
    ``shard_tokens`` tokens, and empty input produces no shards. ``path`` must be on a file system
    that pyarrow can also open.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_token_id = max(eos_id, *tokenizer.get_vocab().values())
    folder = Folder(docs.sparkSession, path)
    docs = texts(docs)

    n_partitions = max(
        get_parallelism(docs),
        1 + total(docs, octet_length("text")) // _TEXT_BYTES_PER_TASK,
    )
    sorted_docs = docs.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_docs = sorted_docs.withColumns(
        {"text": make_valid_utf8("text"), "part": spark_partition_id()}
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    use_word_cache = encodes_word_by_word(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (
            CachedWordEncoder(tokenizer_bc.value)
            if use_word_cache
            else partial(encode_texts, tokenizer_bc.value)
        )
        return _encode_batches(batches, encoder, eos_id, max_token_id)

    with Scratch() as scratch:
        encoded = scratch.write(
            sorted_docs.mapInArrow(encode_partition, _ENCODED_SCHEMA)
        )
        counts = encoded.filter("token_id IS NOT NULL")
        rank = row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
        vocabulary = counts.groupBy("token_id").agg(F.sum("count").alias("count"))
        vocabulary.withColumn("rank", rank).write.parquet((folder / "vocabulary").path)

        by_rank = _ids_by_rank(folder)
        ranks = np.zeros(max_token_id + 1, np.min_scalar_type(max_token_id))
        ranks[by_rank] = np.arange(len(by_rank))
        partition_sizes = dict(counts.groupBy("part").sum("count").collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        start = (
            col("start") + nested_literal(list(offsets), "array<bigint>")[col("part")]
        )
        encoded_docs = encoded.filter("ids IS NOT NULL").select(
            "doc_id", start.alias("start"), "ids"
        )

        (folder / "shards").create()
        write = partial(
            _write_shards, uri=(folder / "shards").uri, ranks=ranks, size=shard_tokens
        )
        encoded_docs.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(
            (folder / "manifest").path
        )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token folder.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids as
    little-endian uint32, ready for ``numpy.frombuffer``. A corrupt shard fails the job.
    """
    folder = Folder(spark, path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").pattern
    )
    n_partitions = max(get_parallelism(manifest), manifest.count() // _SHARDS_PER_TASK)
    read = partial(
        _read_shards, uri=(folder / "shards").uri, by_rank=_ids_by_rank(folder)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartition(n_partitions).mapInArrow(read, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder, eos_id: int, max_token_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document with its offset in the partition, then a count row per token id."""
    counts = np.zeros(max_token_id + 1, np.int64)
    token_offset = 0
    for chunk in iter_chunks(batches):
        ids, offsets = encoder(chunk["text"])
        ids = np.insert(
            ids.astype(np.min_scalar_type(max_token_id)), offsets[1:], eos_id
        )
        offsets = offsets + np.arange(len(offsets))
        nulls = pa.nulls(len(chunk), pa.int64())
        columns = [
            chunk["doc_id"],
            chunk["part"],
            token_offset + offsets[:-1],
            pack(ids, offsets),
        ]
        yield pa.record_batch([*columns, nulls, nulls], _ENCODED_COLUMNS)
        counts += np.bincount(ids, minlength=len(counts))
        token_offset += len(ids)
    if len(used_ids := np.flatnonzero(counts)):
        nulls = pa.nulls(len(used_ids), pa.int64())
        part = pa.repeat(chunk["part"][0], len(used_ids))
        columns = [
            nulls,
            part,
            nulls,
            pa.nulls(len(used_ids), pa.binary()),
            used_ids,
            counts[used_ids],
        ]
        yield pa.record_batch(columns, _ENCODED_COLUMNS)


def _ids_by_rank(folder: Folder) -> np.ndarray:
    """Collect token ids in rank order. The result is bounded by the tokenizer's vocabulary size."""
    vocabulary = folder.spark.read.parquet((folder / "vocabulary").pattern).toArrow()
    return vocabulary.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype, size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_id, rows)``, starting a new shard every ``size`` tokens and at offset gaps."""
    prev_shard_id, prev_bucket, prev_end = 0, -1, -1
    for batch in filter(len, batches):
        starts = batch["start"].to_numpy()
        ends = starts + np.diff(unpack(batch["ids"], id_dtype)[1])
        is_gap = starts != np.append(prev_end, ends[:-1])
        shard_ids = prev_shard_id + np.cumsum(
            is_gap | (np.diff(starts // size, prepend=prev_bucket) != 0)
        )
        for start, end in pairwise(run_offsets(shard_ids)):
            yield shard_ids[start], batch.slice(start, end - start)
        prev_shard_id = shard_ids[-1]
        prev_bucket = starts[-1] // size
        prev_end = ends[-1]


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, ranks: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for _, group in groupby(
        _split_into_shards(batches, ranks.dtype, size), key=lambda pair: pair[0]
    ):
        shard = pa.Table.from_batches(rows for _, rows in group)
        (ids, offsets), doc_ids = (
            unpack(shard["ids"], ranks.dtype),
            shard["doc_id"].to_numpy(),
        )
        header = (
            np.array([len(shard)], "<u4"),
            doc_ids.astype("<i8"),
            np.diff(offsets).astype("<u4"),
        )
        content = b"".join([_MAGIC, *header, *encode(ranks.take(ids))])
        start = shard["start"][0].as_py()
        filename = f"{start:020d}-{uuid.uuid4().hex[:12]}.svb"
        with fs.open_output_stream(f"{folder}/{filename}") as stream:
            stream.write(content)
        entry = {
            "file": filename,
            "start": start,
            "n_tokens": len(ids),
            "n_documents": len(shard),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "crc32": zlib.crc32(content),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as stream:
            content = stream.readall()
        if not content.startswith(_MAGIC) or zlib.crc32(content) != entry["crc32"]:
            raise OSError(f"The token shard {entry['file']} is damaged.")
        n_docs = int.from_bytes(content[4:8], "little")
        offsets = lengths_to_offsets(
            np.frombuffer(content, "<u4", n_docs, 8 + 8 * n_docs)
        )
        payload = np.frombuffer(content, np.uint8, offset=8 + 12 * n_docs)
        ranks = decode(*np.split(payload, [-(-offsets[-1] // 4)]), offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": np.frombuffer(content, "<i8", n_docs, 8),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(by_rank.take(ranks), offsets),
            }
        )
