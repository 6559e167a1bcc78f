"""A quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of
those vectors. The sum-of-squares identity computes a document's interaction term in time linear in
its number of features. See Rendle, "Factorization Machines" (2010).
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from hiringlake.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    pack,
    concat_ranges,
    unpack,
)
from hiringlake.llm.documents import texts, total
from hiringlake.llm.words import TokenizedTexts
from hiringlake.session import Scratch

_NUM_HASH_FEATURES = 2**18
_NUM_BINS = 12
_PUNCTUATION = ".,;:?"
_BYTE_CLASSES = tuple(
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (
        string.ascii_uppercase,
        string.digits,
        "\n",
        _PUNCTUATION,
        set(string.punctuation) - set(_PUNCTUATION),
    )
)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Fitted model with one row per hashed feature (weight, latent vector). Row 0 is the bias."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    sample_rows: int = 10_000,
    sample_bytes: int = 64 * 1024 * 1024,
    tolerance: float = 1e-3,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document text and ``metadata`` columns.

    Training uses at most ``sample_rows`` labelled documents, sampled by a hash of the id and capped
    at roughly ``sample_bytes`` of features. It stops when an epoch improves the mean log loss by
    less than ``tolerance``. Labels other than 0 and 1 are ignored, and multiple labels for one
    document are averaged. With no valid labels, the model scores every document 0.5.
    """
    input_df = texts(docs, _hash_metadata(docs, metadata).alias("metadata"))
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    sampled_labels_df = (
        labels.filter(col("quality").cast("double").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(input_df, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit("sample")))
        .limit(sample_rows)
    )
    with Scratch() as scratch:
        sample_df = input_df.join(broadcast(sampled_labels_df), "doc_id")
        schema = "doc_id bigint, label double, slots binary, values binary"
        sample_df = scratch.write(
            sample_df.mapInArrow(_build_examples, schema).distinct()
        )
        sample_fraction = sample_bytes / max(
            1, 2 * total(sample_df, octet_length("slots"))
        )
        examples = (
            sample_df.filter(uniform_hash < sample_fraction).toArrow().sort_by("doc_id")
        )
    return QualityModel(_train(examples, rank, tolerance), tuple(metadata))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is high quality.

    Null text is treated as empty, and null metadata as a separate category. Duplicate rows are each
    scored, rows with a null id are dropped, and other columns are ignored.
    """
    scored_df = docs.select(
        col("doc_id").cast("bigint"), _score(docs, model).alias("score")
    )
    return scored_df.filter(col("doc_id").isNotNull())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(col("doc_id").isNotNull() & (_score(docs, model) >= threshold))


def features(
    text: pa.Array, metadata: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse document features in CSR layout: indices, values and row offsets.

    A word's value is the square root of its relative frequency, which normalizes for text length.
    The bias, the bin of each structure statistic and each metadata hash have the value 1.
    """
    words = TokenizedTexts(pc.ascii_lower(text))
    hashes = words.hashes()
    token_rows = words.owners()
    rows = np.arange(len(text))
    flat_indices, counts = np.unique(
        token_rows * _NUM_HASH_FEATURES + _feature_indices(hashes), return_counts=True
    )
    term_rows, term_indices = np.divmod(flat_indices, _NUM_HASH_FEATURES)
    term_freqs = counts / words.counts[term_rows]

    data, offsets = unpack(text, np.uint8)
    data = data.tobytes()
    n_bytes = np.diff(offsets).clip(1)
    n_words = words.counts.clip(1)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        token_rows[1:] == token_rows[:-1]
    )
    statistics = [
        np.log2(1 + words.counts) / 16,
        np.log2(n_bytes / n_words) / 5,
        np.bincount(term_rows, minlength=len(rows)) / n_words,
        np.sqrt(np.bincount(term_rows, term_freqs**2, len(rows))),
        np.sqrt(
            np.bincount(token_rows[1:][is_adjacent_repeat], minlength=len(rows))
            / n_words
        ),
    ]
    for byte_class in _BYTE_CLASSES:
        positions = np.flatnonzero(np.frombuffer(data.translate(byte_class), bool))
        statistics.append(
            np.sqrt(np.diff(np.searchsorted(positions, offsets)) / n_bytes)
        )
    bins = (
        (np.column_stack(statistics) * _NUM_BINS)
        .astype(np.int64)
        .clip(0, _NUM_BINS - 1)
    )

    metadata_hashes = (
        metadata.flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    )
    bin_indices = 1 + bins + _NUM_BINS * np.arange(len(statistics))
    indicator_indices = np.column_stack(
        [np.zeros_like(rows), bin_indices, _feature_indices(metadata_hashes)]
    )
    term_offsets = np.searchsorted(term_rows, np.arange(len(rows) + 1))
    positions = np.repeat(term_offsets[:-1], indicator_indices.shape[1])
    return (
        np.insert(term_indices, positions, indicator_indices.ravel()).astype(np.int32),
        np.insert(np.sqrt(term_freqs), positions, 1).astype(np.float32),
        term_offsets + indicator_indices.shape[1] * np.arange(len(rows) + 1),
    )


def compute_margins(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document logits and sums of ``terms`` (parameters times feature values)."""
    sums = np.add.reduceat(terms, offsets[:-1], dtype=np.float64)
    squares = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
    squares = np.add.reduceat(squares, offsets[:-1], dtype=np.float64)
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to feature indices above the range reserved for the bias and bins."""
    return (256 + hashes % (_NUM_HASH_FEATURES - 256)).astype(np.int64)


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's name and value, binning numeric values by order of magnitude."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return rint(asinh(name)).cast("string")
        return col(name).cast("string")

    return array(*(xxhash64(lit(name), to_category(name)) for name in columns)).cast(
        "array<bigint>"
    )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        indices, values, offsets = features(chunk["text"], chunk["metadata"])
        columns = [
            chunk["doc_id"],
            chunk["label"],
            pack(indices, offsets),
            pack(values, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "label", "slots", "values"])


def _train(examples: pa.Table, rank: int, tolerance: float) -> np.ndarray:
    """Minimize the log loss with mini-batch AdaGrad."""
    parameters = np.zeros((_NUM_HASH_FEATURES, 1 + rank), np.float32)
    if not len(examples):
        return parameters
    labels = examples["label"].to_numpy()
    indices, offsets = unpack(examples["slots"], np.int32)
    values = unpack(examples["values"], np.float32)[0]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    seen_indices = np.flatnonzero(np.bincount(indices))
    parameters[seen_indices, 1:] = rng.normal(0, 0.01, (len(seen_indices), rank))
    # A nonzero initial accumulator prevents a full-size update for words seen only once.
    grad_sq_sum = np.full_like(parameters, 0.1)

    prev_loss, loss = np.inf, np.log(2)
    while prev_loss - loss >= tolerance:
        prev_loss, loss = loss, 0.0
        for rows in np.array_split(
            rng.permutation(len(labels)), 1 + len(labels) // _BATCH_SIZE
        ):
            positions = concat_ranges(offsets[rows], lengths[rows])
            active_indices, inverse = np.unique(indices[positions], return_inverse=True)
            x = values[positions, None]
            terms = parameters[indices[positions]] * x
            logits, sums = compute_margins(terms, lengths_to_offsets(lengths[rows]))
            loss += (np.logaddexp(0, logits) - labels[rows] * logits).sum() / len(
                labels
            )

            term_grads = np.repeat(sums, lengths[rows], axis=0) - terms
            term_grads[:, 0] = 1
            term_grads *= (
                x * np.repeat(_sigmoid(logits) - labels[rows], lengths[rows])[:, None]
            )
            gradient = np.column_stack(
                [np.bincount(inverse, column) for column in term_grads.T]
            )
            gradient += _REG_PARAM * parameters[active_indices]
            grad_sq_sum[active_indices] += gradient**2
            parameters[active_indices] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_indices])
            )
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    @arrow_udf("double")
    def predict_quality(text: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = [np.empty(0)]
        for chunk in iter_chunks(
            [pa.record_batch({"text": text, "metadata": metadata})]
        ):
            indices, values, offsets = features(chunk["text"], chunk["metadata"])
            logits.append(
                compute_margins(
                    broadcast_params.value.take(indices, axis=0) * values[:, None],
                    offsets,
                )[0]
            )
        return pa.array(_sigmoid(np.concatenate(logits)))

    text = coalesce(col("text").cast("string"), lit(""))
    return predict_quality(text, _hash_metadata(docs, model.metadata))
