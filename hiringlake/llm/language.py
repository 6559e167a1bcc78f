"""Word-based language identification with character n-gram backoff.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its longest known n-grams. The predicted language is the one with the
highest mean score over all words in the text. See Jauhiainen, Linden and Jauhiainen, "HeLI, a
Word-Based Backoff Method for Language Identification" (2016).

The model is stored as a table with the full vocabulary. The most frequent words are broadcast, so
nearly all of a text is scored map-side; the remaining words are scored with a join. The broadcast
cutoff does not affect the scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    rint,
    sequence,
    transform,
    when,
    xxhash64,
)

from hiringlake.functions.expressions import nested_literal
from hiringlake.llm.arrays import (
    CHUNK_BYTES,
    iter_chunks,
    distinct,
    find,
    to_list_array,
)
from hiringlake.llm.documents import texts
from hiringlake.llm.words import TokenizedTexts, tokenize_normalized
from hiringlake.operators.joins import broadcast_limit, fits_broadcast, look_up
from hiringlake.session import Scratch, materialize_as_parquet

UNDETERMINED = "und"

# Pseudocount for a term unseen in a language, normalized by the largest language's total count.
_SMOOTHING_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of each ``term`` in the ``words`` and ``grams`` tables.

    ``languages`` is sorted by descending word count, then by name.
    """

    languages: tuple[str, ...]
    words: DataFrame
    grams: DataFrame
    longest_gram: int


def fit(docs: DataFrame, longest_gram: int = 4) -> LanguageModel:
    """Fit a model from the word and n-gram counts of documents with a non-null ``lang``.

    Words are lowercased runs of letters. Languages with no words are excluded from the model.
    """
    labelled = _valid_utf8_texts(docs, col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "term string, lang string, count bigint"
    )
    with Scratch() as scratch:
        words = scratch.write(_sum_term_counts(partial_counts))
        # Extract only the longest n-gram at each position; the shorter ones are its prefixes.
        longest_ngrams = _sum_term_counts(
            _explode_ngrams(words, longest_gram).withColumn("term", col("gram"))
        )
        prefix_length = explode(sequence(lit(1), length("term")))
        ngrams = longest_ngrams.withColumn("size", prefix_length).withColumn(
            "term", left("term", "size")
        )
        ngrams = scratch.write(_sum_term_counts(ngrams.filter(col("term") != " ")))
        language_totals = (
            words.groupBy("lang").agg(F.sum("count").alias("words")).collect()
        )
        languages = tuple(
            lang
            for lang, _ in sorted(language_totals, key=lambda row: (-row[1], row[0]))
        )
        return LanguageModel(
            languages,
            _log_frequencies(words.withColumn("size", lit(0)), languages),
            _log_frequencies(ngrams.withColumn("size", length("term")), languages),
            longest_gram,
        )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the geometric mean word likelihood, normalized across languages to [0, 1]. Ties
    (e.g. for an unknown script) are broken by the model's language order. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate
    rows are scored separately, rows with a null id are dropped, and other columns are ignored.
    """
    docs = _valid_utf8_texts(docs)
    num_languages = len(model.languages)
    if not num_languages:
        return docs.select("doc_id").withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    docs = docs.withColumn("has_letter", col("text").rlike(r"\p{L}"))
    schema = "doc_id long, has_letter boolean, words long, sums array<double>, rare array<string>"
    with Scratch() as scratch:
        partial_scores = docs.mapInArrow(
            partial(
                _sum_frequent_word_scores, frequent=_broadcast_frequent_words(model)
            ),
            schema,
        )
        partial_scores = scratch.write(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", explode("rare").alias("term"))
        rare_scores = _word_scores(rare_words.select("term").distinct(), model, scratch)
        contributions = look_up(
            rare_words.select("row", _word_key()), rare_scores, "word", ["row"]
        ).drop("word")
        contributions = partial_scores.withColumnRenamed("sums", "scores").unionByName(
            contributions, True
        )
        doc_columns = [
            F.max(name).alias(name) for name in ("doc_id", "has_letter", "words")
        ]
        doc_scores = materialize_as_parquet(
            contributions.groupBy("row").agg(
                *doc_columns, _aggregate_per_language(F.sum, num_languages)
            )
        )

    max_score = array_max("scores")
    word_count = greatest("words", lit(1))
    language = get(
        lit(list(model.languages)), array_position("scores", max_score).cast("int") - 1
    )
    likelihood_ratios = transform(
        "scores", lambda score: exp((score - max_score) / word_count)
    )
    confidence = 1 / aggregate(
        likelihood_ratios, lit(0.0), lambda acc, ratio: acc + ratio
    )
    return doc_scores.select(
        "doc_id",
        when(col("has_letter"), language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("has_letter"), confidence).otherwise(0.0).alias("score"),
    )


def _valid_utf8_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return texts(docs, *extra_columns).withColumn("text", make_valid_utf8("text"))


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term", "lang").agg(F.sum("count").alias("count"))


def _aggregate_per_language(agg_func, num_languages: int) -> Column:
    """Aggregate the ``scores`` arrays element-wise, producing one value per language."""
    return array(*(agg_func(col("scores")[i]) for i in range(num_languages))).alias(
        "scores"
    )


def _quantize_score(score: Column) -> Column:
    """Round to a multiple of 2**-16 so that sums are exact and independent of summation order."""
    return rint(score * 2**16) / 2**16


def _explode_ngrams(words: DataFrame, size: int) -> DataFrame:
    """Explode each space-padded word into one ``gram`` of up to ``size`` characters per position."""
    padded = concat(lit(" "), "term", lit(" "))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{size}}}))."))
    return words.withColumn("gram", explode(ngrams))


def _log_frequencies(counts: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Compute each term's ``count`` and log-frequency ``scores`` among terms of the same ``size``."""
    sums = {
        row[:2]: row[2] for row in counts.groupBy("size", "lang").sum("count").collect()
    }
    sizes = range(1 + max((size for size, _ in sums), default=0))
    totals = [[sums.get((size, lang), 1) for lang in languages] for size in sizes]
    totals = nested_literal(totals, "array<array<double>>")[col("size")]
    unseen_score = math.log(_SMOOTHING_COUNT) - log(array_max(totals))
    language_counts = (
        F.sum(when(col("lang") == lang, col("count"))) for lang in languages
    )
    scores = [
        _quantize_score(coalesce(log(n / totals[i]), unseen_score))
        for i, n in enumerate(language_counts)
    ]
    return materialize_as_parquet(
        counts.groupBy("term", "size").agg(
            F.sum("count").alias("count"),
            array(*scores).cast("array<double>").alias("scores"),
        )
    )


def _broadcast_frequent_words(model: LanguageModel) -> Broadcast:
    """Broadcast the sorted hashes and scores of the most frequent words that fit the size limit."""
    num_languages = len(model.languages)
    frequency_bucket = floor(4 * log2("count"))
    remaining_bytes = broadcast_limit(model.words)
    min_bucket = math.inf
    bucket_sizes = model.words.groupBy(frequency_bucket).agg(
        F.sum(octet_length("term") + 16 + 8 * num_languages)
    )
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            min_bucket = bucket
    table = (
        model.words.filter(frequency_bucket >= min_bucket)
        .select("term", "scores")
        .toArrow()
    )
    hashes = TokenizedTexts(table["term"].combine_chunks()).hashes()
    scores = (
        table["scores"].combine_chunks().flatten().to_numpy().reshape(-1, num_languages)
    )
    order = np.argsort(hashes)
    scores_by_language = np.ascontiguousarray(scores[order].T, np.float32)
    return model.words.sparkSession.sparkContext.broadcast(
        (hashes[order], scores_by_language)
    )


def _word_key() -> Column:
    """Hash a word to a join key, so long words are not copied to every occurrence and n-gram row."""
    return xxhash64("term").alias("word")


def _word_scores(words: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """Return ``word`` and ``scores`` for words that are in the vocabulary or have a known n-gram."""
    can_broadcast = fits_broadcast(model.grams)
    joined = scratch.write(
        words.join(model.words.select("term", "scores"), "term", "left")
    )
    score_dfs = [joined.dropna().select(_word_key(), "scores")]
    unscored = joined.filter("scores IS NULL").select(_word_key(), "term")
    mean_scores = _aggregate_per_language(
        lambda score: _quantize_score(avg(score)), len(model.languages)
    )
    for size in range(model.longest_gram, 0, -1):
        if unscored.isEmpty():
            break
        ngram_scores = model.grams.filter(col("size") == size).selectExpr(
            "term AS gram", "scores"
        )
        matched_ngrams = look_up(
            _explode_ngrams(unscored, size),
            ngram_scores,
            "gram",
            ["word"],
            is_small=can_broadcast,
        )
        score_dfs.append(scratch.write(matched_ngrams.groupBy("word").agg(mean_scores)))
        unscored = scratch.write(unscored.join(score_dfs[-1], "word", "left_anti"))
    return reduce(DataFrame.union, score_dfs)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        words = tokenize_normalized(chunk["text"], digits=False)
        row_indices = words.owners()
        language_ids = (
            chunk["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        unique_indices, inverse = distinct(words.hashes() + language_ids[row_indices])
        columns = [
            words.strings(unique_indices),
            chunk["lang"].take(row_indices[unique_indices]),
            np.bincount(inverse),
        ]
        yield pa.record_batch(columns, ["term", "lang", "count"])


def _sum_frequent_word_scores(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent_hashes, scores_by_language = frequent.value
    for chunk in iter_chunks(batches):
        words = tokenize_normalized(chunk["text"], digits=False)
        hashes = words.hashes()
        unique_indices, inverse = distinct(hashes)
        positions, is_frequent = (
            result[inverse] for result in find(frequent_hashes, hashes[unique_indices])
        )
        row_indices, positions = words.owners()[is_frequent], positions[is_frequent]
        sums = [
            np.bincount(row_indices, scores[positions], len(chunk))
            for scores in scores_by_language
        ]
        rare_indices = np.flatnonzero(~is_frequent)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "has_letter": chunk["has_letter"],
                "words": words.counts,
                "sums": pa.array(list(np.column_stack(sums)), pa.list_(pa.float64())),
                "rare": to_list_array(
                    words.strings(rare_indices),
                    np.searchsorted(rare_indices, words.bounds),
                ),
            }
        )
