"""Queries that run each corpus operator on a directory of tables, with compact output for audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from hiringlake.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    substring_dedup,
    token_files,
    top_k,
)
from hiringlake.llm.documents import ASCII_WHITESPACE, read_table
from hiringlake.llm.pii_labelers import BASE_PATTERNS, KINDS
from hiringlake.session import Scratch, new_scratch_path

# Production data mix and tokenizer settings.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for every 50th embedding."""
    with Scratch() as scratch:
        vectors_df = scratch.write(
            top_k.quantize(read_table(spark, tables, "embeddings"))
        )
        return top_k.search(
            top_k.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
        )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen word 20-grams; return word counts and a digest of the kept text."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        _read_documents(spark, tables), window=20
    )
    normalized_text = trim(
        regexp_replace("text", f"[{ASCII_WHITESPACE}]{{2,}}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = _read_documents(spark, tables)
    train_labels_df = read_table(spark, tables, "labels").filter(~_is_held_out())
    scored_df = quality.score(
        docs, quality.fit(docs, train_labels_df, metadata=["n_chars"])
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit count."""
    benchmark_df = read_table(spark, tables, "benchmark")
    flagged_df = decontamination.flag_contamination(
        _read_documents(spark, tables), benchmark_df
    )
    items = array_join(col("item_ids").cast("array<string>"), "|").alias("items")
    n_items = size("item_ids").alias("n_items")
    return flagged_df.select("doc_id", "contaminated", n_items, items, "edits")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, tables)
    predictions_df = language.detect_language(
        docs, language.fit(docs.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    sizes_df = mixing.document_sizes(_read_documents(spark, tables))
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    allocated_df = mixing.allocate_copies(
        sizes_df, plan_production_mix(sizes_df), MIX_SHARE
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 and flag the one kept per group."""
    config = near_dedup.SimilarityConfig(threshold=0.85)
    groups_df = near_dedup.find_near_duplicate_groups(
        _read_documents(spark, tables), config
    )
    return groups_df.withColumn("kept", col("doc_id") == col("component_id"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(kinds) -> Column:
        spans = concat(*map(filter_by_kind, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = _read_documents(spark, tables)
    return pii.find(docs, pii.fit(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(serialize_spans(BASE_PATTERNS), 256).alias("base_sha256"),
        serialize_spans(KINDS).alias("spans"),
    )


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write new token files and return each document's offset, length and token id checksum."""
    return write_and_index(
        _read_documents(spark, tables), new_scratch_path(spark, "tokens")
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate long lines found in 5+ documents; return counts and a digest of the kept text."""
    docs = _read_documents(spark, tables)
    deduped_df = line_dedup.remove_repeated_lines(
        docs, min_length=40, min_documents=5, keep="last"
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def plan_production_mix(sizes_df: DataFrame) -> DataFrame:
    """Build the production mix plan from document sizes."""
    weights = mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes_df, weights, [MIX_SHARE], MAX_EPOCHS)


def write_and_index(docs: DataFrame, path: str) -> DataFrame:
    """Write token files with the production tokenizer and read back an index of their documents."""
    token_files.write_tokens(docs, path, token_files.tokenizer_path(TOKENIZER), END_ID)
    tokens_df = token_files.read_tokens(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents", spread=True)


def _is_held_out() -> Column:
    """Return a predicate for the holdout split, the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1
