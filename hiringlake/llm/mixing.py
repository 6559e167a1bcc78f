"""Weighted mixing of data sources using deterministic hash-based sampling.

Each document gets a sampling hash derived from its id. A source is repeated for as many full epochs
as fit its target, and documents whose hash is below the source's threshold get one extra copy.
Thresholds come from word count histograms by source and hash bucket, refined only within the bucket
that exhausts the budget. Documents are never sorted, texts are never shuffled, and a smaller mix is
a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hiringlake.llm.documents import ASCII_WHITESPACE, texts, total
from hiringlake.operators.joins import fits_broadcast, look_up
from hiringlake.operators.ranking import number_rows
from hiringlake.session import Scratch, materialize_as_parquet

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the number of words split on ASCII whitespace.

    Null text has size 0, rows with a null id are dropped, and other columns are ignored.
    """
    # Match only the first character of each word to avoid materializing the words.
    word_count = regexp_count(
        "text", lit(f"(?:^|[{ASCII_WHITESPACE}])[^{ASCII_WHITESPACE}]")
    ).cast("bigint")
    sized_docs = texts(docs, col("source").cast("string")).withColumn(
        "size", word_count
    )
    return materialize_as_parquet(sized_docs.drop("text"))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = number_rows(sizes.select("source").distinct(), [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, cycle))), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``epochs`` and ``threshold`` per ``source`` and ``share``.

    The budget is ``share`` times the total word count, allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight to
    sources with spare capacity. A source's sampled size is within half a document of its target.
    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Duplicate rows all count towards the size and are included or excluded together.
    """
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy(_source_join_key(), "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.join(weights, "key", "left")
    with Scratch() as scratch:
        sources = scratch.write(
            sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        total_words = total(sources, "source_size")
        max_target = max_epochs * col("source_size")
        words_per_weight_by_share = {
            float(share): _solve_words_per_weight(
                sources, max_target, share * total_words
            )
            for share in shares
        }
        targets = (
            struct(
                lit(share).alias("share"),
                least(max_target, words_per_weight * col("weight")).alias("target"),
            )
            for share, words_per_weight in words_per_weight_by_share.items()
        )
        epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
        budgets = sources.select("*", inline(array(*targets))).withColumn(
            "epochs", epochs
        )
        remaining_budget = col("target") - col("epochs") * col("source_size")
        thresholds = _sampling_thresholds(
            sizes.select(
                _source_join_key(), "size", _sample_hash(lit(seed)).alias("draw")
            ),
            budgets.select("key", "share", remaining_budget.alias("left")).filter(
                "left > 0"
            ),
            scratch,
        )
        plan = budgets.join(thresholds, ["key", "share"], "left").fillna(0, "threshold")
        plan = plan.select(
            "source", "share", "source_size", "target", "epochs", "threshold"
        )
        return materialize_as_parquet(plan.withColumn("seed", lit(seed)))


def allocate_copies(sizes: DataFrame, plan: DataFrame, share: float) -> DataFrame:
    """Add each document's ``source_size``, ``target`` and number of ``copies`` to ``sizes``."""
    return _with_copies(sizes, plan, share).select(
        "row.*", "source_size", "target", "copies"
    )


def sample_mix(docs: DataFrame, plan: DataFrame, share: float) -> DataFrame:
    """Return each document unchanged, once per copy allocated by the plan for ``share``."""
    repeated = explode(array_repeat(lit(0), col("copies")))
    return _with_copies(docs, plan, share).select("row", repeated).select("row.*")


def _source_join_key() -> Column:
    """Build a null-safe join key that keeps a null source distinct from all other sources."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _sample_hash(seed: Column) -> Column:
    hashed = xxhash64(seed.cast("bigint"), col("doc_id").cast("bigint"))
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS)


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve for the words per unit weight that fill the budget, capping sources at ``max_target``."""
    estimate, previous = 0.0, -1.0
    while estimate > previous:
        is_capped = max_target < estimate * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_target)), F.sum(when(~is_capped, col("weight")))
        ).first()
        previous = estimate
        estimate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else estimate
        )
    return previous


def _sampling_thresholds(
    doc_hashes: DataFrame, budgets: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each budget, find the hash threshold whose sampled word count is closest to ``left``."""
    can_broadcast = fits_broadcast(budgets)
    resolved = []
    budgets = budgets.withColumns({"low": lit(0), "high": lit(2**_SAMPLE_HASH_BITS)})
    bucket_window = Window.partitionBy("key", "share").orderBy("bucket")
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            look_up(doc_hashes, budgets, "key", ["draw"], is_small=can_broadcast)
            .filter(col("draw").between(col("low"), col("high")))
            .groupBy("key", "share", "left", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        remaining_budget = col("left") - (
            F.sum("words").over(bucket_window) - col("words")
        )
        boundary_buckets = histogram.withColumn("left", remaining_budget).filter(
            "left >= 0 AND left < words"
        )
        boundary_buckets = scratch.write(boundary_buckets)
        resolved.append(boundary_buckets.filter("low = high"))
        budgets = boundary_buckets.filter("low < high").select(
            "key", "share", "left", "low", "high"
        )
        if budgets.isEmpty():
            break
    threshold = col("low") + (2 * col("left") >= col("words")).cast("int")
    return reduce(DataFrame.union, resolved).select(
        "key", "share", threshold.alias("threshold")
    )


def _with_copies(docs: DataFrame, plan: DataFrame, share: float) -> DataFrame:
    """Join the plan and add ``copies``, nesting documents in ``row`` to avoid column name collisions."""
    rows = docs.filter(col("doc_id").isNotNull())
    rows = rows.select(struct("*").alias("row"), "doc_id", _source_join_key())
    plan = plan.filter(col("share") == share).withColumn("key", _source_join_key())
    copies = col("epochs") + (_sample_hash(col("seed")) < col("threshold")).cast("int")
    return look_up(rows, plan, "key", ["doc_id"]).withColumn("copies", copies)
