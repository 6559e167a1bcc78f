"""Near-duplicate document detection using bottom-k sketches.

1. Sketching: a single hash function maps each shingle to 64 bits, and a document's sketch holds its
   k smallest hashes. Documents with identical shingle sets are represented by the lowest id.
2. Pruning: similar documents share most of their sketch hashes. Counting the hashes in short
   sketches rules out the vast majority of documents, which share too few with the rest of the corpus.
3. Prefix filtering: similar documents must also share one of their few rarest hashes. Candidates
   are added to an inverted index under those hashes only, which keeps them out of the posting lists
   for boilerplate. Lists whose hashes have the same lowest document id are merged into one
   candidate group (the ``hood`` column).
4. Verification: tasks compare the members of a group (see ``shingles``) and emit only enough edges
   to connect them. A large group is hash-partitioned into blocks twice, which connects a large
   cluster of near-duplicates in linear time. Members that remain disconnected are compared with all
   others, block by block, unless they have too many unique shingles to match any document, as with
   pages that share a template.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hiringlake.llm.documents import texts, without
from hiringlake.llm.shingles import min_sample_overlap, link_tile, sketches
from hiringlake.operators.graph import connected_components
from hiringlake.operators.joins import broadcast_if_small, look_up
from hiringlake.session import Scratch, materialize_as_parquet

# When sizing blocks, a document takes one slot plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048
_SHORT_SKETCH_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by Jaccard similarity over shingles of ``shingle_words`` words.

    A pair matches if its similarity is at least ``threshold``. There are no false positives. For
    thresholds of 0.5 or more, a pair right at the threshold is missed with probability below 1e-6.
    Each task compares two blocks of about ``block_documents`` documents at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    block_documents: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, its component's lowest id.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the
    shingle size forms a single shingle. A text with no words has no shingles and matches nothing.
    """
    docs = texts(docs)
    with Scratch() as scratch:
        doc_sketches = scratch.write(
            _compute_sketches(docs, config, _SHORT_SKETCH_SIZE)
        )
        representatives = doc_sketches.filter("n_shingles > 0").groupBy("digest")
        representatives = representatives.agg(
            F.min("doc_id").alias("node"), count("*").alias("rows")
        )
        representatives = scratch.write(representatives.filter("rows > 1").drop("rows"))
        doc_nodes = look_up(doc_sketches, representatives, "digest", ["doc_id"], "left")
        doc_nodes = doc_nodes.withColumn("node", coalesce("node", "doc_id"))

        is_candidate = col("shared") >= _min_sketch_overlap(
            config.threshold, _SHORT_SKETCH_SIZE
        )
        candidates = _with_shared_counts(doc_nodes.filter("doc_id = node")).filter(
            is_candidate
        )
        candidates = scratch.write(candidates.select("doc_id"))
        candidates = docs.join(broadcast_if_small(candidates), "doc_id", "left_semi")
        shingle_sets = scratch.write(_compute_sketches(candidates, config, size=None))
        components = _find_duplicate_components(shingle_sets, config, scratch)
        doc_components = look_up(
            doc_nodes.drop("sketch"), components, "node", ["doc_id"], "left"
        )
        component_id = coalesce("component", "node").alias("component_id")
        return materialize_as_parquet(
            doc_components.select("doc_id", "n_shingles", component_id)
        )


def deduplicate_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the lowest id in each near-duplicate group, unchanged."""
    return without(
        docs, find_near_duplicate_groups(docs, config).filter("doc_id != component_id")
    )


def _compute_sketches(
    docs: DataFrame, config: SimilarityConfig, size: int | None
) -> DataFrame:
    """Compute each document's bottom-k sketch, or its full shingle set if ``size`` is None."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    return docs.mapInArrow(
        partial(sketches, words=config.shingle_words, size=size), schema
    )


def _document_frequencies(doc_sketches: DataFrame) -> DataFrame:
    """Return each sketch ``value`` with its document frequency (``holders``) and lowest id (``hood``)."""
    by_hash = doc_sketches.select("doc_id", explode("sketch").alias("value")).groupBy(
        "value"
    )
    return by_hash.agg(count("*").alias("holders"), F.min("doc_id").alias("hood"))


def _with_shared_counts(doc_sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the number of hashes ``shared`` with any other sketch."""
    unique_counts = (
        _document_frequencies(doc_sketches)
        .filter("holders = 1")
        .groupBy(col("hood").alias("doc_id"))
        .count()
    )
    sizes = doc_sketches.select(
        "doc_id", "n_shingles", F.size("sketch").alias("retained")
    )
    shared_count = (col("retained") - zeroifnull("count")).alias("shared")
    return sizes.join(unique_counts, "doc_id", "left").select(
        "doc_id", "n_shingles", shared_count
    )


def _build_candidate_groups(
    shingle_sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign documents to candidate groups by prefix filtering.

    Each row has the group id (``hood``), the ``doc_id``, the document's slot count (``places``) and
    the group's number of ``blocks``.
    """
    doc_sketches = shingle_sets.withColumn(
        "sketch", F.slice("sketch", 1, config.sketch_size)
    )
    postings = doc_sketches.select(
        "doc_id",
        _min_sketch_overlap(config.threshold, config.sketch_size).alias("needed"),
        (1 + col("n_shingles") / _SHINGLES_PER_SLOT).cast("bigint").alias("places"),
        explode("sketch").alias("value"),
    )
    shared_hashes = scratch.write(
        _document_frequencies(doc_sketches).filter("holders > 1")
    )
    by_frequency = sort_array(collect_set(struct("holders", "value", "hood")))
    prefix = F.slice(
        by_frequency, 1, greatest(F.size(by_frequency) - col("needed") + 1, lit(0))
    )
    members = scratch.replace(
        shared_hashes,
        look_up(postings, shared_hashes, "value", ["doc_id"])
        .groupBy("doc_id", "needed", "places")
        .agg(array_distinct(prefix["hood"]).alias("hoods"))
        .select(explode("hoods").alias("hood"), "doc_id", "places"),
    )
    group_sizes = members.groupBy("hood").agg(
        count("*").alias("members"),
        _num_blocks(F.sum("places"), config).alias("blocks"),
    )
    group_sizes = scratch.write(group_sizes.filter("members > 1").drop("members"))
    return scratch.replace(members, look_up(members, group_sizes, "hood", ["doc_id"]))


def _min_sketch_overlap(threshold: float, k: int) -> Column:
    """Return a high-probability lower bound on the sketch overlap between similar documents.

    The k smallest hashes in the union of two sets are a sample of that union without replacement.
    Any sampled hash that is in both sets also appears in both sketches.
    """
    n_shingles = col("n_shingles")
    unsampled_fraction = 1 - threshold * k / greatest(n_shingles, lit(threshold * k))
    overlap = least(
        threshold * n_shingles, min_sample_overlap(threshold, k, unsampled_fraction)
    )
    return greatest(floor(overlap), lit(1)).cast("int")


def _find_duplicate_components(
    shingle_sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``component`` for each document connected to one with a lower id."""
    members = _build_candidate_groups(shingle_sets, config, scratch)

    def find_edges(assignments: DataFrame) -> DataFrame:
        assignments = assignments.select(
            "doc_id", "component", "hood", "block", "low", "high"
        )
        tile_rows = shingle_sets.select("doc_id", "sketch").join(
            broadcast_if_small(assignments), "doc_id"
        )
        threshold = config.threshold
        size = config.sketch_size
        return tile_rows.groupBy("hood", "low", "high").applyInArrow(
            lambda tile: link_tile(tile, threshold, size),
            "node bigint, component bigint",
        )

    components = connected_components(find_edges(_assign_intra_block_tiles(members)))
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return components
    large_groups = _filter_by_overlap_bound(
        large_groups, shingle_sets, config.threshold, scratch
    )
    large_groups = large_groups.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    large_groups = scratch.write(
        large_groups.withColumn("component", coalesce("component", "doc_id"))
    )
    return connected_components(
        find_edges(_assign_cross_block_tiles(large_groups, config, scratch)).union(
            components
        )
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into tiles with two different salts, or one for single-block groups."""
    num_blocks = col("blocks")
    salt = col("dealing")
    salted = members.withColumn("dealing", explode(array(lit(0), lit(1))))
    block = salt * num_blocks + pmod(xxhash64("doc_id", "hood", salt), num_blocks)
    tile_columns = {
        "component": col("doc_id"),
        "block": block,
        "low": block,
        "high": block,
    }
    return salted.filter(salt < num_blocks).withColumns(tile_columns)


def _filter_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Keep members whose full shingle sets overlap enough with all others combined to allow a match.

    At threshold ``t``, two matching sets share at least ``t / (1 + t)`` of the sum of their sizes.
    The bound is therefore checked against the group's smallest member that has enough overlap to be
    the smaller set of a matching pair.
    """
    shingle_sets = shingle_sets.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    members = scratch.write(
        members.join(_with_shared_counts(shingle_sets).distinct(), "doc_id")
    )

    def meets_overlap_bound(other_size_col: str) -> Column:
        return col("shared") + 1 > (col("n_shingles") + col(other_size_col)) / (
            1 + 1 / threshold
        )

    min_sizes = members.filter(meets_overlap_bound("n_shingles")).groupBy("hood")
    min_sizes = min_sizes.agg(F.min("n_shingles").alias("smallest"))
    return look_up(members, min_sizes, "hood", ["doc_id"]).filter(
        meets_overlap_bound("smallest")
    )


def _assign_cross_block_tiles(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign tiles that compare each member outside its group's largest component with all others.

    Those members go in the first ``outer`` blocks and the largest component in the rest. Blocks of
    the largest component are already connected, so they are never compared with each other.
    """
    component_sizes = members.groupBy("hood", "component").agg(
        F.sum("places").alias("places")
    )
    layout = component_sizes.groupBy("hood").agg(
        F.max(struct("places", "component"))["component"].alias("main"),
        _num_blocks(F.max("places"), config).alias("inner"),
        _num_blocks(F.sum("places") - F.max("places"), config).alias("outer"),
    )
    main_blocks = col("inner")
    outer_blocks = col("outer")
    doc_hash = xxhash64("doc_id")
    is_main = col("component") == col("main")
    block = when(is_main, outer_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, outer_blocks).otherwise(outer_blocks + main_blocks) - 1
    )
    return (
        look_up(
            members, scratch.write(layout.filter(outer_blocks > 0)), "hood", ["doc_id"]
        )
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _num_blocks(num_slots: Column, config: SimilarityConfig) -> Column:
    return ceil(num_slots / config.block_documents)
