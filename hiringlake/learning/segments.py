"""Segment the job market by clustering posts with similar technology stacks."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_first,
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from hiringlake.analytics.demand import explode_techs_with_total
from hiringlake.learning.features import MAX_SOLVER_ITERATIONS
from hiringlake.operators.ranking import top_per_group
from hiringlake.session import materialize

log = logging.getLogger(__name__)

NUM_SEGMENTS = 8


def with_segment(
    posts: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return the posts that mention a technology, with their k-means cluster as ``segment``.

    The model is trained on distinct stacks, weighted by post count.
    """
    tagged_posts = posts.filter(size("tech_stack") > 0)
    stack_counts = materialize(tagged_posts.groupBy("tech_stack").count())
    vocab_size = stack_counts.select(explode("tech_stack")).distinct().count()
    if not vocab_size:
        return tagged_posts.withColumn("segment", lit(0))
    vectorizer = CountVectorizer(
        inputCol="tech_stack", outputCol="features", vocabSize=vocab_size
    )
    vectorizer_model = vectorizer.fit(stack_counts)
    # Unlike the block solver, the row solver handles having fewer stacks than clusters.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    model = k_means.setMaxIter(MAX_SOLVER_ITERATIONS).fit(
        vectorizer_model.transform(stack_counts)
    )
    log.info("The segments converged in %d steps.", model.summary.numIter)
    return model.transform(vectorizer_model.transform(tagged_posts)).drop("features")


def segment_summary(segmented_posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each segment's ``posts`` count and its ``leading_techs``, most mentioned first."""
    counts = (
        segmented_posts.select("segment", explode_techs_with_total())
        .groupBy("segment", "tech")
        .count()
    )
    order_by = [desc("count"), asc_nulls_first("tech")]
    ranked_techs = sort_array(collect_list(struct("position", "tech")))["tech"]
    return (
        top_per_group(counts, ["segment"], order_by, top_n + 1)
        .groupBy("segment")
        .agg(
            F.max("count").alias("posts"),
            array_compact(ranked_techs).alias("leading_techs"),
        )
    )
