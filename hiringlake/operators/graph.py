"""Iterative graph algorithms. Steps are materialized, so executor loss recomputes at most one."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hiringlake.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    look_up,
    salted_join,
    size_in_bytes,
)
from hiringlake.session import (
    Scratch,
    materialize,
    create_isolated_session,
    materialize_as_parquet,
)

# Joins against one broadcast table share a stage, so small graphs take several hops per iteration.
_HOPS_PER_BROADCAST = 7
_RANK_STEPS_PER_CHECK = 6
_EDGES_PER_TASK = 250_000


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth``, given a unique ``node``, ``parent`` and ``is_root``.

    Uses pointer jumping, which takes O(log depth) iterations. Nodes whose ancestor chain is broken
    or cyclic are dropped. Every iteration resolves at least one node as long as any pending node
    can reach a root, so the loop stops once an iteration resolves none.
    """
    is_root = col("is_root")
    pointers = nodes.select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("target"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        is_root.alias("done"),
    ).filter(col("target").isNotNull())

    with Scratch() as scratch:
        resolved_dfs = []
        while True:
            pointers = scratch.write(pointers)
            resolved_dfs.append(pointers.filter("done"))
            bytes_by_status = dict(
                pointers.groupBy("done").agg(size_in_bytes(pointers)).collect()
            )
            if len(bytes_by_status) < 2:
                break
            pending = pointers.filter(~col("done"))
            targets = _build_pointer_lookup(
                reduce(DataFrame.union, resolved_dfs, pending)
            )
            if bytes_by_status[False] <= broadcast_limit(pending):
                pending_lookup = broadcast(_build_pointer_lookup(pending))
                for _ in range(_HOPS_PER_BROADCAST):
                    pending = _advance_pointers(
                        pending.join(pending_lookup, "target", "left")
                    )
                pointers = _advance_pointers(targets.join(broadcast(pending), "target"))
            else:
                pointers = _advance_pointers(
                    salted_join(pending, targets, "target", spread_by=["node"])
                )
        resolved = reduce(DataFrame.union, resolved_dfs)
        return materialize_as_parquet(
            resolved.selectExpr("node", "target AS root", "int(hops) AS depth")
        )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum connected node) for a two-column edge list.

    The minimum node of each component has no row. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    never add edges and shorten long paths geometrically.
    """
    high, low = col("high"), col("low")
    edges = edge_list.select(
        greatest(*edge_list.columns), least(*edge_list.columns)
    ).toDF("high", "low")
    with Scratch() as scratch:
        edges = scratch.write(edges.filter(high != low).distinct())
        is_small = fits_broadcast(edges)
        while not _is_star_forest(edges):
            parents, relinked = _min_neighbours(edges, "low"), edges
            for _ in range(_HOPS_PER_BROADCAST if is_small else 1):
                relinked = look_up(relinked, parents, "low", ["high"], "left", is_small)
                relinked = relinked.select(
                    "high", coalesce("least", "low").alias("low")
                )
            edges = scratch.replace(edges, relinked)
            min_neighbours = _min_neighbours(edges, "high")
            joined = look_up(edges, min_neighbours, "high", ["low"], is_small=is_small)
            leaf = when(low == col("least"), high).otherwise(low)
            star_edges = joined.select(leaf, "least").toDF("high", "low").distinct()
            edges = scratch.replace(edges, star_edges)
        return scratch.keep(edges).toDF("node", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``node``, ``neighbours`` and the weighted PageRank ``score`` for an undirected graph.

    ``edges`` must list each edge once, as two node columns and a weight. The L1 error of the
    scores is at most ``tolerance``.
    """
    src_col, dst_col, weight_col = edges.columns
    directed_edges = edges.union(edges.select(dst_col, src_col, weight_col)).toDF(
        "node", "target", "weight"
    )
    directed_edges = materialize(directed_edges)
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.sum("weight").alias("strength"), count("*").alias("neighbours")
        )
    )
    num_nodes, total_weight, num_edges = nodes.agg(
        count("*"), F.sum("strength"), F.sum("neighbours")
    ).first()
    is_small = fits_broadcast(nodes)

    probability = (col("weight") / col("strength")).alias("share")
    transitions = look_up(directed_edges, nodes, "node", ["target"], is_small=is_small)
    # A self-loop with a null share preserves each node's previous score for the convergence check.
    transitions = transitions.select("node", "target", probability).union(
        nodes.select("node", "node", lit(None))
    )
    # Initialize with the undamped stationary distribution, which is already close to the result.
    scores = nodes.select(
        "node", try_divide("strength", lit(total_weight)).alias("score")
    )

    # With scores broadcast and edges partitioned by target, an iteration needs no shuffle.
    # Disable AQE to preserve that partitioning; it has nothing to optimize here.
    conf = {"spark.sql.adaptive.enabled": "false"} if is_small else {}
    session = create_isolated_session(edges.sparkSession, conf)
    transitions, scores = (
        materialize_as_parquet(df, session) for df in (transitions, scores)
    )
    if is_small:
        transitions = materialize(
            transitions.repartition(1 + (num_edges or 0) // _EDGES_PER_TASK, "target")
        )
    error = 1.0 if num_nodes else 0.0
    while error > tolerance:
        for _ in range(_RANK_STEPS_PER_CHECK):
            contributions = look_up(
                transitions, scores, "node", ["target"], is_small=is_small
            )
            scores = _next_scores(contributions, damping, num_nodes)
        scores = materialize(scores)
        delta = scores.agg(F.sum(F.abs(col("score") - col("before")))).first()[0]
        error = delta * damping / (1 - damping)
    scores = materialize_as_parquet(scores, edges.sparkSession)
    return nodes.join(scores, "node").select("node", "neighbours", "score")


def _build_pointer_lookup(pointers: DataFrame) -> DataFrame:
    return pointers.select("node", struct("target", "hops", "done")).toDF(
        "target", "next"
    )


def _advance_pointers(joined: DataFrame) -> DataFrame:
    """Advance each pointer to ``next``, leaving it unchanged if ``next`` is null."""
    return joined.select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + zeroifnull("next.hops")).alias("hops"),
        coalesce("next.done", "done").alias("done"),
    )


def _next_scores(contributions: DataFrame, damping: float, num_nodes: int) -> DataFrame:
    incoming_score = F.sum(col("share") * col("score"))
    return contributions.groupBy(col("target").alias("node")).agg(
        ((1 - damping) / num_nodes + damping * incoming_score).alias("score"),
        F.max(when(col("share").isNull(), col("score"))).alias("before"),
    )


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_flags = (
        edges.unpivot([], None, "end", "node")
        .groupBy("node")
        .agg((bool_or(col("end") == "high") & (count("*") > 1)).alias("tangled"))
    )
    return node_flags.filter("tangled").isEmpty()
