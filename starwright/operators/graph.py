"""Iterative graph algorithms implemented as joins and aggregations over an edge table."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join
from starwright.operators.reshape import project
from starwright.scratch import drop_materialized, materialize

STEPS_PER_CHECKPOINT = 5
# Caps the broadcast at 8 MB, assuming 16 bytes per score.
BROADCAST_NODES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in two-column ``edges``. A root is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations is logarithmic in path length, and no node's adjacency list
    is ever collected in one place.
    """
    endpoints = edges.columns
    links = project(
        edges, node=F.greatest(*endpoints), root=F.least(*endpoints)
    ).filter(F.col("node") != F.col("root"))
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(_small_star(_large_star(links)), "links")
        drop_materialized(previous_links)
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return project(
        skew_join(links, min_neighbours, ["root"], "left"),
        node="node",
        root=F.coalesce("lowest", "root"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return project(
        skew_join(links, min_neighbours, ["node"]), node=relinked_node, root="lowest"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_node") == 1) & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a weighted PageRank ``score`` to ``nodes``, computed over ``edges (source, target, weight)``.

    ``nodes`` must have one row per non-null ``node``. Scores are initialised uniformly. Score redistributed by
    teleportation or from dangling nodes is assigned to a virtual null node that acts as the average of all nodes.
    Each iteration is then one join and one aggregation with no global sum to collect, so several iterations run as
    one query. Scores are broadcast for up to ``BROADCAST_NODES`` nodes; larger graphs use a shuffle join.
    """
    nodes = materialize(nodes, "nodes")
    node_count, hash_fn = _find_collision_free_hash(nodes)
    endpoint_ids = {name: hash_fn(F.col(name)) for name in ("source", "target")}
    transitions = materialize(
        _build_transitions(nodes, edges, damping, node_count).withColumns(endpoint_ids),
        "moves",
    )

    virtual_id = hash_fn(F.lit(None))
    scores = project(
        nodes.sparkSession.range(1, numPartitions=1), source=virtual_id, held=F.lit(1.0)
    )
    for iteration in range(1, iterations + 1):
        if node_count <= BROADCAST_NODES:
            contributions = transitions.join(F.broadcast(scores), "source")
        else:
            contributions = skew_join(transitions, scores, ["source"])
        scores = (
            contributions.groupBy("target")
            .agg(F.sum(F.col("held") * F.col("share")))
            .toDF("source", "held")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores, "scores")

    base_score = (
        scores.filter(F.col("source") == virtual_id)
        .select(F.try_divide(F.sum("held"), F.lit(node_count)))
        .scalar()
    )
    scored = nodes.withColumn("source", hash_fn(F.col("node"))).join(
        scores, "source", "left"
    )
    return scored.select(
        *nodes.columns, (F.coalesce("held", F.lit(0.0)) + base_score).alias("score")
    )


def _find_collision_free_hash(
    nodes: DataFrame,
) -> tuple[int, Callable[[Column], Column]]:
    """Return the node count and a 64-bit hash function verified to be collision-free across all nodes and null.

    Iterations are several times faster on numeric IDs than on names, and hashing avoids a lookup join.
    """
    for seed in itertools.count():
        hash_fn = partial(F.xxhash64, F.lit(seed))
        node_id = F.nullif(hash_fn(F.col("node")), hash_fn(F.lit(None)))
        node_count, id_count = nodes.agg(
            F.count_distinct("node"), F.count_distinct(node_id)
        ).first()
        if id_count == node_count:
            return node_count, hash_fn


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition probabilities as ``(source, target, share)``, including the virtual node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = skew_join(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    to_virtual = (
        project(nodes, source="node")
        .join(out_weights, "source", "left")
        .select(
            "source",
            F.when(F.col("outgoing").isNull(), 1.0)
            .otherwise(1 - damping)
            .alias("share"),
        )
    )
    from_nodes = edge_transitions.unionByName(to_virtual, allowMissingColumns=True)
    from_virtual = from_nodes.groupBy("target").agg(
        F.try_divide(F.sum("share"), F.lit(node_count)).alias("share")
    )
    return from_nodes.unionByName(from_virtual, allowMissingColumns=True)
