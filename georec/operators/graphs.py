"""Connected components and PageRank over an edge list ``(source, target)``."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics

PAGERANK_STEPS_PER_STAGE = 5


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Tasks contract chunks of about ``chunk_edges`` edges to one root per local component, and each
    node is assigned one of its roots. The assigned roots form a smaller graph, which is contracted
    in turn. Roots are chosen by a different hash in each iteration, so even a long chain shrinks
    by a constant fraction each time. No node is ever grouped with all its neighbours.
    """
    remaining_edges = edges.select("source", "target")
    node_type = edges.schema["source"].dataType.simpleString()
    find_roots = partial(_find_roots_by_chunk, chunk_edges=chunk_edges)
    labels_by_level = []

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(len(labels_by_level)), node_col).alias(
            f"{node_col}_priority"
        )

    while True:
        remaining_edges, edge_metrics = materialize_with_metrics(
            remaining_edges.filter(F.col("source") != F.col("target")).distinct()
        )
        # Coalesce into full chunks, which contract the most, regardless of input partitioning.
        num_chunks = math.ceil((edge_metrics["rows"] + 1) / chunk_edges)
        local_roots = materialize(
            remaining_edges.coalesce(num_chunks)
            .select("*", hash_priority("source"), hash_priority("target"))
            .mapInArrow(find_roots, f"node {node_type}, root {node_type}")
        )
        if num_chunks == 1:
            labels = local_roots.toDF("node", "component")
            break
        assignments = local_roots.groupBy("node").agg(
            F.min_by("root", hash_priority("root")).alias("component"),
            (F.min("root") != F.max("root")).alias("joins_pieces"),
        )
        assignments, root_metrics = materialize_with_metrics(
            assignments, joints=F.count_if("joins_pieces")
        )
        labels = assignments.select("node", "component")
        if not root_metrics["joints"]:
            break
        labels_by_level.append(labels)
        remaining_edges = lookup_join(
            local_roots, labels.toDF("node", "source"), "node"
        )
        remaining_edges = lookup_join(
            remaining_edges, labels.toDF("root", "target"), "root"
        )
        remaining_edges = remaining_edges.select("source", "target")

    for level_labels in reversed(labels_by_level):
        merged = lookup_join(
            level_labels, labels.toDF("component", "merged"), "component", "left"
        )
        component = F.coalesce("merged", "component").alias("component")
        labels = materialize(merged.select("node", component))
    return labels


def _find_roots_by_chunk(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_edges):
            buffer.append(batch.slice(start, chunk_edges))
            num_edges += buffer[-1].num_rows
            if num_edges >= chunk_edges:
                yield _find_roots(buffer)
                buffer, num_edges = [], 0
    if buffer:
        yield _find_roots(buffer)


def _find_roots(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to its root: the node with the lowest priority in its local component."""

    def concat_endpoints(suffix: str) -> pa.Array:
        names = [f"source{suffix}", f"target{suffix}"]
        return pa.concat_arrays(
            [batch[name] for name in names for batch in edge_batches]
        )

    endpoints = concat_endpoints("")
    nodes = pc.unique(endpoints.take(pc.sort_indices(concat_endpoints("_priority"))))
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    Sinks (nodes without outgoing edges) distribute their score evenly over all nodes. Their total
    is tracked in a virtual node with a null id, so each iteration is a single join and sum.
    """
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    is_sink = F.col("outflow").isNull()
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")),
        sinks=F.count_if(is_sink),
    )
    uniform_prob = 1 / max(node_metrics["rows"], 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    uniform_distribution = nodes.select(
        "node", F.lit(uniform_prob).alias("share")
    ).unionByName(
        edges.sparkSession.range(1).select(
            virtual_node.alias("node"),
            F.lit(node_metrics["sinks"] * uniform_prob).alias("share"),
        )
    )

    edge_transitions = lookup_join(
        edges, nodes.toDF("source", "outflow"), "source"
    ).select(
        "source",
        F.col("target").alias("node"),
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    sink_transitions = lookup_join(
        edge_transitions, nodes.filter(is_sink), "node", "left_semi"
    )
    transitions = materialize(
        edge_transitions.unionByName(
            sink_transitions.withColumn("node", virtual_node)
        ).unionByName(uniform_distribution.withColumn("source", virtual_node))
    )

    restart_prob = (
        F.when(F.col("node").isNull(), node_metrics["sinks"]).otherwise(1)
        * uniform_prob
    )
    incoming_score = F.sum(F.col("score") * F.col("share"))
    scores = uniform_distribution.toDF("node", "score")
    for iteration in range(iterations):
        if iteration and iteration % PAGERANK_STEPS_PER_STAGE == 0:
            scores = materialize(scores)
        scores = (
            lookup_join(transitions, scores.toDF("source", "score"), "source")
            .groupBy("node")
            .agg(
                ((1 - damping) * restart_prob + damping * incoming_score).alias("score")
            )
        )
    return scores.filter(F.col("node").isNotNull())
