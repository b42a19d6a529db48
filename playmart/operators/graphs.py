"""Graph algorithms built from joins and aggregations. A node's neighbours are never collected into one row or task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join, union_all
from playmart.runtime import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns (node, root) for every non-root node, where the root is the smallest node in the component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond",
    SoCC 2014. A chain of n nodes takes about log n iterations.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, score) from distinct string `node`s and their (source, target, weight) edges.

    Sinks (nodes without outgoing edges) distribute their score over all nodes. Their total is tracked by a virtual
    node, the pool, which gets a copy of every edge into a sink and has an edge to every node. Each iteration is then
    a single join and sum, with no collect to the driver in between.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"), "rank-nodes")
    n_nodes, n_sinks = nodes.agg(
        F.count("*"), F.count_if(F.isnull("out_weight"))
    ).first()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    transitions = materialize(
        _transition_probabilities(nodes, edges, n_nodes, n_sinks), "rank-edges"
    )
    uniform = F.when(F.col("is_pool"), n_sinks / n_nodes).otherwise(1 / n_nodes)
    target_keys = [F.col("to_pool").alias("is_pool"), F.col("target").alias("node")]
    next_score = (1 - damping) * uniform + damping * F.col("inflow")

    scores = (
        transitions.filter("is_pool").select(target_keys).withColumn("score", uniform)
    )
    for iteration in range(1, iterations + 1):
        inflow = skew_join(transitions, scores, ["is_pool", "node"]).groupBy(
            target_keys
        )
        inflow = inflow.agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        scores = inflow.select("is_pool", "node", next_score.alias("score"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "rank-scores")
    return scores.filter("NOT is_pool").select("node", "score")


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, n_nodes: int, n_sinks: int
) -> DataFrame:
    """Return the transition probability of each edge, including edges to and from the virtual pool node."""

    def build_transitions(
        df: DataFrame, source: str | None, target: str | None, probability: Column
    ) -> DataFrame:
        endpoints = [
            [F.lit(False), F.col(name)] if name else [F.lit(True), F.lit("")]
            for name in (source, target)
        ]
        return df.select(*endpoints[0], *endpoints[1], probability).toDF(
            "is_pool", "node", "to_pool", "target", "share"
        )

    weighted = skew_join(edges, nodes.withColumnRenamed("node", "source"), ["source"])
    sinks = nodes.filter(F.isnull("out_weight")).select(F.col("node").alias("target"))
    probability = F.col("weight") / F.col("out_weight")
    return union_all(
        [
            build_transitions(weighted, "source", "target", probability),
            build_transitions(
                skew_join(weighted, sinks, ["target"], "left_semi"),
                "source",
                None,
                probability,
            ),
            build_transitions(nodes, None, "node", F.lit(1 / n_nodes)),
            build_transitions(
                nodes.sparkSession.range(1, numPartitions=1),
                None,
                None,
                F.lit(n_sinks / n_nodes),
            ),
        ]
    )
