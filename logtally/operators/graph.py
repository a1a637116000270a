"""Iterative graph algorithms.

Each iteration is materialized, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    stack,
    when,
)

from logtally.operators.spreading import Lookup
from logtally.session import cached, materialize

# To limit skew, a node's outgoing edges are distributed across tasks in splits of about this size.
_EDGES_PER_SPLIT = 2**14
_EDGES_PER_TASK = 2**22


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its `component`; that node itself is omitted.

    `edge_list` has two columns. Uses the alternating large-star and small-star algorithm (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014): even long paths converge in few
    iterations, and the number of edges never grows.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    )
    edges = materialize(oriented_edges.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    """Build a lookup of each node's minimum neighbour (`lowest`).

    The join key can be heavily skewed, as the centre of a star may appear in most edges.
    """
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF(join_key, "lowest")
    return Lookup(materialize(min_neighbours), [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined = _find_min_neighbours(edges, "other").join(
        edges, spread=col("node"), how="left"
    )
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = _find_min_neighbours(edges, "node").join(edges, spread=col("other"))
    larger_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return joined.select(larger_node, "lowest").toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s PageRank `score` over fixed iterations from a uniform distribution.

    `edges` has the columns `source`, `target` and `weight`; a row with a null source only declares
    its target as a node. Teleport and dangling-node mass is redistributed uniformly, so the scores
    always sum to 1. The edges are partitioned once and are not reshuffled between iterations.
    """
    edges = materialize(edges)
    # Materialize to keep the generated ids stable; they could change on recomputation.
    nodes = materialize(
        _build_nodes(edges).withColumn("id", monotonically_increasing_id())
    )
    node_count, edge_count = nodes.agg(count("*"), F.sum("out_degree")).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))
    zero_inflows = nodes.select("id", "parts", lit(0.0).alias("inflow"))
    scores = zero_inflows.withColumn("score", lit(1 / node_count))
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_count // _EDGES_PER_TASK,
    )
    with cached(
        _normalize_edge_weights(edges, nodes).repartition(num_partitions, "id", "part")
    ) as transitions:
        for _ in range(iterations):
            observation = Observation()
            inflows = materialize(
                _compute_contributions(scores, transitions)
                .unionByName(zero_inflows, allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    F.max("parts").alias("parts"),
                    (damping * F.sum("inflow")).alias("inflow"),
                )
                .observe(observation, F.sum("inflow").alias("total"))
            )
            residual_mass = 1 - observation.get["total"]
            scores = inflows.withColumn(
                "score", col("inflow") + residual_mass / node_count
            )
    return nodes.join(scores, "id").select("node", "score")


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's total outgoing weight, out-degree and number of edge splits (`parts`)."""
    endpoints = stack(lit(2), "source", "weight", "target", lit(None))
    return (
        edges.select(endpoints.alias("node", "weight"))
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), count("weight").alias("out_degree"))
        .withColumn("parts", ceil(col("out_degree") / _EDGES_PER_SPLIT).cast("int"))
    )


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `id` to `target_id` edge with its salt (`part`) and normalized weight (`share`)."""
    node_lookup = Lookup(nodes.select("node", "id", "parts", "out_weight"), ["node"])
    incoming = node_lookup.join(
        edges.withColumnRenamed("target", "node"), spread=col("source")
    )
    outgoing = incoming.select("source", "id", "weight").toDF(
        "node", "target_id", "weight"
    )
    salt = pmod(F.hash("target_id"), "parts") + 1
    norm_weight = col("weight") / col("out_weight")
    joined = node_lookup.join(outgoing, spread=col("target_id"))
    return joined.select(
        "id", salt.alias("part"), "target_id", norm_weight.alias("share")
    )


def _compute_contributions(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row per edge with its target's `id` and its score contribution (`inflow`)."""
    salts = explode(sequence(lit(1), "parts")).alias("part")
    salted_scores = scores.filter(col("parts") > 0).select("id", salts, "score")
    return transitions.join(salted_scores.hint("shuffle_hash"), ["id", "part"]).select(
        col("target_id").alias("id"), (col("score") * col("share")).alias("inflow")
    )
