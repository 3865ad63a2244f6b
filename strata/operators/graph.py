"""Graph algorithms as iterated joins and aggregations.

Groups that link many nodes (all customers sharing an email or a session)
are turned into star edges to the group's smallest member, never into all
pairs. Every round ends in ``checkpoint()`` in the session's checkpoint
folder: plans stay as small as one round and a lost executor repeats at most
that round. Loops run until the answer is final; one that has not converged
after ``max_rounds`` raises instead of returning unfinished labels or ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.enrich import splittable
from strata.sources.store import ensure_checkpoint_dir


class NotConverged(RuntimeError):
    """An iterative algorithm reached its round limit before its result was final."""


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges (src, dst) from each member of a group to the group's smallest member."""
    pairs = members.select(group, node).filter(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    roots = pairs.groupBy(group).agg(F.min(node).alias("_root"))
    return pairs.join(splittable(roots), group).filter(F.col(node) != F.col("_root")).select(
        F.col(node).alias("src"), F.col("_root").alias("dst"))


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label) for every node that has an edge and is not itself the smallest of its component.

    ``edges`` has ``src`` and ``dst`` (treated as undirected). Each round
    links every neighbour of a node to the smallest node it knows of, first
    the larger neighbours, then the smaller ones. Both steps keep the number
    of edges within that of the input, and the rounds needed grow with the
    logarithm of the component size, also on long chains.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label")).distinct().checkpoint()
    before = _fingerprint(links)
    for _ in range(max_rounds):
        if not before[0]:
            return links
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        lowest = both.groupBy("node").agg(F.min("label").alias("_min"))
        larger = both.join(lowest, "node").filter(F.col("label") > F.col("node")).select(
            F.col("label").alias("node"), F.least("node", "_min").alias("label"))
        root = larger.groupBy("node").agg(F.min("label").alias("_min"))
        smaller = larger.join(root, "node").filter(F.col("label") != F.col("_min")).select(
            F.col("label").alias("node"), F.col("_min").alias("label"))
        links = smaller.unionByName(root.withColumnRenamed("_min", "label")).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            return links
        before = after
    raise NotConverged(f"connected components still changed after {max_rounds} rounds")


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of edges."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every row of ``nodes`` (column ``node``) with the smallest node id of its connected component."""
    return nodes.select("node").distinct().join(component_roots(edges, max_rounds), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, max_rounds: int = 400) -> DataFrame:
    """PageRank on a weighted undirected graph given as directed (src, dst, weight) rows in both directions.

    rank(v) = (1 - d) / N + d * sum over u of rank(u) * w(u, v) / W(u).
    Rounds stop once no rank moves by more than ``tolerance`` of its own
    value, so the accuracy does not depend on the number of nodes.
    Returns (node, rank, degree, weighted_degree).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    out_weight = edges.groupBy("src").agg(
        F.sum("weight").alias("_W"), F.countDistinct("dst").alias("_deg")).checkpoint()
    n = out_weight.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double, degree bigint, weighted_degree bigint")
    transitions = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_W")).alias("_p")).checkpoint()
    ranks = out_weight.select(F.col("src").alias("node"), F.lit(1.0 / n).alias("rank"), F.lit(1.0).alias("_change"))
    for _ in range(max_rounds):
        spread = transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        new = F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        ranks = ranks.join(spread, "node", "left").select(
            "node", new.alias("rank"), F.abs(new / F.col("rank") - 1).alias("_change")).checkpoint()
        if ranks.agg(F.max("_change")).first()[0] <= tolerance:
            return ranks.join(out_weight.withColumnRenamed("src", "node"), "node").select(
                "node", "rank", F.col("_deg").alias("degree"), F.col("_W").alias("weighted_degree"))
    raise NotConverged(f"PageRank still moved after {max_rounds} rounds")
