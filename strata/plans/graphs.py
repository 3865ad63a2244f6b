"""Graph analyses: customer identity clusters and product co-purchase centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import conform
from strata.operators.enrich import spread
from strata.operators.graph import connected_components, pagerank, star_edges
from strata.plans.clickstream import events_of, latest_events
from strata.plans.commerce import valid_order_lines
from strata.sources.raw import read_raw


def customer_identity_clusters(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Connected groups of customer ids linked by a shared normalised email or a shared web session."""
    email = F.lower(F.trim(F.col("email")))
    by_email = customers.select(F.col("customer_id"), email.alias("_email")).filter(F.col("_email").contains("@"))
    edges = star_edges(by_email, "_email", "customer_id").unionByName(star_edges(events, "session_id", "customer_id"))
    nodes = customers.select(F.col("customer_id").alias("node")).unionByName(events.select(F.col("customer_id").alias("node")))
    nodes = nodes.filter(F.col("node").isNotNull()).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")
    return conform(out, "customer_id bigint, cluster_id bigint, cluster_size bigint")


def customer_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_clusters(read_raw(spark, data_dir, "customers"), latest_events(
        events_of(spark, data_dir), "customer_id", "session_id"))


def copurchase_edges(lines: DataFrame) -> DataFrame:
    """(src, dst, weight): baskets holding both products, in both directions.

    Both the baskets and their pairs are dealt out over tasks in proportion to the lines.
    """
    rows = lines.count()
    baskets = spread(lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id"), rows, "order_id").distinct()
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") != F.col("b.product_id")))
    pairs = pairs.select(F.col("a.product_id").alias("src"), F.col("b.product_id").alias("dst"))
    return spread(pairs, rows, "src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def product_copurchase_pagerank(lines: DataFrame) -> DataFrame:
    """PageRank of products on the co-purchase graph weighted by shared baskets."""
    ranked = pagerank(copurchase_edges(lines))
    out = ranked.select(F.col("node").alias("product_id"), "rank", "degree", "weighted_degree")
    return conform(out, "product_id bigint, rank double, degree bigint, weighted_degree bigint")


def product_copurchase_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_copurchase_pagerank(valid_order_lines(spark, data_dir))
