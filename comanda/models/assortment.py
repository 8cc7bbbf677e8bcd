"""Menu planning from sales data: store segmentation and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.models.clustering import cluster_stores
from comanda.operators.joins import lookup_join, union_all
from comanda.operators.spread import estimate_num_partitions
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.tables import KEY_COLUMNS, STORE_PRODUCT_COLUMNS

SEGMENT_STARTS = 4
PEER_GROUPS = 16
_WHOLE_CHAIN = -1


def aggregate_product_units(sales: DataFrame) -> DataFrame:
    """Sum positive units by store and product."""
    valid_sales = sales.filter(F.col("cantidad") > 0).dropna(
        subset=STORE_PRODUCT_COLUMNS
    )
    return valid_sales.groupBy(*STORE_PRODUCT_COLUMNS).agg(
        F.sum("cantidad").alias("units")
    )


def segment_stores(
    sales: DataFrame, num_segments: int = 6, min_days: int = 14
) -> DataFrame:
    """Segment stores with at least `min_days` trading days by each product's share of their units.

    `distance` is the Euclidean distance from a store's product mix to its segment's centroid.
    """
    scratch = ScratchSpace(sales.sparkSession)
    valid_sales = sales.filter(F.col("cantidad") > 0).dropna(subset=KEY_COLUMNS)
    stores = (
        valid_sales.groupBy("tienda")
        .agg(
            F.sum("cantidad").alias("store_units"),
            F.count_distinct("fecha").alias("days"),
        )
        .filter(F.col("days") >= min_days)
    )
    shares = lookup_join(
        aggregate_product_units(valid_sales), stores, ["tienda"], "inner"
    )
    shares = scratch.materialize(
        shares.withColumn("share", F.col("units") / F.col("store_units"))
    )
    assignments = cluster_stores(shares, "share", num_segments, scratch, SEGMENT_STARTS)
    shares = shares.join(assignments, "tienda")

    by_cluster = Window.partitionBy("cluster")
    mean = F.col("mean")
    centroids = (
        shares.groupBy("cluster", "producto")
        .agg(F.sum("share").alias("shares"))
        .join(assignments.groupBy("cluster").count(), "cluster")
        .select("cluster", "producto", (F.col("shares") / F.col("count")).alias("mean"))
        .withColumn("products", F.count("*").over(by_cluster))
        .withColumn("squares", F.sum(mean**2).over(by_cluster))
    )
    # Products that a store does not sell contribute their squared mean, derived by subtraction.
    unsold_sq = F.when(
        F.count("*") < F.max("products"), F.max("squares") - F.sum(mean**2)
    )
    distance = F.sqrt(
        F.sum((F.col("share") - mean) ** 2) + F.greatest(unsold_sq, F.lit(0.0))
    )
    return (
        lookup_join(shares, centroids, ["cluster", "producto"])
        .groupBy("tienda")
        .agg(
            F.sum("units").alias("units"),
            (F.max("cluster") + 1).alias("segment"),
            distance.alias("distance"),
        )
    )


def recommend_products(
    units: DataFrame, top_k: int = 10, groups: int = PEER_GROUPS
) -> DataFrame:
    """Recommend up to `top_k` products that each store does not sell yet.

    `units` is the output of `aggregate_product_units`. Stores are clustered into `groups` peer
    groups by the products they carry. Products are ranked by their weight in the peer group's
    sales, falling back to the chain-wide ranking for those that no peer sells. A store with n
    products only needs the top n + `top_k` of each ranking, which avoids cross joining stores
    with all products or with each other.
    """
    scratch = ScratchSpace(units.sparkSession)
    by_store = Window.partitionBy("tienda")
    assortment = scratch.materialize(
        units.select(
            *STORE_PRODUCT_COLUMNS,
            F.sqrt(F.col("units") / F.sum("units").over(by_store)).alias("weight"),
            F.sqrt(1 / F.count("*").over(by_store)).alias("presence"),
        )
    )
    product_counts = assortment.groupBy("tienda").agg(F.count("*").alias("products"))
    peers = cluster_stores(assortment, "presence", groups, scratch)
    memberships = union_all([peers, peers.withColumn("cluster", F.lit(_WHOLE_CHAIN))])

    by_score = Window.partitionBy("cluster").orderBy(F.desc("score"), "producto")
    rankings = (
        assortment.join(memberships, "tienda")
        .groupBy("cluster", "producto")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
        .select(
            "cluster",
            "producto",
            F.row_number().over(by_score).cast("bigint").alias("rank"),
        )
    )
    # Spark sizes partitions before the explode, so it would put all candidates in a single task.
    num_partitions = estimate_num_partitions(
        units.sparkSession, 3 * assortment.count() + 2 * top_k * peers.count()
    )
    candidate_ranks = (
        memberships.join(product_counts, "tienda")
        .repartition(num_partitions, "tienda", "cluster")
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("products") + top_k)))
    )
    priority = F.struct((F.col("cluster") == _WHOLE_CHAIN).alias("from_chain"), "rank")
    # Safe to broadcast: like the centroids, rankings have at most one entry per group and product.
    candidates = candidate_ranks.join(F.broadcast(rankings), ["cluster", "rank"])
    existing = assortment.select(*STORE_PRODUCT_COLUMNS, F.lit(True).alias("own"))
    return (
        union_all(
            [
                candidates.select(*STORE_PRODUCT_COLUMNS, priority.alias("priority")),
                existing,
            ]
        )
        .repartition(num_partitions, "tienda")
        .groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(F.min("priority").alias("priority"), F.max("own").alias("own"))
        .filter(F.isnull("own"))
        .withColumn("place", F.row_number().over(by_store.orderBy("priority")))
        .filter(F.col("place") <= top_k)
        .select("tienda", F.col("place").cast("bigint"), "producto")
    )


def evaluate_holdout_recommendations(
    sales: DataFrame, holdout_rank: int = 5, min_products: int = 10
) -> DataFrame:
    """Hold out one top seller per eligible store and flag the recommendations that recover it."""
    by_store = Window.partitionBy("tienda")
    rank = F.row_number().over(by_store.orderBy(F.desc("units"), "producto"))
    is_holdout = (rank == holdout_rank) & (F.count("*").over(by_store) >= min_products)
    units = materialize(aggregate_product_units(sales).withColumn("hide", is_holdout))
    holdout = units.filter("hide").select("tienda", F.col("producto").alias("hidden"))
    return (
        recommend_products(units.filter(~F.col("hide")))
        .join(holdout, "tienda")
        .withColumn("is_hidden", F.col("producto") == F.col("hidden"))
        .drop("hidden")
    )
