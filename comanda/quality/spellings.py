"""Fuzzy matching of store names to detect spelling variants of the same store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.names import normalize_name
from comanda.operators.components import connected_components, build_edit_distance_edges
from comanda.operators.joins import lookup_join, union_all
from comanda.storage.scratch import ScratchSpace


def cluster_store_names(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Cluster store names transitively by edit distance 1, ignoring case, accents and spacing.

    The most frequent name in each cluster is proposed as its `canonical_name`.
    """
    scratch = ScratchSpace(sales.sparkSession)
    sales_names = sales.select("tienda", F.lit(True).alias("sold"))
    dim_names = stores.select(F.col("store_name").alias("tienda"))
    names = scratch.materialize(
        union_all([sales_names, dim_names])
        .dropna(subset="tienda")
        .groupBy("tienda")
        .agg(F.count("sold").alias("sales_rows"))
        .withColumn("node", normalize_name(F.col("tienda")))
    )
    components = connected_components(build_edit_distance_edges(names, "node"), scratch)
    clustered = names.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    most_frequent_name = F.min(F.struct(-F.col("sales_rows"), "tienda"))["tienda"]
    cluster_summary = clustered.groupBy("root").agg(
        most_frequent_name.alias("canonical_name"), F.count("*").alias("group_size")
    )
    return lookup_join(clustered, cluster_summary, ["root"]).select(
        "tienda", "sales_rows", "canonical_name", "group_size"
    )
