"""Graph operators for fuzzy string matching and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.joins import lookup_join
from comanda.storage.scratch import ScratchSpace


def build_edit_distance_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges (`node`, `root`) connecting all distinct strings within edit distance one.

    Each string is expanded into patterns with a wildcard substituted or inserted at each position.
    Strings that share a pattern are all within one edit of each other, so linking each to one
    representative connects them without enumerating pairs. A pattern matches at most one string
    per character of the alphabet, plus one. Patterns and strings are shuffled as hashes, so the
    shuffle size grows only linearly with string length.
    """
    text, position = F.col("node"), F.col("cut")
    nodes = (
        df.select(F.col(column).alias("node")).distinct().withColumn("id", F.md5(text))
    )
    pattern = F.concat(
        F.left(text, position), F.substr(text, position + F.col("dropped") + 1)
    )
    edges = (
        nodes.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumn("dropped", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(position + F.col("dropped") <= F.length(text))
        .select("id", "cut", F.md5(pattern).alias("around"))
        .select(
            "id", F.min("id").over(Window.partitionBy("cut", "around")).alias("root_id")
        )
        .filter(F.col("id") != F.col("root_id"))
        .distinct()
    )
    roots = nodes.toDF("root", "root_id")
    return edges.join(nodes, "id").join(roots, "root_id").select("node", "root")


def connected_components(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Reduce edges (`node`, `root`) to one per node, pointing to its component's smallest node.

    The smallest node itself has no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count and converge in few iterations even for long chains.
    """
    scratch = scratch or ScratchSpace(edges.sparkSession)
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = scratch.materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"], "inner")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )
