"""K-means clustering of stores, with one feature per product."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comanda.operators.ordering import with_global_row_number
from comanda.session import run_concurrently
from comanda.storage.scratch import ScratchSpace


def cluster_stores(
    df: DataFrame,
    value_col: str,
    num_clusters: int,
    scratch: ScratchSpace,
    num_runs: int = 1,
) -> DataFrame:
    """Assign each store a zero-based `cluster` using the best of `num_runs` k-means runs.

    Each product is one dimension, so centroid size depends on the product catalogue, not the
    number of stores. With fewer distinct store vectors than clusters, some clusters stay unused.
    """
    vectors = _build_store_vectors(df, value_col, scratch)
    if vectors.isEmpty():
        return vectors.select("tienda", F.lit(0).alias("cluster"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=5, maxIter=40, solver="row"
        )
        return kmeans.setPredictionCol("cluster").fit(vectors)

    models = run_concurrently(
        df.sparkSession, *[partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return scratch.materialize(
        best_model.transform(vectors).select("tienda", "cluster")
    )


def _build_store_vectors(
    df: DataFrame, value_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Build one sparse vector per store, with an entry for each of its products."""
    products = df.select("producto").distinct()
    indexed = with_global_row_number(
        products, ["producto"], "index", start=0, scratch=scratch
    )
    num_features = max(indexed.count(), 1)
    entries = (
        df.join(indexed, "producto")
        .select("tienda", "index", F.col(value_col).alias("value"))
        .groupBy("tienda")
        .agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("entries"))
    )
    # Spark has no function that builds a sparse vector, but it can parse one from JSON.
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.value").alias("values"),
    )
    schema = StructType().add("features", VectorUDT())
    features = F.from_json(F.to_json(F.struct(sparse.alias("features"))), schema)[
        "features"
    ]
    return scratch.materialize(entries.select("tienda", features.alias("features")))
