"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.session import session_settings
from comanda.storage.scratch import ScratchSpace, materialize

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files immediately."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex[:16]}"


def join_as_struct(
    df: DataFrame,
    output_col: str,
    lookup_df: DataFrame,
    keys: dict[str, Column],
    how: str = "left",
) -> DataFrame:
    """Add the matching row of `lookup_df` as the struct `output_col`, using a null-safe join.

    `keys` maps each join key in `lookup_df` to an expression over `df`. Nesting the lookup columns
    in a struct avoids name collisions. If `lookup_df` is materialized, Spark broadcasts it when
    its measured size allows, and otherwise splits skewed keys of `df` across several tasks.
    """
    key_cols = {field: temp_column_name() for field in keys}
    keyed_df = df.withColumns(
        {key_cols[field]: key for field, key in keys.items()}
    ).drop(output_col)
    conditions = [
        F.col(column).eqNullSafe(F.col(output_col)[field])
        for field, column in key_cols.items()
    ]
    return keyed_df.join(
        lookup_df.select(F.struct("*").alias(output_col)), conditions, how
    ).drop(*key_cols.values())


def compute_num_groups(df: DataFrame, total_size: int, size_per_group: int) -> int:
    """Return a group count that bounds group size and spreads work over all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-total_size // size_per_group), 4 * num_partitions)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by hash, returning `doc_id`, `text` and a 0/1 `label`.

    A label is used only if it is 0 or 1, matches a document, and has no conflicting label for the
    same id. If an id has several texts, the lexicographically smallest is used.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
