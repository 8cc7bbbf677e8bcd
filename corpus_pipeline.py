"""Convert raw documents to training tokens in five stages, each persisted as Parquet.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. All stages except the last preserve their input columns.

When run as a script, the pipeline retains every stage's output and resumes from the last
completed stage after a failure.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.decontamination import decontaminate
from comanda.llm.frames import SHUFFLE_CLEANUP_CONF, temp_column_name, store
from comanda.llm.piece_sampling import sample_segmentations
from comanda.llm.queries import (
    MIN_QUALITY,
    load_vocabulary,
    create_temp_ledger,
    get_quality_model,
    read_table,
)
from comanda.llm.simhash import drop_near_duplicates
from comanda.session import build_session, session_settings
from comanda.sources.splits import repartition_small_scan
from comanda.storage.files import (
    DATA_DIR,
    SharedPath,
    list_completed_writes,
    write_complete,
)
from comanda.storage.scratch import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If there are no labels, all documents pass."""
    score_col = temp_column_name()
    scored_df = get_quality_model(spark, docs, sf_dir).score(docs, score_col)
    return scored_df.filter(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a mask, preserving all rows and leaving null text as null."""
    return _recompute_n_chars(create_temp_ledger(spark).redact(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct segmentations per document, or a single empty one if it has no text."""
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return their segmentations.

    Each stage's output is written to shared storage, so losing an executor only reruns tasks of
    the current stage. Intermediate outputs are deleted at the end.
    """
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    *cleaning_stages, (_, encode) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), scratch)
        return store(encode(spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, str]:
    """Run stages with no output in the persistent `folder` and return each stage's output path.

    Only completed writes are reused, so an application failure loses only the current stage.
    Outputs are keyed by a hash of their input path: another corpus's outputs are never reused,
    and rerunning a stage also reruns all downstream stages. Use a new `folder` if the corpus
    content changes. Outputs upstream of the secret scan still contain unredacted secrets.
    """
    output_root = SharedPath(spark, folder)
    locations = {}
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    location = str(SharedPath(spark, sf_dir))
    for name, stage in STAGES:
        label = f"{name}-{sha256(location.encode()).hexdigest()[:12]}"
        if not (stage_dir := list_completed_writes(output_root, label).get(label)):
            with session_settings(spark, SHUFFLE_CLEANUP_CONF):
                stage_dir = write_complete(
                    output_root, label, stage(spark, docs, sf_dir).write.parquet
                )
        locations[name] = location = str(stage_dir / DATA_DIR)
        docs = spark.read.parquet(location)
    return locations


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of rows and location."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder or URI of the corpus; it is only read")
    parser.add_argument(
        "results", help="folder or URI that keeps the result of each stage"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    for name, location in run_resumably(spark, args.corpus, args.results).items():
        print(name, spark.read.parquet(location).count(), location, sep="\t")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`, if that column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
