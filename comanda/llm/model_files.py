"""Persist fitted models as JSON so that later batches are scored by the same model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from comanda.llm.quality_classifier import RuleEnsemble
from comanda.llm.toxicity import ToxicityModel
from comanda.storage.files import (
    DATA_DIR,
    SharedPath,
    list_completed_writes,
    write_complete,
)


def load_or_fit[Model: (RuleEnsemble, ToxicityModel)](
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load a `model_cls` model from the persistent `model_dir`, fitting and saving it if missing.

    Partially written models are ignored. If `model_dir` is None, the model is fitted but not saved.
    """
    if model_dir is None:
        return fit()
    base_path = SharedPath(spark, model_dir)
    model_name = model_cls.__name__
    if not (model_path := list_completed_writes(base_path, model_name).get(model_name)):
        json_df = spark.range(1, numPartitions=1).select(F.lit(fit().to_json()))
        model_path = write_complete(base_path, model_name, json_df.write.text)
    return model_cls.from_json(
        spark.read.text(str(model_path / DATA_DIR)).first().value
    )
