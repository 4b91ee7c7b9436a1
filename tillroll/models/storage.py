"""Versioned storage for fitted pipelines, so that retraining never overwrites the model in use."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.saved import SavedTables

_CURRENT_MODEL_KEY = "current model"
_METRICS_KEY = "figures"


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, **metrics: float
) -> PipelineModel:
    """Save a model to a new directory under ``path``, commit it as current and reload it.

    ``metrics`` are values computed during training, and are committed together with the model.
    """
    model_dir = f"model-{uuid.uuid4().hex}"
    model.save(files.join(path, model_dir))
    manifest = SavedTables(spark, path)
    manifest.progress = {_CURRENT_MODEL_KEY: model_dir, _METRICS_KEY: metrics}
    manifest.commit()
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``."""
    metadata = SavedTables(spark, path).progress
    if _CURRENT_MODEL_KEY not in metadata:
        raise FileNotFoundError(f"No saved model in {path}")
    return PipelineModel.load(files.join(path, metadata[_CURRENT_MODEL_KEY]))


def load_metrics(spark: SparkSession, path: str) -> dict[str, float]:
    """Load the metrics of the latest model saved at ``path``."""
    return SavedTables(spark, path).progress[_METRICS_KEY]
