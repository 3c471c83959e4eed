"""Train and save a survival model once, then reuse it to score new passengers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from foldwood.datasets import PASSENGER_FEATURES, filter_valid_passengers
from foldwood.operators import pipelines
from foldwood.sources.folders import Folder

SCORE_COLUMNS = ("status", "probability", "prediction")


def load_or_fit_survival_model(passengers: DataFrame, model_dir: str) -> PipelineModel:
    """Load the model from ``model_dir``, fitting and saving one first if none exists.

    Each save attempt uses its own subdirectory, so incomplete writes are skipped.
    """
    folder = Folder(passengers.sparkSession, model_dir)
    versions = list(folder.names_descending("model-*"))
    version = next(filter(folder.is_complete, versions), None)
    if version is None:
        version = f"model-{len(versions):06d}"
        model = pipelines.fit_pipeline(
            filter_valid_passengers(passengers),
            PASSENGER_FEATURES,
            pipelines.logistic_regression(),
        )
        model.save(folder.path_of(version))
        folder.mark_complete(version)
    return PipelineModel.load(folder.path_of(version))


def score_messages(model: PipelineModel, feed: DataFrame, output: str) -> DataFrame:
    """Deduplicate redelivered messages and write one score each to a new table at ``output``."""
    key_cols = ["message_id", "passenger_id"]
    messages = feed.select(*key_cols, *PASSENGER_FEATURES).distinct()
    scores = pipelines.score(model, messages).select(*key_cols, *SCORE_COLUMNS)
    scores.write.parquet(output)
    return feed.sparkSession.read.schema(scores.schema).parquet(output)
