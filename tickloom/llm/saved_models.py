"""Save and load fitted models as JSON on any Spark-accessible file system, for reuse across corpora."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tickloom.llm.toxicity import ClassifierChain, Link
from tickloom.llm.url_filter import UrlModel
from tickloom.sources.storage import exists, read_marker, write_note


def save_model(
    spark: SparkSession, model: ClassifierChain | UrlModel, path: str
) -> None:
    """Write a model to a new JSON file. Raises ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    write_note(
        spark,
        path,
        json.dumps({type(model).__name__: asdict(model)}, default=np.ndarray.tolist),
    )


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    def build_category_model(
        category: str, intercept: float, **weights: list[float]
    ) -> Link:
        return Link(
            category,
            intercept,
            **{name: np.array(values, float) for name, values in weights.items()},
        )

    fields = _load_model_fields(spark, path, ClassifierChain)
    return ClassifierChain(
        np.array(fields["terms"], np.int64),
        [build_category_model(**params) for params in fields["links"]],
    )


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    return UrlModel(**_load_model_fields(spark, path, UrlModel))


def _load_model_fields(spark: SparkSession, path: str, model_class: type) -> dict:
    if not (
        fields := json.loads(read_marker(spark, path) or "{}").get(model_class.__name__)
    ):
        raise FileNotFoundError(f"no {model_class.__name__} has been saved as {path}")
    return fields
