"""Versioned storage for fitted models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tickloom.sources.storage import read_marker, write_note

_UNTRAINED_MARKER = "nothing learned"


@dataclass(frozen=True)
class ModelStore:
    """A directory of fitted models of type ``kind``, with a ``current`` marker file naming the active version.

    Each fit writes to a new subdirectory, so a failed fit leaves the previous model active.
    """

    path: str
    kind: type[Model]
    features: Sequence[str]

    def fit(
        self, estimator: Estimator, examples: DataFrame, *, is_learnable: bool
    ) -> None:
        version = f"fit-{uuid.uuid4().hex}" if is_learnable else _UNTRAINED_MARKER
        if is_learnable:
            estimator.fit(self._with_vector(examples)).save(f"{self.path}/{version}")
        write_note(examples.sparkSession, f"{self.path}/current", version)

    def transform(self, examples: DataFrame) -> DataFrame | None:
        """Add the active model's output columns, or return ``None`` if the store is marked as untrained."""
        version = read_marker(examples.sparkSession, f"{self.path}/current")
        if not version:
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        if version == _UNTRAINED_MARKER:
            return None
        return self.kind.load(f"{self.path}/{version}").transform(
            self._with_vector(examples)
        )

    def _with_vector(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("features", array_to_vector(array(*self.features)))
