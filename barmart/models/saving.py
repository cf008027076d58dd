"""Persistence of fitted models for later scoring."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from barmart.sources.files import Journal


class JsonModelMixin:
    """JSON persistence for small model dataclasses. A model directory holds one JSON file per fit."""

    def save(
        self, spark: SparkSession, model_dir: str, report: dict | None = None
    ) -> None:
        """Append the model and its training ``report`` to ``model_dir``, preserving earlier versions."""
        Journal(spark, model_dir).append({"model": asdict(self), "report": report})

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the most recently saved model from ``model_dir``."""
        record = Journal(spark, model_dir).latest()
        if record is None:
            raise FileNotFoundError(f"No model has been saved to {model_dir}")
        return cls(**record["model"])
