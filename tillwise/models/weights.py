"""JSON persistence for models that consist of a single small weight vector."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from tillwise.sources import files


@dataclass(frozen=True)
class WeightVector:
    weights: np.ndarray

    def save(self, folder: str) -> None:
        content = {"weights": self.weights.tolist()}
        files.create_json(SparkSession.active(), f"{folder}/weights.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            np.array(files.read_json(spark, f"{folder}/weights.json")["weights"])
        )
