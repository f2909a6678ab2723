"""Distributed training that keeps examples on the executors and is reproducible on any cluster."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import DataQualityError
from tillwise.plans.sums import ArraySum

# Returns a batch's mean gradient, given the current weights and those at the start of the phase.
GradientFn = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class OptimizerParams:
    """Optimizer settings. Each step is one epoch; the learning rate decays linearly from ``rate``."""

    steps: int = 30
    steps_per_phase: int = 1
    rate: float = 0.08


def _count_examples(df: DataFrame) -> int:
    if not (count := df.count()):
        raise DataQualityError("There are no examples to train on")
    return count


def partition_training_examples(
    df: DataFrame, key: str, examples_per_task: int
) -> DataFrame:
    """Hash-partition examples by key, independently of input order and cluster size."""
    num_partitions = math.ceil(_count_examples(df) / examples_per_task)
    return df.repartition(num_partitions, key).sortWithinPartitions(F.xxhash64(key))


def fit_weights(
    examples_df: DataFrame,
    gradient: GradientFn,
    weights: np.ndarray,
    params: OptimizerParams,
) -> np.ndarray:
    """Fit weights on materialized examples with full-batch Adam (Kingma and Ba, 2015).

    Gradients are summed across partitions before each update, so the partition count affects only
    rounding. Only the small gradient vector is sent back to the driver.
    """
    num_examples = _count_examples(examples_df)
    array_sum = ArraySum(examples_df)
    moment1 = moment2 = np.zeros_like(weights)
    for step in range(params.steps):
        if step % params.steps_per_phase == 0:
            start = weights
        grad = (
            array_sum.of(
                partial(_accumulate_gradient, gradient, weights, start), weights.shape
            )
            / num_examples
        )
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        denominator = np.sqrt(moment2 / (1 - 0.99 ** (step + 1))) + 1e-6
        learning_rate = params.rate * (1 - step / params.steps)
        weights = (
            weights - learning_rate * moment1 / (1 - 0.8 ** (step + 1)) / denominator
        )
    return weights


def _accumulate_gradient(
    gradient: GradientFn,
    weights: np.ndarray,
    start: np.ndarray,
    batch: pa.RecordBatch,
    total: np.ndarray,
) -> None:
    total += batch.num_rows * gradient(weights, start, batch)
