"""Training must be deterministic regardless of cluster size and input partitioning."""

from collections.abc import Callable

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame

from tests.support import limits
from tillwise.models.forecast import SESSION_FEATURES, SequenceForecaster
from tillwise.models.policy import STATE_FEATURES, DiscountPolicy
from tillwise.models.risk import (
    INPUT_FEATURES,
    BoostingParams,
    RateRegressor,
    RiskClassifier,
)
from tillwise.plans.scratch import materialize
from tillwise.plans.training import OptimizerParams
from tillwise.settings import BLOCK_BYTES

NUM_EXAMPLES = 36_000
BOOSTING = BoostingParams(trees=4, depth=4, examples_per_task=10_000)
DESCENT = OptimizerParams(steps=6, steps_per_phase=2)


def _noise_expr(salt: int) -> str:
    return f"pmod(xxhash64(id, {salt}), 1000003) / 1000003D"


def _vector_expr(length: int, salt: int = 0) -> str:
    return f"array({', '.join(_noise_expr(salt + i) for i in range(length))})"


@pytest.fixture(scope="module")
def examples(spark) -> DataFrame:
    """Return training data for all models, with a noisy label correlated with the first feature."""
    label_expr = f"int({_noise_expr(0)} > {_noise_expr(99)})"
    return spark.range(NUM_EXAMPLES).selectExpr(
        "id AS request_id",
        "string(id) AS customer_id",
        *(f"{_noise_expr(i)} AS {name}" for i, name in enumerate(INPUT_FEATURES)),
        *(f"{label_expr} AS {name}" for name in ("target", "abandoned", "purchased")),
        f"{_noise_expr(0)} * {_noise_expr(99)} AS abandonment_rate",
        f"array({_vector_expr(len(SESSION_FEATURES))}, {_vector_expr(len(SESSION_FEATURES), 20)}) AS series",
        f"{_vector_expr(len(STATE_FEATURES))} AS state",
        "string(id DIV 3) AS episode",
        "id % 3 AS step",
        f"5 * int(3 * {_noise_expr(50)}) AS given_discount",
    )


FITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "probability": lambda df: RiskClassifier.fit(df, boosting=BOOSTING).score(df),
    "predicted_rate": lambda df: RateRegressor.fit(df, BOOSTING).score(df),
    "probability AS forecast": lambda df: SequenceForecaster.fit(df, DESCENT).score(df),
    "chances[0]": lambda df: DiscountPolicy.fit(df, descent=DESCENT).decide(df),
}


@pytest.mark.parametrize("output", FITS)
def test_predictions_are_independent_of_parallelism(
    spark, examples, monkeypatch, output
):
    def fit_and_predict(parallelism: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with limits(
            spark, {"spark.sql.shuffle.partitions": parallelism, BLOCK_BYTES: 4000}
        ):
            scored = FITS[output](materialize(examples.repartition(parallelism)))
            return (
                scored.orderBy("request_id").selectExpr(output).toArrow()[0].to_numpy()
            )

    small_cluster_scores = fit_and_predict(2)
    large_cluster_scores = fit_and_predict(5)
    assert small_cluster_scores.std() > 0
    assert np.abs(small_cluster_scores - large_cluster_scores).max() < 1e-9
