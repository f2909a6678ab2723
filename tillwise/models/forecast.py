"""Attention model that forecasts abandonment from a customer's session history.

Each session is encoded with its age and the gap since the previous session. Learned queries attend
over all of a customer's sessions, and the pooled output predicts the probability of abandonment in
the coming weeks: buying nothing, or leaving most lines in incomplete sessions.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.arrays import to_matrix, to_numpy
from tillwise.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    timestamp_ntz_lit,
    period_conditions,
)
from tillwise.models.weights import WeightVector
from tillwise.operators.evaluation import SEED, with_holdout
from tillwise.operators.labels import (
    DEFAULT_RULES,
    LabelRules,
    build_customer_profiles,
    label_sessions,
)
from tillwise.plans.scratch import materialize
from tillwise.plans.training import OptimizerParams, fit_weights
from tillwise.schemas import DOUBLE

# Per-session input features, each scaled to roughly [-1, 1].
SESSION_FEATURES = (
    "log1p(age_days) / 2 - 2",
    "exp(-age_days / 60)",
    "coalesce(log1p(pause_days) / 2 - 1, 0)",
    "double(pause_days IS NULL)",
    "double(completed)",
    "cancelled_lines / line_count",
    "log1p(line_count) / 2 - 1",
    "log1p(purchased_units) / 3 - 1",
    "asinh(coalesce(spent, 0)) / 6",
)
WIDTH, HEADS = 16, 2

_LAYER_SHAPES = {
    "encoder": (len(SESSION_FEATURES), WIDTH),
    "bias": (WIDTH,),
    "queries": (WIDTH, HEADS),
    "readout": (HEADS * WIDTH + 2,),
}


def build_session_series(
    lines: DataFrame, origin: datetime, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Collect the features of each customer's sessions before ``origin`` into a ``series`` array.

    Sessions are separated by more than the session gap, so the date range bounds the array size.
    """
    sessions = label_sessions(
        lines.where(F.col("invoice_ts") < timestamp_ntz_lit(origin)), rules
    )
    previous_end = F.lag("ended").over(
        Window.partitionBy("customer_id").orderBy("session_id")
    )
    durations = {
        "age_days": elapsed_seconds(F.col("ended"), timestamp_ntz_lit(origin)),
        "pause_days": elapsed_seconds(previous_end, F.col("started")),
    }
    with_durations = sessions.withColumns(
        {k: v.cast("double") / SECONDS_PER_DAY for k, v in durations.items()}
    )
    series = F.expr(f"collect_list(array({', '.join(SESSION_FEATURES)})) AS series")
    return with_durations.groupBy("customer_id").agg(
        F.count("*").alias("sessions"), series
    )


def build_labelled_series(
    lines: DataFrame, origin: datetime, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Build the series before ``origin`` with an ``abandoned`` label from the following period."""
    horizon_end = origin + timedelta(days=rules.inactive_days)
    horizon_lines = lines.where(
        period_conditions("invoice_ts", [origin, horizon_end])[1]
    )
    outcomes = build_customer_profiles(horizon_lines, rules)
    label = f"int(incomplete_lines / line_count > {rules.target_share}) AS abandoned"
    history = build_session_series(lines, origin, rules)
    labelled = history.join(
        outcomes.selectExpr("customer_id", label), "customer_id", "left"
    )
    return labelled.fillna(1, "abandoned")


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    offsets = np.cumsum([np.prod(shape) for shape in _LAYER_SHAPES.values()])
    return [
        layer.reshape(shape)
        for layer, shape in zip(np.split(weights, offsets), _LAYER_SHAPES.values())
    ]


class _AttentionForwardPass:
    """Forward pass over a batch of customers, with sessions concatenated rather than padded."""

    def __init__(self, weights: np.ndarray, batch: pa.Table | pa.RecordBatch):
        encoder, bias, self.queries, self.readout = _unpack_layers(weights)
        lengths = to_numpy(pc.list_value_length(batch["series"]), np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.inputs = to_matrix(pc.list_flatten(batch["series"]))
        self.states = np.tanh(self.inputs @ encoder + bias)

        exp_scores = np.exp(self.states @ self.queries)
        self.attention = exp_scores / self._per_customer(exp_scores)[self.owner]
        pooled = self._per_customer(
            self.attention[:, :, None] * self.states[:, None, :]
        )
        extra_features = [np.log(lengths), np.ones(len(lengths))]
        self.summary = np.column_stack(
            [pooled.reshape(len(lengths), -1), *extra_features]
        )
        self.probability = 0.5 + 0.5 * np.tanh(self.summary @ self.readout / 2)

    def _per_customer(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss by backpropagation."""
        error = (self.probability - labels) / len(labels)
        head_weights = self.readout[:-2].reshape(HEADS, WIDTH)
        session_error = error[self.owner, None]
        grad_attention = session_error * (self.states @ head_weights.T)
        grad_centred = (
            grad_attention
            - self._per_customer(self.attention * grad_attention)[self.owner]
        )
        grad_scores = self.attention * grad_centred
        grad_states = (
            session_error * (self.attention @ head_weights)
            + grad_scores @ self.queries.T
        )
        grad_preactivation = grad_states * (1 - self.states**2)
        gradients = {
            "encoder": self.inputs.T @ grad_preactivation,
            "bias": grad_preactivation.sum(axis=0),
            "queries": self.states.T @ grad_scores,
            "readout": error @ self.summary,
        }
        return np.concatenate([gradients[layer].ravel() for layer in _LAYER_SHAPES])


def log_loss_gradient(
    weights: np.ndarray, _: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return _AttentionForwardPass(weights, batch).gradient(to_numpy(batch["abandoned"]))


def chances(weights: np.ndarray, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _AttentionForwardPass(weights, batch).probability


def init_weights(seed: int = SEED) -> np.ndarray:
    size = sum(np.prod(shape) for shape in _LAYER_SHAPES.values())
    return np.random.default_rng(seed).normal(0, 0.2, size)


class SequenceForecaster(WeightVector):
    """Attention-based abandonment forecaster, stored as a flat weight vector."""

    name: ClassVar[str] = "forecaster"

    @classmethod
    def fit(
        cls, examples: DataFrame, descent: OptimizerParams = OptimizerParams()
    ) -> Self:
        """Fit on the materialized output of ``build_labelled_series``."""
        inputs = examples.select("series", "abandoned")
        return cls(fit_weights(inputs, log_loss_gradient, init_weights(), descent))

    def score(self, series: DataFrame) -> DataFrame:
        """Replace each customer's ``series`` with their abandonment ``probability``."""
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probability = pa.array(chances(weights, batch))
                yield batch.drop_columns("series").append_column(
                    "probability", probability
                )

        fields = [*series.drop("series").schema, StructField("probability", DOUBLE)]
        return series.mapInArrow(score_batches, StructType(fields))


def backtest(
    lines: DataFrame, as_of: datetime, rules: LabelRules = DEFAULT_RULES
) -> tuple[SequenceForecaster, DataFrame]:
    """Fit on the last full period before ``as_of``, and score that period's customers.

    Rows flagged ``is_test`` are held out from training and can be used to evaluate the forecast.
    """
    origin = as_of - timedelta(days=rules.inactive_days)
    examples = with_holdout(materialize(build_labelled_series(lines, origin, rules)))
    model = SequenceForecaster.fit(examples.where("NOT is_test"))
    return model, model.score(examples)
