"""A multi-step discount policy, trained offline with proximal policy optimisation (PPO).

A customer's offers, in time order, form one episode. The state holds the request features and the
customer's discount history, so a discount's value includes its effect on later offers. Logged
discounts were assigned at random, which allows importance weighting in place of new rollouts. The
update uses the clipped objective of Schulman et al. (2017), with a linear softmax policy and a
linear critic.
"""

from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import to_matrix, to_numpy
from tillwise.models.weights import WeightVector
from tillwise.operators.pricing import DISCOUNTS
from tillwise.plans.scratch import materialize
from tillwise.plans.skew import salted_join, with_preceding_totals
from tillwise.plans.training import OptimizerParams, fit_weights

# State features. Caller-supplied values are unbounded, so each is squashed into (-1, 1).
STATE_FEATURES = (
    "1D",
    "tanh(asinh(total_purchases) / 2 - 1)",
    "tanh(asinh(avg_basket_size) / 2 - 1)",
    "tanh(2 * cancellation_rate)",
    "tanh(asinh(last_purchase_days) / 2 - 2)",
    "tanh(4 * abandonment_rate - 2)",
    "tanh(step / 4)",
    f"coalesce(try_divide(given_before, step * {max(DISCOUNTS)}), 0)",
)


@dataclass(frozen=True)
class Objective:
    """PPO objective. The reward for a sale is ``1 - discount / margin_percent``."""

    margin_percent: float = 40.0
    future_weight: float = 0.5
    clip: float = 0.2
    entropy_weight: float = 0.005

    def gradient(
        self, weights: np.ndarray, old_weights: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        """Compute the gradient of the clipped policy loss and critic loss on logged transitions."""
        state = to_matrix(batch["state"])
        next_state = to_matrix(batch["next_state"])
        action_one_hot = np.eye(len(DISCOUNTS))[to_numpy(batch["action"], np.int64)]
        (actor, critic), (old_actor, old_critic) = _unpack_heads(
            weights
        ), _unpack_heads(old_weights)

        probs = _softmax(state @ actor)
        old_action_prob = (_softmax(state @ old_actor) * action_one_hot).sum(axis=1)
        importance = old_action_prob / to_numpy(batch["logged_chance"])
        td_target = (
            to_numpy(batch["reward"]) + self.future_weight * next_state @ old_critic
        )
        advantage = td_target - state @ old_critic

        ratio = (probs * action_one_hot).sum(axis=1) / old_action_prob
        unclipped = np.where(
            advantage > 0, ratio < 1 + self.clip, ratio > 1 - self.clip
        )
        policy_grad = (importance * advantage * ratio * unclipped)[:, None] * (
            action_one_hot - probs
        )
        neg_log_probs = -np.log(probs)
        entropy = (probs * neg_log_probs).sum(axis=1, keepdims=True)
        policy_grad += self.entropy_weight * probs * (neg_log_probs - entropy)
        value_grad = importance * (state @ critic - td_target)
        return (state.T @ np.column_stack([-policy_grad, value_grad])).ravel() / len(
            state
        )


def _unpack_heads(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the weights into the actor (one column per discount) and the critic (last column)."""
    matrix = weights.reshape(len(STATE_FEATURES), len(DISCOUNTS) + 1)
    return matrix[:, :-1], matrix[:, -1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def build_offer_steps(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return each accepted request with its ``state`` and logged outcome, if any.

    The discount and result come from the same outcome: the first purchase, or the first refusal if
    there was no purchase. Outcomes that predate their request cannot result from it and are ignored.
    """
    requests = materialize(requests)
    is_valid_outcome = F.col("given_discount").isin(*DISCOUNTS) & F.expr(
        "purchased IN (0, 1)"
    )
    request_times = requests.select("request_id", "received_ts")
    matched_feedback = salted_join(
        feedback.where(is_valid_outcome),
        request_times,
        "request_id",
        "feedback_id",
        "inner",
    )
    precedence = "struct(-purchased, outcome_ts IS NULL, outcome_ts, feedback_id)"
    outcomes = (
        matched_feedback.where("outcome_ts IS NULL OR outcome_ts >= received_ts")
        .groupBy("request_id")
        .agg(
            F.expr(
                f"min_by(struct(given_discount, purchased), {precedence}) AS decisive"
            )
        )
        .select("request_id", "decisive.*")
    )
    # IDs never contain '.', so an anonymous request's episode key cannot collide with a user ID.
    episode = F.expr("coalesce(user_id, concat('.', request_id))")
    offers = requests.join(outcomes, "request_id", "left").withColumn(
        "episode", episode
    )
    running_totals = {
        "step": "int(given_discount IS NOT NULL)",
        "given_before": "given_discount",
    }
    order_cols = ["received_ts", "request_id"]
    return with_preceding_totals(
        materialize(offers), "episode", order_cols, running_totals
    ).selectExpr(
        "request_id",
        "user_id",
        "episode",
        "step",
        "given_discount",
        "purchased",
        f"array({', '.join(STATE_FEATURES)}) AS state",
    )


def build_transitions(steps: DataFrame, objective: Objective) -> DataFrame:
    """Return the state, action, propensity, reward and next state of each step with an outcome."""
    logged_steps = steps.where("given_discount IS NOT NULL")
    next_states = logged_steps.selectExpr(
        "episode", "step - 1 AS step", "state AS next_state"
    )
    propensities_sql = ", ".join(
        f"avg(double(given_discount = {discount}))" for discount in DISCOUNTS
    )
    return (
        logged_steps.join(next_states, ["episode", "step"], "left")
        .withColumn(
            "shares", logged_steps.selectExpr(f"array({propensities_sql})").scalar()
        )
        .withColumn(
            "action",
            F.expr(f"int(array_position(array{DISCOUNTS}, given_discount)) - 1"),
        )
        .selectExpr(
            "request_id",
            "state",
            "action",
            "shares[action] AS logged_chance",
            f"purchased * (1 - given_discount / {objective.margin_percent}D) AS reward",
            f"coalesce(next_state, array_repeat(0D, {len(STATE_FEATURES)})) AS next_state",
        )
    )


class DiscountPolicy(WeightVector):
    """Actor-critic discount policy, stored as a flat weight vector."""

    name: ClassVar[str] = "discount_policy"

    @classmethod
    def fit(
        cls,
        steps: DataFrame,
        objective: Objective = Objective(),
        descent: OptimizerParams = OptimizerParams(
            steps=36, steps_per_phase=2, rate=0.1
        ),
    ) -> Self:
        """Fit on the materialized output of ``build_offer_steps``."""
        transitions = materialize(build_transitions(steps, objective))
        initial_weights = np.zeros(len(STATE_FEATURES) * (len(DISCOUNTS) + 1))
        return cls(
            fit_weights(transitions, objective.gradient, initial_weights, descent)
        )

    def decide(self, steps: DataFrame) -> DataFrame:
        """Add the action probabilities (``chances``), the most probable ``discount``, and the
        critic's state ``value``."""

        def dot_product_sql(weights: np.ndarray) -> str:
            return " + ".join(
                f"{w!r}D * state[{i}]" for i, w in enumerate(weights.tolist())
            )

        actor, critic = _unpack_heads(self.weights)
        exp_logits = F.expr(
            f"array({', '.join(f'exp({dot_product_sql(column)})' for column in actor.T)})"
        )
        return steps.withColumn("odds", exp_logits).selectExpr(
            *steps.columns,
            "transform(odds, one -> one / aggregate(odds, 0D, (total, x) -> total + x)) AS chances",
            f"element_at(array{DISCOUNTS}, int(array_position(odds, array_max(odds)))) AS discount",
            f"{dot_product_sql(critic)} AS value",
        )

    def estimated_reward(
        self, steps: DataFrame, objective: Objective = Objective()
    ) -> DataFrame:
        """Return one row with the mean logged reward per offer and this policy's
        inverse-propensity-weighted estimate."""
        matches_logged_action = f"double(discount = array{DISCOUNTS}[action])"
        return self.decide(build_transitions(steps, objective)).selectExpr(
            "count(*) AS offers",
            "avg(reward) AS logged_reward",
            f"avg(reward * {matches_logged_action} / logged_chance) AS policy_reward",
        )
