"""A per-customer linear bandit that maps an upper confidence bound to a discount.

A customer's state is a 5x5 matrix ``a`` = I + sum(x x^T) and a vector ``b`` = sum(purchased * x)
over the contexts x of their outcomes. A context scores x^T A^-1 b + alpha * sqrt(x^T A^-1 x), and
higher scores get larger discounts. Unlike LinUCB (Li et al., 2010), there is no state per discount,
so likely buyers and customers with little history get the largest discount.

Updates are additive, so training is a single order-independent aggregation, batch or streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import MissingModelError
from tillwise.functions.ids import clean_id, to_integer_string
from tillwise.functions.vectors import with_inverse_forms
from tillwise.models.registry import LATEST, ModelRegistry
from tillwise.operators.pricing import DISCOUNTS
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import broadcast_if_small
from tillwise.plans.skew import salted_join
from tillwise.sources import files
from tillwise.sources.tables import apply_changes
from tillwise.sources.versions import count_segments_to_compact

# Features of the context vector x, mapped to their scaling expressions.
CONTEXT_FEATURES = {
    "total_purchases": "total_purchases / 100",
    "avg_basket_size": "avg_basket_size / 50",
    "cancellation_rate": "cancellation_rate",
    "last_purchase_days": "ln(double(last_purchase_days) + 1)",
    "abandonment_rate": "abandonment_rate",
}
CONTEXT_DIM = len(CONTEXT_FEATURES)

# Minimum scores for the second and third discount tiers, and the exploration weight.
SCORE_THRESHOLDS = (0.3, 0.7)
ALPHA = 1.0

# Each outcome's contribution to the state. The matrix is symmetric, so one triangle is enough.
UPDATE_TERMS = {
    "updates": "1L",
    **{
        f"xx_{i}_{j}": f"x[{i}] * x[{j}]"
        for i in range(CONTEXT_DIM)
        for j in range(i, CONTEXT_DIM)
    },
    **{f"xy_{i}": f"purchased * x[{i}]" for i in range(CONTEXT_DIM)},
}

# Each ``learn`` call is a numbered training batch; ``lesson`` is the batch that last wrote the row.
# State rows also record that batch's update count and whether it inserted or updated the customer.
_STATE_SCHEMA = """customer_id string, a array<double>, b array<double>, total_updates long, lesson int,
    new_updates long, outcome string"""
_PROCESSED_FEEDBACK_SCHEMA = "feedback_id long, lesson int"


def with_context(df: DataFrame) -> DataFrame:
    """Add the context vector ``x``. A null feature or recency <= -1 days yields a null element."""
    return df.withColumn("x", F.expr(f"array({', '.join(CONTEXT_FEATURES.values())})"))


def get_valid_feedback(feedback: DataFrame) -> DataFrame:
    """Return valid, deduplicated feedback with the context ``x``. Also supports streaming input."""
    finite_checks = (
        f"abs(double({name})) < double('Infinity')" for name in CONTEXT_FEATURES
    )
    rules = [
        "customer_id IS NOT NULL",
        "purchased IN (0, 1)",
        "last_purchase_days >= 0",
        *finite_checks,
    ]
    valid_feedback = feedback.where(" AND ".join(rules)).dropDuplicates(["feedback_id"])
    return with_context(
        valid_feedback.withColumn("customer_id", clean_id("customer_id"))
    )


def sum_update_terms(outcomes: DataFrame) -> DataFrame:
    """Sum each of ``UPDATE_TERMS`` per customer over valid feedback."""
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in UPDATE_TERMS.items()]
    return outcomes.groupBy("customer_id").agg(*sums)


def with_initial_state(df: DataFrame) -> DataFrame:
    """Default null or missing ``a`` and ``b`` to the identity matrix and the zero vector."""
    identity = ", ".join(
        f"{int(i == j)}D" for i in range(CONTEXT_DIM) for j in range(CONTEXT_DIM)
    )
    defaults = {"a": f"array({identity})", "b": f"array_repeat(0D, {CONTEXT_DIM})"}
    if "a" in df.columns:
        defaults = {
            name: f"coalesce({name}, {value})" for name, value in defaults.items()
        }
    return df.withColumns({name: F.expr(value) for name, value in defaults.items()})


def apply_state_updates(df: DataFrame) -> DataFrame:
    """Add the summed ``UPDATE_TERMS`` to ``a`` and ``b``. Null sums count as zero."""
    cells = product(range(CONTEXT_DIM), repeat=2)
    a_deltas = ", ".join(f"coalesce(xx_{min(cell)}_{max(cell)}, 0D)" for cell in cells)
    b_deltas = ", ".join(f"coalesce(xy_{i}, 0D)" for i in range(CONTEXT_DIM))
    passthrough_cols = [
        name for name in df.columns if name not in {*UPDATE_TERMS, "a", "b"}
    ]
    return with_initial_state(df).selectExpr(
        *passthrough_cols,
        "coalesce(updates, 0) AS updates",
        f"zip_with(a, array({a_deltas}), (old, new) -> old + new) AS a",
        f"zip_with(b, array({b_deltas}), (old, new) -> old + new) AS b",
    )


def score_to_discount(score_expr: str, discounts: Sequence[int] = DISCOUNTS) -> Column:
    """Map a score to its discount tier. A null or NaN score maps to null, not the top tier."""
    tiers = (
        f"WHEN {score_expr} < {threshold}D THEN {d}"
        for threshold, d in zip(SCORE_THRESHOLDS, discounts)
    )
    null_case = f"WHEN {score_expr} IS NULL OR isnan({score_expr}) THEN NULL"
    return F.expr(f"CASE {null_case} {' '.join(tiers)} ELSE {discounts[-1]} END")


def with_decision(
    df: DataFrame, alpha: float = ALPHA, discounts: Sequence[int] = DISCOUNTS
) -> DataFrame:
    """Compute ``expected``, ``bonus``, ``score`` and ``discount`` from ``x``, ``a`` and ``b``."""
    forms = with_inverse_forms(with_initial_state(df), "a", "x", "b", CONTEXT_DIM)
    passthrough_cols = [name for name in df.columns if name not in ("x", "a", "b")]
    score_terms = forms.selectExpr(
        *passthrough_cols, "x_inv_y AS expected", f"{alpha!r}D * sqrt(x_inv_x) AS bonus"
    )
    scored = score_terms.withColumn("score", F.expr("expected + bonus"))
    return scored.withColumn("discount", score_to_discount("score", discounts))


@dataclass(frozen=True)
class _SaveManifest:
    """The segments a bandit was loaded from. ``pieces`` maps folders under ``root``, oldest first,
    to the last training batch in each. ``added`` counts the saves since the first."""

    root: str | None = None
    pieces: dict[str, int] = field(default_factory=dict)
    added: int = -1


@dataclass(frozen=True)
class Bandit:
    """Holds the per-customer ``state`` and the ids of already processed feedback (``learned``)."""

    name: ClassVar[str] = "bandit"
    state: DataFrame
    learned: DataFrame
    alpha: float = ALPHA
    discounts: Sequence[int] = DISCOUNTS
    lessons: int = 0
    saves: _SaveManifest = _SaveManifest()

    @classmethod
    def untrained(
        cls,
        spark: SparkSession,
        alpha: float = ALPHA,
        discounts: Sequence[int] = DISCOUNTS,
    ) -> Self:
        state, processed_ids = (
            spark.createDataFrame([], s).limit(0)
            for s in (_STATE_SCHEMA, _PROCESSED_FEEDBACK_SCHEMA)
        )
        return cls(state, processed_ids, alpha, discounts)

    @classmethod
    def resumed(
        cls,
        registry: ModelRegistry,
        alpha: float | None = None,
        from_scratch: bool = False,
    ) -> Self:
        """Load the latest bandit or start ``from_scratch``, optionally overriding ``alpha``."""
        bandit = (
            cls.untrained(registry.spark) if from_scratch else registry.load(cls)[0]
        )
        return bandit if alpha is None else replace(bandit, alpha=float(alpha))

    def learn(self, feedback: DataFrame) -> Self:
        """Return the bandit updated with valid, unprocessed feedback. Safe to rerun on the same input.

        For a small batch, only stored rows matching its customer and feedback ids are shuffled.
        """
        batch_id = F.lit(self.lessons + 1).alias("lesson")
        valid_feedback = get_valid_feedback(feedback).select(
            "feedback_id", "customer_id", "x", "purchased"
        )
        valid_feedback = materialize(valid_feedback)
        keys = broadcast_if_small(valid_feedback.select("feedback_id", "customer_id"))
        new_feedback = valid_feedback.join(
            self.learned.join(keys, "feedback_id", "semi"), "feedback_id", "anti"
        )
        existing_state = self.state.join(keys, "customer_id", "semi")
        joined = sum_update_terms(new_feedback).join(
            existing_state, "customer_id", "left"
        )
        upserts = apply_state_updates(joined).select(
            "customer_id",
            "a",
            "b",
            F.expr("coalesce(total_updates, 0) + updates AS total_updates"),
            batch_id,
            F.expr("updates AS new_updates"),
            F.expr("IF(outcome IS NULL, 'inserted', 'updated') AS outcome"),
        )
        return replace(
            self,
            state=self.state.join(upserts, "customer_id", "anti").unionByName(upserts),
            learned=self.learned.union(new_feedback.select("feedback_id", batch_id)),
            lessons=self.lessons + 1,
        )

    def last_changes(self) -> DataFrame:
        """Return each customer's state with the latest training batch's ``new_updates`` count and
        ``outcome`` (inserted, updated or unchanged)."""
        in_latest_batch = f"lesson = {self.lessons}"
        return self.state.selectExpr(
            "customer_id",
            f"IF({in_latest_batch}, outcome, 'unchanged') AS outcome",
            f"IF({in_latest_batch}, new_updates, 0) AS new_updates",
            "a",
            "b",
        )

    def with_state(
        self, df: DataFrame, user_col: str, spread_by: str | None = None
    ) -> DataFrame:
        """Left-join ``a`` and ``b`` on ``user_col``. Both are null for users without state.

        If ``df`` is skewed by user, set ``spread_by`` to a column that varies within each user's
        rows to salt the join.
        """
        state = self.state.selectExpr(f"customer_id AS {user_col}", "a", "b")
        if spread_by is None:
            return df.join(state, user_col, "left")
        return salted_join(df, state, user_col, spread_by)

    def decide(
        self, df: DataFrame, user_col: str, spread_by: str | None = None
    ) -> DataFrame:
        """Choose a discount for each row from its five context features, without updating state."""
        joined = self.with_state(with_context(df), user_col, spread_by)
        flagged = joined.withColumn("has_state", F.isnotnull("a"))
        return with_decision(flagged, self.alpha, self.discounts)

    def save(self, folder: str) -> None:
        """Save incrementally: write unsaved training batches and reference the earlier segments.

        Recent segments are periodically compacted into the new one, so loads only read a few.
        """
        spark = self.state.sparkSession
        root, *path_parts = folder.rsplit("/", 2)
        manifest = self.saves if self.saves.root == root else _SaveManifest()
        retained_segments = list(manifest.pieces.items())[
            : len(manifest.pieces) - count_segments_to_compact(manifest.added + 1)
        ]
        needs_write = F.col("lesson") > (
            retained_segments[-1][1] if retained_segments else -1
        )
        run_concurrently(
            spark,
            lambda: self.state.where(needs_write).write.parquet(f"{folder}/state"),
            lambda: self.learned.where(needs_write).write.parquet(f"{folder}/learned"),
        )
        settings = {
            "alpha": self.alpha,
            "discount_actions": list(self.discounts),
            "pieces": dict(retained_segments) | {"/".join(path_parts): self.lessons},
            "added": manifest.added + 1,
        }
        files.create_json(spark, f"{folder}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = files.read_json(spark, f"{folder}/settings.json")
        manifest = _SaveManifest(
            folder.rsplit("/", 2)[0], settings["pieces"], settings["added"]
        )

        def read_segments(table: str, schema: str, *segments: str) -> DataFrame:
            return spark.read.schema(schema).parquet(
                *(f"{manifest.root}/{s}/{table}" for s in segments)
            )

        base, *deltas = manifest.pieces
        state = read_segments("state", _STATE_SCHEMA, base)
        processed_ids = read_segments(
            "learned", _PROCESSED_FEEDBACK_SCHEMA, base, *deltas
        )
        if deltas:
            state = apply_changes(
                state,
                read_segments("state", _STATE_SCHEMA, *deltas),
                ["customer_id"],
                "lesson",
            )
        last_batch_id = max(manifest.pieces.values())
        return cls(
            state,
            processed_ids,
            settings["alpha"],
            settings["discount_actions"],
            last_batch_id,
            manifest,
        )


@dataclass(frozen=True)
class SavedBandit:
    """A restored bandit and the version it was saved under."""

    version: str
    bandit: Bandit


def load_saved_bandit(
    states: DataFrame, versions: DataFrame, version: str = LATEST
) -> SavedBandit:
    """Restore a bandit from a state table with numeric ids and a table of committed versions."""
    candidates = (
        versions
        if version == LATEST
        else versions.where(F.col("model_version") == version)
    )
    version_row = candidates.orderBy(F.desc("model_version")).first()
    if version_row is None:
        raise MissingModelError(f"No finished save of the bandit is called '{version}'")
    state = states.where(F.col("model_version") == version_row.model_version).select(
        to_integer_string(F.col("customer_id")).alias("customer_id"), "a", "b"
    )
    audit_defaults = (
        "0L AS total_updates",
        "0 AS lesson",
        "0L AS new_updates",
        "'unchanged' AS outcome",
    )
    untrained = Bandit.untrained(
        states.sparkSession, version_row.alpha, version_row.discount_actions
    )
    return SavedBandit(
        version_row.model_version,
        replace(untrained, state=state.selectExpr("*", *audit_defaults)),
    )
