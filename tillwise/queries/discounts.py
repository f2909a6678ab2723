"""Queries for the discount bandit, its offline replay and discount effectiveness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs import training
from tillwise.models import bandit_studies
from tillwise.models.bandit import (
    Bandit,
    apply_state_updates,
    sum_update_terms,
    get_valid_feedback,
)
from tillwise.models.registry import ModelRegistry
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import new_scratch_dir
from tillwise.queries.shop import ShopDataset
from tillwise.sources.tables import read_table


def _load_bandit_and_requests(shop: ShopDataset) -> tuple[Bandit, DataFrame]:
    saved_model, requests_df = run_concurrently(
        shop.spark, shop.saved_bandit, shop.accepted_requests
    )
    return saved_model.bandit, requests_df


def load_latest_bandit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest committed bandit state, with customer IDs normalized to match requests."""
    saved_model = ShopDataset(spark, data_dir).saved_bandit()
    return saved_model.bandit.state.select(
        "customer_id",
        F.lit(saved_model.version).alias("model_version"),
        F.lit(saved_model.bandit.alpha).alias("alpha"),
        F.lit(list(saved_model.bandit.discounts))
        .cast("array<int>")
        .alias("discount_actions"),
        "a",
        "b",
    )


def bandit_state_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bandit state from the full feedback log."""
    return apply_state_updates(
        sum_update_terms(get_valid_feedback(ShopDataset(spark, data_dir).feedback()))
    )


def merge_bandit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new feedback into the saved state and return the newly stored version."""
    shop = ShopDataset(spark, data_dir)
    models_dir = shop.imported_bandit()
    training.teach_bandit(spark, shop.path("discount_feedback"), models_dir)
    [merged_bandit] = ModelRegistry(spark, models_dir).load(Bandit)
    return merged_bandit.last_changes()


def discount_bandit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved bandit with new feedback and return a discount for every customer."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "discounts")
    (features_dir, _), models_dir = run_concurrently(
        spark, shop.feature_files, shop.imported_bandit
    )
    training.update_discounts(
        spark, features_dir, shop.path("discount_feedback"), models_dir, output_dir
    )
    return read_table(spark, output_dir)


def request_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a 0, 5 or 10 percent discount for each valid request using the saved bandit."""
    bandit, requests_df = _load_bandit_and_requests(ShopDataset(spark, data_dir))
    return bandit.decide(requests_df, "user_id", spread_by="request_id").select(
        "request_id", "user_id", "has_state", "expected", "bonus", "score", "discount"
    )


def point_in_time_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's discount as if the bandit were trained on all prior feedback."""
    shop = ShopDataset(spark, data_dir)
    return bandit_studies.compute_point_in_time_discounts(
        *_load_bandit_and_requests(shop), shop.feedback()
    )


def bandit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount the bandit would have chosen just before each feedback event."""
    return bandit_studies.replay_feedback(ShopDataset(spark, data_dir).feedback())


def bandit_policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bandit's conversion rate with fixed-discount baselines."""
    return bandit_studies.evaluate_policies(bandit_replay(spark, data_dir))


def bandit_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of requests across the three discounts per exploration weight."""
    return bandit_studies.sweep_alphas(
        *_load_bandit_and_requests(ShopDataset(spark, data_dir))
    )


def discount_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion uplift per discount, for frequent abandoners and for other customers."""
    return bandit_studies.discount_conversion(ShopDataset(spark, data_dir).feedback())


def discount_uplift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test conversion uplift for significance and compute revenue uplift net of the discount."""
    return bandit_studies.compute_uplift_significance(
        discount_conversion(spark, data_dir)
    )


def reinforcement_discount_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multi-step policy on the logs and return its action for each valid request."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "policy")
    log_paths = shop.path("offer_requests"), shop.path("discount_feedback")
    training.learn_discount_policy(
        spark, *log_paths, f"{output_dir}/models", f"{output_dir}/choices"
    )
    return read_table(spark, f"{output_dir}/choices")
