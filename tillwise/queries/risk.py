"""Queries for abandonment prediction and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import training
from tillwise.jobs.reports import as_dicts, report
from tillwise.jobs.serving import score_delivery
from tillwise.models.registry import ModelRegistry
from tillwise.models.risk import (
    CHURN_BOOSTING,
    RateRegressor,
    RiskClassifier,
    score_out_of_fold,
    permutation_importance,
)
from tillwise.operators import evaluation
from tillwise.operators.evaluation import with_holdout
from tillwise.operators.features import build_churn_examples, training_set
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize, new_scratch_dir
from tillwise.queries.shop import AS_OF, CUTOFF, ShopDataset
from tillwise.schemas import CUSTOMER_FEATURES, TRAINING_SET
from tillwise.sources.archives import extract_archive
from tillwise.sources.csv_files import read_csv
from tillwise.sources.tables import read_table


def _train_and_publish_classifier(shop: ShopDataset) -> tuple[str, str]:
    """Run the training job and return the training set and model directories."""
    _, training_dir = shop.feature_files()
    models_dir = new_scratch_dir(shop.spark, "models")
    training.train_classifier(shop.spark, training_dir, models_dir)
    return training_dir, models_dir


def _fit_classifier_with_holdout(shop: ShopDataset) -> tuple[RiskClassifier, DataFrame]:
    """Fit the same classifier as the training job and return it with the holdout set."""
    examples = with_holdout(materialize(training_set(shop.features())))
    return RiskClassifier.fit(examples.where("NOT is_test")), examples.where("is_test")


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier; predict each customer's abandonment probability."""
    training_dir, models_dir = _train_and_publish_classifier(
        ShopDataset(spark, data_dir)
    )
    [model] = ModelRegistry(spark, models_dir).load(RiskClassifier)
    scored = model.score(with_holdout(read_csv(spark, training_dir, TRAINING_SET)))
    return scored.select("customer_id", "target", "is_test", "probability", "predicted")


def score_abandonment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers in the transaction CSV files with the saved classifier."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "scores")
    (_, models_dir), csv_dir = run_concurrently(
        spark,
        lambda: _train_and_publish_classifier(shop),
        lambda: extract_archive(shop.table("csv_exports")),
    )
    score_delivery(spark, csv_dir, models_dir, output_dir, AS_OF)
    return read_table(spark, f"{output_dir}/scores")


def recency_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recency-only baseline that the classifier must outperform."""
    return evaluation.recency_rule_metrics(ShopDataset(spark, data_dir).features())


def abandonment_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the regressor; predict each customer's abandonment rate."""
    features_dir, _ = ShopDataset(spark, data_dir).feature_files()
    models_dir = new_scratch_dir(spark, "models")
    training.train_rate_regressor(spark, features_dir, models_dir)
    [model] = ModelRegistry(spark, models_dir).load(RateRegressor)
    scored = model.score(with_holdout(read_csv(spark, features_dir, CUSTOMER_FEATURES)))
    return scored.select("customer_id", "abandonment_rate", "is_test", "predicted_rate")


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold risk score for each customer and log per-fold metrics."""
    scored = score_out_of_fold(training_set(ShopDataset(spark, data_dir).features()))
    result = materialize(
        scored.select("customer_id", "target", "fold", "probability", "predicted")
    )
    fold_metrics = evaluation.classification_metrics(result, by=["fold"])
    report(
        "cross_validation",
        folds=sorted(as_dicts(fold_metrics), key=lambda row: row["fold"]),
    )
    return result


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance, which also reveals label leakage through recency."""
    return permutation_importance(
        *_fit_classifier_with_holdout(ShopDataset(spark, data_dir))
    )


def classifier_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's accuracy, precision, recall, F1 and ROC AUC on the holdout set."""
    model, holdout = _fit_classifier_with_holdout(ShopDataset(spark, data_dir))
    scored = model.score(holdout)
    metrics = evaluation.classification_metrics(scored, by=["is_test"])
    return metrics.join(
        evaluation.area_under_roc(scored, by="is_test"), "is_test"
    ).drop("is_test")


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve on the holdout set, using ten probability bins."""
    model, holdout = _fit_classifier_with_holdout(ShopDataset(spark, data_dir))
    return evaluation.calibration_curve(model.score(holdout))


def future_inactivity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn (no purchase in the 60 days after the cutoff) from pre-cutoff features."""
    examples = with_holdout(
        materialize(build_churn_examples(ShopDataset(spark, data_dir).lines(), CUTOFF))
    )
    scored = RiskClassifier.fit(
        examples.where("NOT is_test"), "lapsed", CHURN_BOOSTING
    ).score(examples)
    return scored.select(
        "customer_id", "last_purchase_days", "lapsed", "is_test", "probability"
    )


def sequence_abandonment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's 60-day abandonment probability from their session sequence."""
    lines_path = ShopDataset(spark, data_dir).path("invoice_lines")
    output_dir = new_scratch_dir(spark, "forecast")
    training.forecast_abandonment(
        spark, lines_path, f"{output_dir}/models", f"{output_dir}/forecast", AS_OF
    )
    return read_table(spark, f"{output_dir}/forecast")
