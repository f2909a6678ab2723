"""Hyperparameter tuning based on each model's out-of-sample performance."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs.reports import Report, report
from tillwise.jobs.training import fit_classifier, fit_auxiliary_models
from tillwise.models.bandit_studies import conversion_by_alpha
from tillwise.models.encoders import Encoder
from tillwise.models.recommender import hit_rates_by_factors
from tillwise.models.registry import ModelRegistry
from tillwise.models.risk import BoostingParams, RiskClassifier
from tillwise.plans.parallel import run_concurrently
from tillwise.sources.csv_files import read_csv
from tillwise.sources.tables import read_table


def best_place(qualities: Sequence[float | None]) -> int:
    """Return the index of the highest score. None ranks last, and ties go to the lowest index."""
    return max(
        range(len(qualities)),
        key=lambda i: (qualities[i] is not None, qualities[i] or 0),
    )


def _evaluate_classifier(
    training: DataFrame, size: str
) -> tuple[RiskClassifier, float | None]:
    model, metrics = fit_classifier(
        training, BoostingParams(*map(int, size.split("x")))
    )
    holdout_metrics = metrics["held_out"]
    has_test_rows = any(holdout_metrics[key] for key in ("tp", "fp", "fn", "tn"))
    return model, holdout_metrics["accuracy"] if has_test_rows else None


def tune_and_publish(
    spark: SparkSession,
    training_set_dir: str,
    lines_path: str,
    products_path: str,
    feedback_path: str,
    model_dir: str,
    encoder: Encoder,
    cutoff: datetime,
    sizes: Sequence[str] = ("10x4", "30x5", "100x6"),
    factors: Sequence[int] = (10, 25, 50),
    alphas: Sequence[float] = (0.25, 0.5, 1.0),
) -> Report:
    """Tune all three models and publish them with their best hyperparameters as one version.

    Classifier sizes ('trees x depth') are scored by accuracy on held-out customers. Factor counts
    are scored by hit rate from ``cutoff`` onward, after training on earlier data. Exploration
    weights are scored by conversion rate in an offline replay of the feedback. Ties go to the
    earlier candidate.
    """
    training = read_csv(spark, training_set_dir, schemas.TRAINING_SET)
    lines = read_table(spark, lines_path, schemas.LINE)
    feedback = read_table(spark, feedback_path, schemas.DISCOUNT_FEEDBACK)
    hit_rates, conversion_rates, *classifier_results = run_concurrently(
        spark,
        partial(hit_rates_by_factors, lines, cutoff, factors),
        partial(conversion_by_alpha, feedback, alphas),
        *(partial(_evaluate_classifier, training, size) for size in sizes),
    )
    classifiers, accuracies = zip(*classifier_results)
    best_params = factors[best_place(hit_rates)], alphas[best_place(conversion_rates)]
    auxiliary_models = fit_auxiliary_models(
        spark, lines_path, products_path, feedback_path, encoder, *best_params
    )
    version = ModelRegistry(spark, model_dir).publish(
        classifiers[best_place(accuracies)], *auxiliary_models
    )

    results_by_model = {
        "classifier": (sizes, accuracies),
        "recommender": (map(str, factors), hit_rates),
        "bandit": (map("{:g}".format, alphas), conversion_rates),
    }
    trials = [
        {
            "model": model_name,
            "setting": setting,
            "quality": scores[i],
            "chosen": i == best_place(scores),
        }
        for model_name, (settings, scores) in results_by_model.items()
        for i, setting in enumerate(settings)
    ]
    return report("tune_and_publish", version=version, trials=trials)
