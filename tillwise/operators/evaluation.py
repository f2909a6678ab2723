"""Deterministic customer splits and binary classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.ids import hash_bucket
from tillwise.plans.skew import with_preceding_totals
from tillwise.plans.summaries import build_summary_rows

SEED = 42
TEST_PERCENT = 20

# (numerator, denominator) of each metric over confusion matrix counts. Class 1 is positive.
_METRIC_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def with_holdout(
    df: DataFrame,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    key: str = "customer_id",
) -> DataFrame:
    """Add ``is_test`` by hashing ``key``, so a customer always falls in the same split."""
    return df.withColumn("is_test", hash_bucket(key, 100, seed) < test_percent)


def with_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    return df.withColumn("fold", hash_bucket("customer_id", num_folds, seed))


def _confusion_count_exprs(prediction_col: str, label_col: str) -> dict[str, str]:
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return {
        k: f"count_if({prediction_col} = {p} AND {label_col} = {y})"
        for k, (p, y) in cells.items()
    }


def _with_metrics(counts: DataFrame) -> DataFrame:
    metric_exprs = (
        f"coalesce(try_divide({num}, {denom}), 0D) AS {name}"
        for name, (num, denom) in _METRIC_RATIOS.items()
    )
    return counts.selectExpr("*", *metric_exprs)


def classification_metrics(
    predictions: DataFrame, label_col: str = "target", by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for ``predicted``.

    Class 1 is the positive class. A metric with a zero denominator is 0.
    """
    count_exprs = (
        F.expr(f"{expr} AS {name}")
        for name, expr in _confusion_count_exprs("predicted", label_col).items()
    )
    return _with_metrics(predictions.groupBy(*by).agg(*count_exprs))


def recency_rule_metrics(
    features: DataFrame, cutoffs: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute classification metrics for each baseline rule ``last_purchase_days > cutoff``."""
    baseline_exprs = (
        {"cutoff_days": str(days)}
        | _confusion_count_exprs(f"IF(last_purchase_days > {days}, 1, 0)", "target")
        for days in cutoffs
    )
    return _with_metrics(build_summary_rows(features, baseline_exprs))


def area_under_roc(
    predictions: DataFrame, by: str, label_col: str = "target"
) -> DataFrame:
    """Compute ROC AUC for each value of ``by``. Tied positive-negative pairs count as 0.5."""
    score_counts = predictions.groupBy(by, "probability").agg(
        F.expr(f"count_if({label_col} = 1) AS positives"),
        F.expr(f"count_if({label_col} = 0) AS negatives"),
    )
    ranked = with_preceding_totals(
        score_counts, by, ["probability"], {"beaten": "negatives"}
    )
    u_statistic = "sum(positives * (beaten + negatives / 2))"
    return ranked.groupBy(by).agg(
        F.expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        )
    )


def calibration_curve(
    predictions: DataFrame, label_col: str = "target", num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per ``probability`` bin."""
    bin_index = F.expr(
        f"int(least(floor(probability * {num_bins}), {num_bins - 1})) AS band"
    )
    return predictions.groupBy(bin_index).agg(
        F.count("*").alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg(label_col).alias("positive_share"),
    )
