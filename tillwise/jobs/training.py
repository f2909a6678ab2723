"""Jobs that train models and publish them to the model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs.reports import Report, as_dicts, report
from tillwise.models.bandit import ALPHA, Bandit, load_saved_bandit
from tillwise.models.embeddings import ProductEmbeddings, embed_catalog
from tillwise.models.encoders import Encoder
from tillwise.models.factors import FACTORS
from tillwise.models.forecast import backtest, build_session_series
from tillwise.models.policy import DiscountPolicy, build_offer_steps
from tillwise.models.recommender import Recommender
from tillwise.models.registry import LATEST, Model, ModelRegistry
from tillwise.models.risk import (
    RATE_BOOSTING,
    BoostingParams,
    RateRegressor,
    RiskClassifier,
)
from tillwise.operators.catalog import build_product_catalog
from tillwise.operators.evaluation import (
    area_under_roc,
    classification_metrics,
    with_holdout,
)
from tillwise.operators.requests import accepted_requests
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize
from tillwise.sources.csv_files import read_csv
from tillwise.sources.tables import read_table, write_table


def fit_classifier(
    training: DataFrame, boosting: BoostingParams
) -> tuple[RiskClassifier, dict]:
    """Fit the classifier on the training split and evaluate it on held-out customers."""
    dataset = with_holdout(materialize(training))
    model = RiskClassifier.fit(dataset.where("NOT is_test"), boosting=boosting)
    [class_balance] = as_dicts(
        dataset.selectExpr("count(*) AS rows", "avg(target) AS positive_share")
    )
    [holdout_metrics] = as_dicts(
        classification_metrics(model.score(dataset.where("is_test")))
    )
    return model, class_balance | {"held_out": holdout_metrics}


def train_classifier(
    spark: SparkSession,
    training_set_dir: str,
    model_dir: str,
    trees: int = BoostingParams.trees,
    depth: int = BoostingParams.depth,
) -> Report:
    """Train, evaluate and publish the classifier for customers who abandon most of their lines."""
    training = read_csv(spark, training_set_dir, schemas.TRAINING_SET)
    model, metrics = fit_classifier(training, BoostingParams(trees, depth))
    version = ModelRegistry(spark, model_dir).publish(model)
    return report("train_classifier", version=version, **metrics)


def train_rate_regressor(
    spark: SparkSession,
    features_dir: str,
    model_dir: str,
    trees: int = RATE_BOOSTING.trees,
    depth: int = RATE_BOOSTING.depth,
) -> Report:
    """Train, evaluate and publish the abandonment rate regressor."""
    dataset = with_holdout(
        materialize(read_csv(spark, features_dir, schemas.CUSTOMER_FEATURES))
    )
    model = RateRegressor.fit(
        dataset.where("NOT is_test"), BoostingParams(trees, depth, RATE_BOOSTING.step)
    )
    [holdout_metrics] = as_dicts(
        model.score(dataset.where("is_test")).selectExpr(
            "avg(pow(predicted_rate - abandonment_rate, 2)) AS mean_squared_error",
            "var_pop(abandonment_rate) AS variance",
        )
    )
    version = ModelRegistry(spark, model_dir).publish(model)
    return report("train_rate_regressor", version=version, held_out=holdout_metrics)


def train_recommender(
    spark: SparkSession,
    lines_path: str,
    products_path: str,
    model_dir: str,
    factors: int = FACTORS,
) -> Report:
    """Factorize the purchase matrix and publish the factors, catalog and popularity list."""
    lines = read_table(spark, lines_path, schemas.LINE)
    model = Recommender.fit(
        lines, read_table(spark, products_path, schemas.PRODUCTS), factors
    )
    return report(
        "train_recommender", version=ModelRegistry(spark, model_dir).publish(model)
    )


def import_bandit(
    spark: SparkSession,
    states_path: str,
    versions_path: str,
    model_dir: str,
    save: str = LATEST,
) -> Report:
    """Publish a completed checkpoint from the bandit state and version tables."""
    states = read_table(spark, states_path, schemas.BANDIT_STATES)
    checkpoint = load_saved_bandit(
        states, read_table(spark, versions_path, schemas.BANDIT_VERSIONS), save
    )
    version = ModelRegistry(spark, model_dir).publish(checkpoint.bandit)
    return report("import_bandit", imported=checkpoint.version, version=version)


def teach_bandit(
    spark: SparkSession,
    feedback_path: str,
    model_dir: str,
    alpha: float | None = None,
    new_bandit: bool = False,
) -> Report:
    """Update the latest bandit, or a new one, with unprocessed feedback and publish it."""
    registry = ModelRegistry(spark, model_dir)
    bandit = Bandit.resumed(registry, alpha, new_bandit)
    updated_bandit = bandit.learn(
        read_table(spark, feedback_path, schemas.DISCOUNT_FEEDBACK)
    )
    return report(
        "teach_bandit",
        based_on=registry.resolve(),
        version=registry.publish(updated_bandit),
    )


def update_discounts(
    spark: SparkSession,
    features_dir: str,
    feedback_path: str,
    model_dir: str,
    output_dir: str,
    alpha: float | None = None,
    new_bandit: bool = False,
) -> Report:
    """Update the bandit with new feedback, then write a discount for every customer."""
    training_report = teach_bandit(spark, feedback_path, model_dir, alpha, new_bandit)
    [bandit] = ModelRegistry(spark, model_dir).load(
        Bandit, version=training_report["version"]
    )
    decisions = bandit.decide(
        read_csv(spark, features_dir, schemas.CUSTOMER_FEATURES), "customer_id"
    )
    write_table(
        decisions.select("customer_id", "has_state", "score", "discount"), output_dir
    )
    return report("update_discounts", **training_report)


def fit_auxiliary_models(
    spark: SparkSession,
    lines_path: str,
    products_path: str,
    feedback_path: str,
    encoder: Encoder,
    factors: int,
    alpha: float,
) -> list[Model]:
    """Fit the models published with the classifier: recommender, product embeddings and bandit."""
    products = read_table(spark, products_path, schemas.PRODUCTS)
    feedback = read_table(spark, feedback_path, schemas.DISCOUNT_FEEDBACK)
    return run_concurrently(
        spark,
        lambda: Recommender.fit(
            read_table(spark, lines_path, schemas.LINE), products, factors
        ),
        lambda: ProductEmbeddings(
            materialize(embed_catalog(build_product_catalog(products), encoder))
        ),
        lambda: Bandit.untrained(spark, float(alpha)).learn(feedback),
    )


def publish_models(
    spark: SparkSession,
    training_set_dir: str,
    lines_path: str,
    products_path: str,
    feedback_path: str,
    model_dir: str,
    encoder: Encoder,
    trees: int = BoostingParams.trees,
    depth: int = BoostingParams.depth,
    factors: int = FACTORS,
    alpha: float = ALPHA,
) -> Report:
    """Train the classifier, recommender and bandit concurrently and publish them as one version."""
    training = read_csv(spark, training_set_dir, schemas.TRAINING_SET)
    input_paths = lines_path, products_path, feedback_path
    (classifier, metrics), auxiliary_models = run_concurrently(
        spark,
        lambda: fit_classifier(training, BoostingParams(trees, depth)),
        lambda: fit_auxiliary_models(spark, *input_paths, encoder, factors, alpha),
    )
    version = ModelRegistry(spark, model_dir).publish(classifier, *auxiliary_models)
    return report("publish_models", version=version, classifier=metrics)


def forecast_abandonment(
    spark: SparkSession,
    lines_path: str,
    model_dir: str,
    output_dir: str,
    as_of: datetime,
) -> Report:
    """Train the sequence model on the last full period and write its forecast for the next.

    Each row also includes the customer's backtest score and actual outcome for the last period.
    """
    lines = read_table(spark, lines_path, schemas.LINE)
    model, backtest_results = backtest(lines, as_of)
    version = ModelRegistry(spark, model_dir).publish(model)
    last_period = backtest_results.selectExpr(
        "customer_id",
        "probability AS backtest_probability",
        "abandoned AS backtest_abandoned",
    )
    forecast = with_holdout(model.score(build_session_series(lines, as_of)))
    stored_forecast = write_table(
        forecast.join(last_period, "customer_id", "left"), output_dir
    )
    holdout_df = stored_forecast.where(
        "is_test AND backtest_abandoned IS NOT NULL"
    ).selectExpr(
        "is_test", "backtest_probability AS probability", "backtest_abandoned AS target"
    )
    holdout_metrics = as_dicts(area_under_roc(holdout_df, by="is_test").select("auc"))
    return report("forecast_abandonment", version=version, held_out=holdout_metrics)


def learn_discount_policy(
    spark: SparkSession,
    requests_path: str,
    feedback_path: str,
    model_dir: str,
    output_dir: str,
) -> Report:
    """Train the multi-step policy on logged data and write its decision for every valid request.

    The policy is evaluated on held-out customers against the random discounts they received.
    """
    requests = accepted_requests(
        read_table(spark, requests_path, schemas.OFFER_REQUESTS)
    )
    feedback = read_table(spark, feedback_path, schemas.DISCOUNT_FEEDBACK)
    steps = with_holdout(
        materialize(build_offer_steps(requests, feedback)), key="episode"
    )
    policy = DiscountPolicy.fit(steps.where("NOT is_test"))
    version = ModelRegistry(spark, model_dir).publish(policy)
    output_columns = [
        "request_id",
        "user_id",
        "is_test",
        "step",
        "chances",
        "discount",
        "value",
    ]
    write_table(policy.decide(steps).select(output_columns), output_dir)
    [holdout_metrics] = as_dicts(policy.estimated_reward(steps.where("is_test")))
    return report("learn_discount_policy", version=version, held_out=holdout_metrics)
