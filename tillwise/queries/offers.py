"""Queries for model publishing and offer serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.vectors import squared_norm
from tillwise.jobs import serving, training, tuning
from tillwise.models.bandit import CONTEXT_DIM, Bandit
from tillwise.models.embeddings import ProductEmbeddings
from tillwise.models.offers import OfferModels
from tillwise.models.recommender import Recommender
from tillwise.models.registry import ModelRegistry
from tillwise.models.risk import RiskClassifier
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import new_scratch_dir
from tillwise.queries.shop import CUTOFF, ShopDataset
from tillwise.schemas import TRAINING_SET
from tillwise.sources.csv_files import read_csv


def publish_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish all models as one version, then return summary metrics for 'latest'."""
    shop = ShopDataset(spark, data_dir)
    models_dir = new_scratch_dir(spark, "models")
    _, training_dir = shop.feature_files()
    input_paths = map(shop.path, ["invoice_lines", "products", "discount_feedback"])
    training.publish_models(
        spark, training_dir, *input_paths, models_dir, shop.encoder()
    )

    registry = ModelRegistry(spark, models_dir)
    model_classes = RiskClassifier, Recommender, ProductEmbeddings, Bandit
    classifier, recommender, embeddings, bandit = registry.load(*model_classes)
    scored_df = classifier.score(read_csv(spark, training_dir, TRAINING_SET))
    catalog_embeddings_df = embeddings.table.join(
        recommender.catalog, "stock_code", "semi"
    )
    trace = F.expr(
        " + ".join(f"a[{i * (CONTEXT_DIM + 1)}]" for i in range(CONTEXT_DIM))
    )
    metrics = {
        "scored_customers": scored_df.agg(F.count("probability")),
        "mean_probability": scored_df.agg(F.avg("probability")),
        "factor_customers": recommender.customers.agg(F.count("*")),
        "factor_items": recommender.items.agg(F.count("*")),
        "factor_energy": recommender.customers.agg(
            F.zeroifnull(F.sum(squared_norm("vector")))
        ),
        "catalog_codes": catalog_embeddings_df.agg(F.count("*")),
        "bandit_customers": bandit.state.agg(F.count("*")),
        "bandit_trace": bandit.state.agg(F.zeroifnull(F.sum(trace))),
    }
    columns = [metric_df.scalar().alias(name) for name, metric_df in metrics.items()]
    return spark.range(1).select(
        F.lit(registry.resolve()).alias("model_version"), *columns
    )


def tune_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and publish the models, then return each trial's score and the published setting."""
    shop = ShopDataset(spark, data_dir)
    models_dir = new_scratch_dir(spark, "models")
    _, training_dir = shop.feature_files()
    input_paths = map(shop.path, ["invoice_lines", "products", "discount_feedback"])
    report = tuning.tune_and_publish(
        spark, training_dir, *input_paths, models_dir, shop.encoder(), CUTOFF
    )

    latest_models = OfferModels.load(ModelRegistry(spark, models_dir))
    published_settings = {
        "classifier": latest_models.classifier.size,
        "recommender": str(latest_models.recommender.factors),
        "bandit": f"{latest_models.bandit.alpha:g}",
    }
    rows = [
        (*trial.values(), published_settings[trial["model"]])
        for trial in report["trials"]
    ]
    schema = """model string, setting string, quality double, chosen boolean,
        published_setting string"""
    return spark.createDataFrame(rows, schema)


def serve_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a risk score, a discount and five priced products, or an error, for each request."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "offers")
    features_dir, models_dir = shop.serving_files()
    requests_path = shop.path("offer_requests")
    prices_path = shop.path("prices")
    serving.serve_offers(
        spark, requests_path, features_dir, prices_path, models_dir, output_dir
    )
    return serving.read_offers(spark, output_dir)


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the retargeting list: a discount and top product per inactive customer."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "win-back")
    (features_dir, _), models_dir = run_concurrently(
        spark, shop.feature_files, shop.bandit_and_recommender
    )
    lines_path = shop.path("invoice_lines")
    prices_path = shop.path("prices")
    serving.build_win_back_list(
        spark, lines_path, features_dir, prices_path, models_dir, output_dir
    )
    return read_csv(spark, output_dir, serving.WIN_BACK_COLUMNS)
