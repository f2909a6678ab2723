"""Batch inference with published models for requests, deliveries and inactive customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs.ingest import clean_transactions, load_transactions
from tillwise.jobs.reports import Report, as_dicts, report
from tillwise.models.bandit import Bandit
from tillwise.models.factors import FACTORS
from tillwise.models.offers import OfferModels, askers_of, win_back_offers
from tillwise.models.recommender import Recommender
from tillwise.models.registry import LATEST, ModelRegistry
from tillwise.models.risk import RiskClassifier, with_risk_flags
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.features import customer_features
from tillwise.operators.interactions import DEFAULT_TOP_N
from tillwise.operators.labels import inactive_customers
from tillwise.operators.quality import build_quality_report, require_quality_passed
from tillwise.operators.requests import validate_requests
from tillwise.plans.parallel import ensure_parallelism, run_concurrently
from tillwise.plans.scratch import cached, materialize
from tillwise.sources.csv_files import (
    read_csv,
    read_product_list,
    read_transactions,
    write_csv,
)
from tillwise.sources.records import get_valid_records
from tillwise.sources.tables import read_table, write_table
from tillwise.sources.versions import get_current_paths, replacing

OFFER_COLUMNS = """request_id long, user_id string, error string, abandonment_probability double,
    recommended_discount string, recommendations array<struct<product_code: string,
    description: string, base_score: double, original_price: decimal(18,2),
    discounted_price: decimal(18,2)>>"""

WIN_BACK_COLUMNS = """customer_id string, idle_days long, total_spent decimal(38,4), discount int,
    stock_code string, description string, score double, type string,
    discounted_price decimal(18,2)"""


def read_validated_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """Read and validate a requests table, materializing the result so it is parsed only once."""
    requests = read_table(spark, requests_path, schemas.OFFER_REQUESTS)
    return materialize(validate_requests(ensure_parallelism(requests, "request_id")))


def write_responses(responses: DataFrame, output_dir: str) -> str:
    """Overwrite ``output_dir`` with the responses as JSON Lines and return the path to the files."""
    with replacing(responses.sparkSession, output_dir) as version_dir:
        responses.write.json(version_dir, ignoreNullFields=False)
    return version_dir


def read_responses(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(
        get_current_paths(spark, output_dir), mode="FAILFAST"
    )


def serve_offers(
    spark: SparkSession,
    requests_path: str,
    features_dir: str,
    prices_path: str,
    model_dir: str,
    output_dir: str,
    version: str = LATEST,
) -> Report:
    """Write one nested JSON response per request.

    An invalid request gets an error response instead of failing the job.
    """
    registry = ModelRegistry(spark, model_dir)
    models, requests = run_concurrently(
        spark,
        lambda: OfferModels.load(registry, version),
        lambda: read_validated_requests(spark, requests_path),
    )
    features = read_csv(spark, features_dir, schemas.CUSTOMER_FEATURES)
    prices = read_table(spark, prices_path, schemas.PRICES)
    profiles = models.profiles(features, prices, only=askers_of(requests))
    path = write_responses(
        models.answer(requests, profiles, models.popular(prices)), output_dir
    )
    [counts] = as_dicts(
        requests.selectExpr("count(*) AS requests", "count(error) AS rejected")
    )
    return report(
        "serve_offers", version=registry.resolve(version), **counts, responses_path=path
    )


def read_offers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses written by ``serve_offers``."""
    return read_responses(spark, output_dir, OFFER_COLUMNS)


def recommend_products(
    spark: SparkSession, model_dir: str, output_dir: str, n: int = DEFAULT_TOP_N
) -> Report:
    """Write the top ``n`` products, with descriptions, for every customer in the recommender."""
    registry = ModelRegistry(spark, model_dir)
    [recommender] = registry.load(Recommender)
    write_table(recommender.personal_lists(n=n), output_dir)
    return report("recommend_products", version=registry.resolve())


def recommend_from_files(
    spark: SparkSession,
    input_dir: str,
    products_csv: str,
    model_dir: str,
    output_dir: str,
    factors: int = FACTORS,
    n: int = DEFAULT_TOP_N,
) -> Report:
    """Recommend ``n`` products per customer from raw transaction files and a product CSV.

    The cleaned transactions are written to ``clean``, validated and used to train the recommender.
    The model is then published and its output written to ``recommendations``. Customers with no
    lines left after cleaning fall back to the best sellers.
    """
    cleaning_report = clean_transactions(spark, input_dir, output_dir)
    registry = ModelRegistry(spark, model_dir)
    required_columns = "customer_id", "stock_code", "quantity"
    with cached(
        get_valid_records(
            read_transactions(spark, cleaning_report["clean_path"])
        ).select(*required_columns)
    ) as lines:
        require_quality_passed(*as_dicts(build_quality_report(lines)))
        model = Recommender.fit(lines, read_product_list(spark, products_csv), factors)
        version = registry.publish(model)

    [recommender] = registry.load(Recommender)
    raw_lines = filter_identified_lines(
        get_valid_records(read_transactions(spark, input_dir))
    )
    customers = materialize(raw_lines.select("customer_id").distinct())
    recommendations = recommender.recommend(
        customers, "customer_id", spread_by="customer_id", n=n
    )
    write_table(recommendations, f"{output_dir}/recommendations")
    return report("recommend_from_files", version=version, **cleaning_report)


def score_delivery(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    as_of: datetime,
) -> Report:
    """Write risk ``scores`` for each customer in a new directory of transaction CSV files."""
    registry = ModelRegistry(spark, model_dir)
    [classifier] = registry.load(RiskClassifier)
    load_report = load_transactions(spark, input_dir, output_dir)
    features = customer_features(
        read_table(spark, f"{output_dir}/lines", schemas.LINE), as_of
    )
    scores = with_risk_flags(classifier.score(features)).select(
        "customer_id",
        "last_purchase_days",
        "probability",
        "predicted",
        "high_risk",
        "risk_text",
    )
    stored_scores = write_table(scores, f"{output_dir}/scores")
    [counts] = as_dicts(
        stored_scores.selectExpr(
            "count(*) AS scored", "count_if(high_risk) AS high_risk"
        )
    )
    return report("score_delivery", version=registry.resolve(), **load_report, **counts)


def build_win_back_list(
    spark: SparkSession,
    lines_path: str,
    features_dir: str,
    prices_path: str,
    model_dir: str,
    output_dir: str,
) -> Report:
    """Write a discount and top product for every inactive customer as CSV with headers."""
    registry = ModelRegistry(spark, model_dir)
    recommender, bandit = registry.load(Recommender, Bandit)
    inactive = inactive_customers(read_table(spark, lines_path, schemas.LINE))
    features = read_csv(spark, features_dir, schemas.CUSTOMER_FEATURES)
    prices = read_table(spark, prices_path, schemas.PRICES)
    path = write_csv(
        win_back_offers(inactive, features, recommender, bandit, prices), output_dir
    )
    return report("build_win_back_list", version=registry.resolve(), list_path=path)
