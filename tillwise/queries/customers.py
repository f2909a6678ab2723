"""Queries for sessions, abandonment labels, customer features and customer analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.incremental import FeatureStore, split_loads_by_date
from tillwise.jobs.preprocess import backfill_snapshots, preprocess_workbooks
from tillwise.operators import (
    behaviour,
    features,
    follow_ups,
    labels,
    profiling,
    sessions,
)
from tillwise.operators.evaluation import with_holdout
from tillwise.operators.requests import accepted_requests
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize, new_scratch_dir
from tillwise.queries.shop import AS_OF, LOAD_BOUNDARIES, ShopDataset
from tillwise.schemas import CUSTOMER_FEATURES
from tillwise.sources.archives import extract_archive
from tillwise.sources.csv_files import read_csv
from tillwise.sources.tables import read_table


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's invoice lines in time order, with time gaps and session IDs."""
    return sessions.customer_timeline(ShopDataset(spark, data_dir).lines())


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shopping session, with a completion flag."""
    return sessions.customer_sessions(ShopDataset(spark, data_dir).lines())


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose last valid purchase is over 60 days before the end of the data."""
    return labels.inactive_customers(ShopDataset(spark, data_dir).lines())


def label_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each invoice line that has a customer ID as abandoned or not."""
    return labels.label_lines(ShopDataset(spark, data_dir).lines())


def abandonment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop-wide abandonment metrics."""
    return labels.abandonment_summary(ShopDataset(spark, data_dir).lines())


def abandonment_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abandonment rate and abandoned value by country and month."""
    return labels.abandonment_by_country_month(ShopDataset(spark, data_dir).lines())


def abandonment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation, incomplete-session and abandonment rates per product."""
    return behaviour.compute_product_abandonment(label_abandonment(spark, data_dir))


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each abandoned single-product cart as recovered within 60 days, open or lost."""
    return follow_ups.compute_cart_recovery(ShopDataset(spark, data_dir).lines())


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses."""
    return follow_ups.match_cancellations_to_purchases(
        ShopDataset(spark, data_dir).lines()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of customers, by first purchase month."""
    return behaviour.cohort_retention(ShopDataset(spark, data_dir).lines())


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label sensitivity to the session gap and inactivity thresholds."""
    return labels.sweep_label_thresholds(ShopDataset(spark, data_dir).lines())


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six features and an abandonment target per customer."""
    return ShopDataset(spark, data_dir).features()


def training_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's training set with a deterministic 20% customer holdout."""
    return with_holdout(features.training_set(ShopDataset(spark, data_dir).features()))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each target class."""
    return profiling.class_balance(
        features.training_set(ShopDataset(spark, data_dir).features())
    )


def lookup_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of customers who have requested an offer."""
    shop = ShopDataset(spark, data_dir)
    requests_df = accepted_requests(shop.requests())
    return features.lookup_customers(shop.features(), requests_df, "user_id")


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return point-in-time features and labels as of the start of each month."""
    output_dir = new_scratch_dir(spark, "snapshots")
    backfill_snapshots(
        spark, ShopDataset(spark, data_dir).path("invoice_lines"), output_dir
    )
    return read_table(spark, output_dir)


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table after applying the lines in three incremental loads."""
    store = FeatureStore(spark, new_scratch_dir(spark, "features"))
    for load_id, lines_df in split_loads_by_date(
        ShopDataset(spark, data_dir).lines(), LOAD_BOUNDARIES
    ):
        store.apply(lines_df, load_id, AS_OF)
    return store.read()


def preprocess_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the raw workbooks and read back the resulting customer features."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "preprocessing")
    preprocess_workbooks(
        spark,
        extract_archive(shop.table("workbooks")),
        output_dir,
        AS_OF,
        shop.encoder(),
    )
    return read_csv(spark, f"{output_dir}/customer_features", CUSTOMER_FEATURES)


def retargeting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) quintiles."""
    return profiling.retargeting_segments(ShopDataset(spark, data_dir).features())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each customer feature."""
    return profiling.compute_feature_quantiles(ShopDataset(spark, data_dir).features())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct buyer count over the trailing 60 days, per trading day."""
    return profiling.active_customers(ShopDataset(spark, data_dir).lines())


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the features sent in requests and the stored features."""
    shop = ShopDataset(spark, data_dir)
    requests_df, features_df = run_concurrently(
        spark, shop.accepted_requests, lambda: materialize(shop.features())
    )
    return profiling.compute_feature_drift(requests_df, features_df)
