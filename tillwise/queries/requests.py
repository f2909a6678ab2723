"""Queries for the offer request log."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import requests
from tillwise.queries.shop import ShopDataset


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's user ID and typed features, or its validation error."""
    validated = requests.validate_requests(ShopDataset(spark, data_dir).requests())
    return validated.select(
        "request_id", "user_id", "error", "missing", *requests.REQUIRED_FEATURE_COLUMNS
    )
