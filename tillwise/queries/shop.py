"""Reporting dates and common inputs shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.preprocess import build_features
from tillwise.jobs.training import fit_classifier, import_bandit, train_recommender
from tillwise.models.bandit import SavedBandit, load_saved_bandit
from tillwise.models.encoders import WordVectorEncoder
from tillwise.models.registry import ModelRegistry
from tillwise.models.risk import DEFAULT_BOOSTING, BoostingParams, RiskClassifier
from tillwise.operators.features import customer_features
from tillwise.operators.requests import accepted_requests
from tillwise.plans.parallel import ensure_parallelism, run_concurrently
from tillwise.plans.scratch import materialize, new_scratch_dir
from tillwise.schemas import SHOP_TABLES, TRAINING_SET
from tillwise.sources.csv_files import read_csv

# Reference timestamp for computing recency.
AS_OF = datetime(2025, 1, 1)

# Backtests train on data before this timestamp.
CUTOFF = datetime(2024, 11, 1)

# Start dates of the second and third incremental loads.
LOAD_BOUNDARIES = (date(2024, 11, 1), date(2024, 12, 1))


class ShopDataset:
    """A directory that stores each of the shop's tables as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SHOP_TABLES[name]).parquet(self.path(name))

    def lines(self) -> DataFrame:
        return self.table("invoice_lines")

    def feedback(self) -> DataFrame:
        return self.table("discount_feedback")

    def features(self) -> DataFrame:
        return customer_features(self.lines(), AS_OF)

    def requests(self) -> DataFrame:
        return ensure_parallelism(self.table("offer_requests"), "request_id")

    def accepted_requests(self) -> DataFrame:
        """Return the valid requests, materialized so that they are parsed only once."""
        return materialize(accepted_requests(self.requests()))

    def saved_bandit(self) -> SavedBandit:
        return load_saved_bandit(
            self.table("bandit_states"), self.table("bandit_versions")
        )

    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self.table("token_vectors"))

    def feature_files(self) -> tuple[str, str]:
        """Run the feature job and return the feature and training set directories."""
        output_dir = new_scratch_dir(self.spark, "features")
        build_features(self.spark, self.path("invoice_lines"), output_dir, AS_OF)
        return f"{output_dir}/customer_features", f"{output_dir}/training_set"

    def imported_bandit(self) -> str:
        """Publish the saved bandit to a new model directory and return its path."""
        models_dir = new_scratch_dir(self.spark, "models")
        import_bandit(
            self.spark,
            self.path("bandit_states"),
            self.path("bandit_versions"),
            models_dir,
        )
        return models_dir

    def bandit_and_recommender(self) -> str:
        """Publish the saved bandit and a newly trained recommender; return the model directory."""
        models_dir = self.imported_bandit()
        train_recommender(
            self.spark, self.path("invoice_lines"), self.path("products"), models_dir
        )
        return models_dir

    def serving_files(
        self, boosting: BoostingParams = DEFAULT_BOOSTING
    ) -> tuple[str, str]:
        """Train and publish the offer-serving models; return the feature and model directories."""

        def build_features_and_fit_classifier() -> tuple[str, RiskClassifier]:
            features_dir, training_dir = self.feature_files()
            model, _ = fit_classifier(
                read_csv(self.spark, training_dir, TRAINING_SET), boosting
            )
            return features_dir, model

        (features_dir, model), models_dir = run_concurrently(
            self.spark, build_features_and_fit_classifier, self.bandit_and_recommender
        )
        ModelRegistry(self.spark, models_dir).publish(model)
        return features_dir, models_dir
