"""Matrix factorisation recommendations, with best sellers as a fallback."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import to_matrix, to_numpy, normalize_rows
from tillwise.functions.ids import clean_id
from tillwise.functions.lines import IS_CLEAN
from tillwise.functions.times import period_conditions
from tillwise.functions.vectors import norm
from tillwise.models.factors import FACTORS, Factors, factorise
from tillwise.operators.catalog import build_product_catalog, with_descriptions
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.interactions import (
    DEFAULT_TOP_N,
    INTERACTION_KEY,
    best_sellers,
    interactions,
    line_counts,
    build_purchase_matrix,
)
from tillwise.operators.matrices import (
    build_sparse_rows,
    top_matches,
    top_rows_without_key,
)
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize
from tillwise.plans.skew import salted_join
from tillwise.plans.summaries import build_summary_rows
from tillwise.sources import files

_SCHEMAS = {
    "customers": "customer_id string, vector array<double>",
    "items": "stock_code string, vector array<double>",
    "catalog": "stock_code string, description string",
    "popularity": "stock_code string, line_count long",
}


@dataclass(frozen=True)
class Recommender:
    """Recommender backed by customer factors U @ S, item factors V, descriptions and line counts.

    ``factors`` is the requested rank; the actual rank may be lower for a small matrix.
    """

    name: ClassVar[str] = "recommender"
    customers: DataFrame
    items: DataFrame
    catalog: DataFrame
    popularity: DataFrame
    factors: int

    @classmethod
    def fit(cls, lines: DataFrame, products: DataFrame, factors: int = FACTORS) -> Self:
        """Train on raw lines and the raw product list; both are cleaned here.

        The catalog and line counts run concurrently to use executors that would otherwise be idle
        between factorisation passes.
        """
        matrix = build_purchase_matrix(lines)
        svd, catalog, popularity = run_concurrently(
            lines.sparkSession,
            lambda: factorise(matrix, factors),
            lambda: materialize(build_product_catalog(products)),
            lambda: materialize(line_counts(lines)),
        )
        customers = svd.project(matrix).select("customer_id", "vector")
        return cls(customers, svd.items, catalog, popularity, factors)

    def personal_lists(
        self, customer_ids: DataFrame | None = None, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return each known customer's top ``n`` products, including previous purchases.

        If given, ``customer_ids`` filters the customers and should be unique on ``customer_id``.
        """
        customers = self.customers
        if customer_ids is not None:
            customers = customers.join(customer_ids, "customer_id", "semi")
        top_items = top_matches(customers, self.items, n)
        return _format_recommendations(
            top_items, self.catalog, "personalized", "customer_id"
        )

    def popular_list(self, n: int = DEFAULT_TOP_N) -> DataFrame:
        return popular_list(self.popularity, self.catalog, n)

    def recommend(
        self, requests: DataFrame, user_col: str, spread_by: str, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return ``n`` rows per request: personalized for known users, best sellers otherwise.

        Each distinct user is scored once. ``spread_by`` distinguishes a user's requests and is
        used to salt the join.
        """
        keyed = requests.withColumn("_user", clean_id(user_col))
        personalized = self.personal_lists(
            keyed.selectExpr("_user AS customer_id").distinct(), n
        )
        user_lists = nest_recommendations(personalized).withColumnRenamed(
            "customer_id", "_user"
        )
        products = F.coalesce("products", to_ranked_array(self.popular_list(n)))
        joined = salted_join(keyed, user_lists, "_user", spread_by).withColumn(
            "products", products
        )
        return joined.select(*requests.columns, F.inline("products"))

    def save(self, folder: str) -> None:
        def write_table(name: str) -> None:
            getattr(self, name).write.parquet(f"{folder}/{name}")

        spark = self.items.sparkSession
        run_concurrently(spark, *(partial(write_table, name) for name in _SCHEMAS))
        files.create_json(spark, f"{folder}/settings.json", {"factors": self.factors})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        def read_table(name: str) -> DataFrame:
            return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")

        return cls(
            *map(read_table, _SCHEMAS),
            **files.read_json(spark, f"{folder}/settings.json"),
        )


def _format_recommendations(
    ranked: DataFrame, catalog: DataFrame, list_type: str, *key_cols: str
) -> DataFrame:
    return with_descriptions(ranked, catalog, codes_repeat=bool(key_cols)).select(
        *key_cols,
        "rank",
        "stock_code",
        "description",
        "score",
        F.lit(list_type).alias("type"),
    )


def popular_list(
    popularity: DataFrame, catalog: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the best sellers with score 0, as the fallback for unknown customers."""
    top_items = best_sellers(popularity, n).withColumn("score", F.lit(0.0))
    return _format_recommendations(top_items, catalog, "popular")


def _collect_by_rank(ranked: DataFrame) -> Column:
    value_cols = [
        name for name in ranked.columns if name not in ("customer_id", "rank")
    ]
    return F.sort_array(F.collect_list(F.struct("rank", *value_cols)))


def nest_recommendations(ranked: DataFrame) -> DataFrame:
    """Collect each customer's top-N rows into a ``products`` array sorted by rank."""
    return ranked.groupBy("customer_id").agg(_collect_by_rank(ranked).alias("products"))


def to_ranked_array(ranked: DataFrame) -> Column:
    """Return a scalar subquery that collects a small DataFrame into an array sorted by rank."""
    return ranked.agg(_collect_by_rank(ranked)).scalar()


def recommend_cold_start(
    lines: DataFrame, visitors: DataFrame, popular: DataFrame
) -> DataFrame:
    """Return the ``popular`` list for each ``customer_id`` in either table with no clean lines."""
    buyers = lines.selectExpr("customer_id", f"{IS_CLEAN} AS known")
    customers = filter_identified_lines(
        buyers.union(visitors.selectExpr("customer_id", "false AS known"))
    )
    cold_start = (
        customers.groupBy("customer_id")
        .agg(F.bool_or("known").alias("known"))
        .where("NOT known")
    )
    return cold_start.withColumn("list", to_ranked_array(popular)).select(
        "customer_id", F.inline("list")
    )


def recommend_unpurchased_items(
    matrix: DataFrame, factors: Factors, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, for cross-selling."""
    return top_matches(matrix, factors.items, n, new_only=True)


def find_product_audiences(
    matrix: DataFrame, factors: Factors, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each product's top ``n`` customers among those who have not purchased it."""
    return top_rows_without_key(matrix, factors.items, n)


def fold_in(
    lines: DataFrame, trained_until: datetime, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend to customers new since ``trained_until``, using factors fitted on earlier lines."""
    train_lines, new_lines = map(
        lines.where, period_conditions("invoice_ts", [trained_until])
    )
    train_matrix = build_purchase_matrix(train_lines)
    factors = factorise(train_matrix)
    new_interactions = (
        interactions(new_lines)
        .join(factors.items, "stock_code", "semi")
        .join(train_matrix, "customer_id", "anti")
    )
    return top_matches(
        build_sparse_rows(new_interactions, *INTERACTION_KEY, "quantity"),
        factors.items,
        n,
    )


def evaluate_holdout_hit_rates(
    lines: DataFrame, cutoff: datetime, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Train on lines before ``cutoff`` and measure each method's hit rate on later purchases."""
    train_lines, test_lines = map(
        lines.where, period_conditions("invoice_ts", [cutoff])
    )
    train_matrix = build_purchase_matrix(train_lines)
    return _compute_hit_rates(
        train_lines, test_lines, train_matrix, factorise(train_matrix), n
    )


def hit_rates_by_factors(
    lines: DataFrame, cutoff: datetime, ranks: Sequence[int], n: int = DEFAULT_TOP_N
) -> list[float | None]:
    """Return the personalized holdout hit rate for each rank, reusing a single factorisation."""
    train_lines, test_lines = map(
        lines.where, period_conditions("invoice_ts", [cutoff])
    )
    train_matrix = build_purchase_matrix(train_lines)
    factors = factorise(train_matrix, max(ranks))

    def evaluate_rank(rank: int) -> float | None:
        rates = _compute_hit_rates(
            train_lines, test_lines, train_matrix, factors.leading(rank), n
        )
        return rates.where("method = 'personalized'").first().hit_rate

    return run_concurrently(
        lines.sparkSession, *(partial(evaluate_rank, rank) for rank in ranks)
    )


def _compute_hit_rates(
    train_lines: DataFrame,
    test_lines: DataFrame,
    train_matrix: DataFrame,
    factors: Factors,
    n: int,
) -> DataFrame:
    test_matrix = build_sparse_rows(
        interactions(test_lines), *INTERACTION_KEY, "quantity"
    )
    eval_customers = train_matrix.join(test_matrix, "customer_id", "semi")
    personalized = nest_recommendations(top_matches(eval_customers, factors.items, n))
    joined = personalized.join(test_matrix, "customer_id").withColumn(
        "sellers", to_ranked_array(best_sellers(line_counts(train_lines), n))
    )

    def build_metrics(method: str, list_col: str) -> dict[str, str]:
        hits = f"size(array_intersect({list_col}.stock_code, keys))"
        return {
            "method": f"'{method}'",
            "customers": "count(*)",
            "hit_rate": f"avg(double({hits} > 0))",
            f"precision_at_{n}": f"avg({hits}) / {n}",
        }

    return build_summary_rows(
        joined,
        [
            build_metrics("personalized", "products"),
            build_metrics("popular", "sellers"),
        ],
    )


def recommend_hybrid(
    matrix: DataFrame,
    factors: Factors,
    embeddings: DataFrame,
    text_weight: float = 0.5,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Blend the purchase score with the cosine similarity of product and customer text embeddings.

    The purchase score is divided by the L2 norm of the customer's row, so both terms lie in
    [-1, 1]. Concatenating each product's factors and unit embedding reduces the blend to a single
    dot product, so one exact search produces the ranking.
    """
    rank = len(factors.singular_values)
    embedding_dim = embeddings.agg(
        F.coalesce(F.max(F.size("embedding")), F.lit(0))
    ).scalar()
    text_vector = F.coalesce(
        F.col("embedding").cast("array<double>"),
        F.array_repeat(F.lit(0.0), embedding_dim),
    )
    joined = factors.items.join(embeddings, "stock_code", "left")
    items = materialize(
        joined.select("stock_code", F.concat("vector", text_vector).alias("vector"))
    )

    def blend_vectors(batch: pa.RecordBatch) -> np.ndarray:
        sums = to_matrix(batch["vector"])
        purchase_vectors = sums[:, :rank] / to_numpy(batch["length"])[:, None]
        return np.hstack(
            [
                (1 - text_weight) * purchase_vectors,
                text_weight * normalize_rows(sums[:, rank:]),
            ]
        )

    customers = matrix.withColumn("length", norm("weights"))
    return top_matches(customers, items, n, vectors_of=blend_vectors)
