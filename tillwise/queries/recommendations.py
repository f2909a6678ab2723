"""Queries for the purchase matrix, its latent factors and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.vectors import norm
from tillwise.jobs.incremental import InteractionStore, split_loads_by_date
from tillwise.jobs.reports import report
from tillwise.jobs.training import train_recommender
from tillwise.models import recommender
from tillwise.models.embeddings import embed_catalog
from tillwise.models.factors import Factors, factorise, reconstruct_entries, spectrum
from tillwise.models.recommender import Recommender
from tillwise.models.registry import ModelRegistry
from tillwise.operators import interactions
from tillwise.operators.catalog import build_product_catalog
from tillwise.operators.lookalikes import evaluate_lookalike_quality, find_lookalikes
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize, new_scratch_dir
from tillwise.queries.shop import CUTOFF, LOAD_BOUNDARIES, ShopDataset
from tillwise.sources.tables import write_table


def _factorise_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Factors]:
    matrix = interactions.build_purchase_matrix(ShopDataset(spark, data_dir).lines())
    return matrix, factorise(matrix)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-by-product quantity matrix with contiguous row and column indices."""
    return interactions.index_interactions(ShopDataset(spark, data_dir).lines())


def incremental_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the invoice lines in three incremental loads and return the stored quantities."""
    store = InteractionStore(spark, new_scratch_dir(spark, "interactions"))
    for load_id, lines in split_loads_by_date(
        ShopDataset(spark, data_dir).lines(), LOAD_BOUNDARIES
    ):
        store.apply(lines, load_id)
    return store.read()


def svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 singular values and the share of the purchase matrix they explain."""
    return spectrum(*_factorise_purchases(spark, data_dir))


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latent vectors of all customers and products."""
    matrix, factors = _factorise_purchases(spark, data_dir)
    output_dir = new_scratch_dir(spark, "factors")

    def write_factors(side: str, vectors: DataFrame) -> DataFrame:
        table = write_table(vectors.toDF("id", "factors"), f"{output_dir}/{side}")
        return table.select(
            F.lit(side).alias("side"), "*", norm("factors").alias("norm")
        )

    customer_factors, item_factors = run_concurrently(
        spark,
        lambda: write_factors(
            "customer", factors.project(matrix).select("customer_id", "vector")
        ),
        lambda: write_factors("item", factors.items),
    )
    return customer_factors.union(item_factors)


def score_purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every purchased customer-product pair to assess reconstruction quality."""
    return reconstruct_entries(*_factorise_purchases(spark, data_dir))


def train_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model; return each known customer's top five with descriptions."""
    shop = ShopDataset(spark, data_dir)
    models_dir = new_scratch_dir(spark, "models")
    train_recommender(
        spark, shop.path("invoice_lines"), shop.path("products"), models_dir
    )
    [model] = ModelRegistry(spark, models_dir).load(Recommender)
    return model.personal_lists()


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per valid request; unknown customers fall back to best sellers."""
    shop = ShopDataset(spark, data_dir)
    model, requests = run_concurrently(
        spark,
        lambda: Recommender.fit(shop.lines(), shop.table("products")),
        shop.accepted_requests,
    )
    recommendations = model.recommend(
        requests.select("request_id", "user_id"), "user_id", "request_id"
    )
    return recommendations.select(
        "request_id", "rank", "user_id", "stock_code", "description", "score", "type"
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five best sellers to every customer unknown to the recommender."""
    shop = ShopDataset(spark, data_dir)
    lines = shop.lines()
    catalog = build_product_catalog(shop.table("products"))
    popular_items = recommender.popular_list(interactions.line_counts(lines), catalog)
    return recommender.recommend_cold_start(lines, shop.feedback(), popular_items)


def recommend_unbought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five products that each customer has not yet purchased."""
    return recommender.recommend_unpurchased_items(
        *_factorise_purchases(spark, data_dir)
    )


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each product, the five top-scoring customers who have not purchased it."""
    return recommender.find_product_audiences(*_factorise_purchases(spark, data_dir))


def fold_in_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personalise recommendations for customers first seen after training, without retraining."""
    return recommender.fold_in(ShopDataset(spark, data_dir).lines(), CUTOFF)


def recommender_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare personalised and best-seller hit rates on purchases after the cutoff."""
    return recommender.evaluate_holdout_hit_rates(
        ShopDataset(spark, data_dir).lines(), CUTOFF
    )


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, weighting purchase score and text similarity equally."""
    shop = ShopDataset(spark, data_dir)
    catalog = build_product_catalog(shop.table("products"))
    (matrix, factors), embeddings = run_concurrently(
        spark,
        lambda: _factorise_purchases(spark, data_dir),
        lambda: materialize(embed_catalog(catalog, shop.encoder())),
    )
    return recommender.recommend_hybrid(matrix, factors, embeddings)


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five approximate nearest neighbours by purchase history."""
    matrix = interactions.build_purchase_matrix(ShopDataset(spark, data_dir).lines())
    lookalikes = materialize(find_lookalikes(matrix))
    report(
        "lookalike_customers",
        audited_quality=evaluate_lookalike_quality(matrix, lookalikes),
    )
    return lookalikes.withColumnRenamed("score", "similarity")
