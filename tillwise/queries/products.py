"""Queries for the product catalog, embeddings, popularity, co-purchases and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import products
from tillwise.models.embeddings import find_similar_products
from tillwise.operators import catalog, interactions, pricing, profiling
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.scratch import new_scratch_dir
from tillwise.queries.shop import ShopDataset
from tillwise.sources.tables import read_table


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw product list to one description per normalised stock code."""
    return catalog.build_product_catalog(ShopDataset(spark, data_dir).table("products"))


def catalog_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a catalog from the invoice lines, with one description per stock code."""
    return catalog.catalog_from_lines(ShopDataset(spark, data_dir).lines())


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product list and return the stored catalog with each code's merge outcome."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "catalog")
    products.start_catalog(spark, shop.path("invoice_lines"), output_dir)
    products.merge_product_list(spark, shop.path("products"), output_dir)
    changes = read_table(spark, f"{output_dir}/last_merge").drop("description")
    return read_table(spark, f"{output_dir}/catalog").join(changes, "stock_code")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by the number of cleaned invoice lines they appear on."""
    counts = interactions.line_counts(ShopDataset(spark, data_dir).lines())
    ranked = interactions.rank_by_popularity(counts)
    return catalog.with_descriptions(
        ranked, product_catalog(spark, data_dir), codes_repeat=False
    )


def embed_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each listed product's description and return the stored embeddings."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "embeddings")
    products.embed_listed_products(
        spark, shop.path("products"), output_dir, shop.encoder()
    )
    return read_table(spark, output_dir).drop("description")


def embed_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every product that appears on an invoice and return the stored embeddings."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_dir(spark, "embeddings")
    products.embed_sold_products(
        spark, shop.path("invoice_lines"), output_dir, shop.encoder()
    )
    return read_table(spark, output_dir)


def similar_products_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listed product's five nearest neighbours by description, including unsold ones."""
    return find_similar_products(embed_product_catalog(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each product, the five products most often bought on the same invoice."""
    return interactions.find_co_purchased_items(ShopDataset(spark, data_dir).lines())


def discounted_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every recommendable product at each of the three discount levels."""
    shop = ShopDataset(spark, data_dir)
    return pricing.build_price_list(clean_lines(shop.lines()), shop.table("prices"))


def approx_item_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's line count and approximate distinct customer count."""
    return profiling.estimate_item_buyers(ShopDataset(spark, data_dir).lines())
