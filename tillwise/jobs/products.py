"""Jobs that maintain the product catalog and its embeddings."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.reports import Report, report
from tillwise.models.embeddings import embed_catalog
from tillwise.models.encoders import Encoder
from tillwise.operators.catalog import (
    diff_catalogs,
    catalog_from_lines,
    build_product_catalog,
)
from tillwise.schemas import LINE, PRODUCTS
from tillwise.sources.csv_files import read_product_list
from tillwise.sources.tables import Table, read_table, write_table


def load_product_list(spark: SparkSession, input_path: str, output_dir: str) -> Report:
    """Load a product list from CSV into the table that downstream jobs read."""
    products = write_table(read_product_list(spark, input_path), output_dir)
    return report("load_product_list", rows=products.count())


def _get_catalog_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/catalog", key=["stock_code"])


def start_catalog(spark: SparkSession, lines_path: str, output_dir: str) -> Report:
    """Initialize the ``catalog`` table from the descriptions on invoice lines."""
    catalog = _get_catalog_table(spark, output_dir)
    catalog.replace(
        catalog_from_lines(read_table(spark, lines_path, LINE)).drop("variants")
    )
    return report("start_catalog", codes=catalog.read().count())


def merge_product_list(
    spark: SparkSession, products_path: str, output_dir: str
) -> Report:
    """Upsert the product list into ``catalog`` and write the merge outcomes to ``last_merge``."""
    catalog = _get_catalog_table(spark, output_dir)
    incoming = build_product_catalog(read_table(spark, products_path, PRODUCTS))
    catalog_diff = write_table(
        diff_catalogs(catalog.read(), incoming), f"{output_dir}/last_merge"
    )
    changed_rows = catalog_diff.where("outcome IN ('inserted', 'updated')")
    catalog.upsert(changed_rows.select("stock_code", "description"))
    return report(
        "merge_product_list", **dict(catalog_diff.groupBy("outcome").count().collect())
    )


def _embed(
    job_name: str, catalog: DataFrame, output_dir: str, encoder: Encoder
) -> Report:
    return report(
        job_name,
        embedded=write_table(embed_catalog(catalog, encoder), output_dir).count(),
    )


def embed_listed_products(
    spark: SparkSession, products_path: str, output_dir: str, encoder: Encoder
) -> Report:
    """Write a description embedding for every stock code in the product list."""
    catalog = build_product_catalog(read_table(spark, products_path, PRODUCTS))
    return _embed("embed_listed_products", catalog, output_dir, encoder)


def embed_sold_products(
    spark: SparkSession, lines_path: str, output_dir: str, encoder: Encoder
) -> Report:
    """Write a description embedding for every stock code that appears on a customer invoice."""
    catalog = catalog_from_lines(read_table(spark, lines_path, LINE))
    return _embed("embed_sold_products", catalog, output_dir, encoder)


def embed_all_products(
    spark: SparkSession,
    lines_path: str,
    products_path: str,
    output_dir: str,
    encoder: Encoder,
) -> Report:
    """Write embeddings for all listed or sold products, preferring product list descriptions."""
    sold_products = catalog_from_lines(read_table(spark, lines_path, LINE))
    listed_products = build_product_catalog(read_table(spark, products_path, PRODUCTS))
    return _embed(
        "embed_all_products",
        diff_catalogs(sold_products, listed_products),
        output_dir,
        encoder,
    )
