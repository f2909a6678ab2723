"""Build catalogs with one description per stock code, from the product list or invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.ids import clean_id
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.plans.sizes import broadcast_if_small

UNKNOWN_DESCRIPTION = "Unknown"


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Return the last non-null description in the product list for each normalised stock code."""
    valid_products = products.dropna(subset=["stock_code", "description"])
    return valid_products.groupBy(clean_id("stock_code").alias("stock_code")).agg(
        F.max_by("description", "row_no").alias("description")
    )


def catalog_from_lines(lines: DataFrame) -> DataFrame:
    """Count the description ``variants`` per stock code and keep the last one introduced.

    Lines are ordered by customer, timestamp and invoice, nulls last. Only the first occurrence
    of each description matters, so duplicate lines do not affect the result.
    """
    product_lines = (
        filter_identified_lines(lines)
        .dropna(subset="stock_code")
        .fillna(UNKNOWN_DESCRIPTION, "description")
    )
    sort_key = "struct(customer_id, invoice_ts IS NULL, invoice_ts, invoice_no IS NULL, invoice_no)"
    variants = product_lines.groupBy("stock_code", "description").agg(
        F.expr(f"min({sort_key}) AS first_seen")
    )
    return variants.groupBy("stock_code").agg(
        F.expr("max(struct(first_seen, description)).description AS description"),
        F.count("*").alias("variants"),
    )


def diff_catalogs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upsert outcome for each code in either catalog. ``incoming`` takes precedence."""
    target = existing.selectExpr("stock_code", "description AS previous_description")
    source = incoming.selectExpr("stock_code", "description AS offered")
    return target.join(source, "stock_code", "full").selectExpr(
        "stock_code",
        "coalesce(offered, previous_description) AS description",
        "previous_description",
        """CASE
            WHEN previous_description IS NULL THEN 'inserted'
            WHEN offered IS NULL THEN 'kept'
            WHEN offered = previous_description THEN 'unchanged'
            ELSE 'updated'
        END AS outcome""",
    )


def with_descriptions(
    df: DataFrame, catalog: DataFrame, codes_repeat: bool = True
) -> DataFrame:
    """Add each stock code's ``description``, defaulting to 'Unknown'.

    When codes repeat, best sellers skew the join, so the catalog is broadcast if small enough.
    """
    lookup = catalog.select("stock_code", "description")
    lookup = broadcast_if_small(lookup) if codes_repeat else lookup
    joined = df.join(lookup, "stock_code", "left")
    return joined.select(*df.columns, "description").fillna(
        UNKNOWN_DESCRIPTION, "description"
    )
