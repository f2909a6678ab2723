"""Customer-item interactions from clean lines: the purchase matrix, popularity and co-purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_CANCELLED
from tillwise.operators.cleaning import clean_lines, filter_identified_lines
from tillwise.operators.gram import top_cooccurrences
from tillwise.operators.matrices import build_sparse_rows
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.ranking import build_dense_index, top_n_overall, with_row_index
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import broadcast_if_small

INTERACTION_KEY = ["customer_id", "stock_code"]

# Default length of every ranked product list.
DEFAULT_TOP_N = 5


def purchases(lines: DataFrame) -> DataFrame:
    """Return the clean lines with normalised customer ids."""
    return filter_identified_lines(clean_lines(lines))


def interactions(lines: DataFrame) -> DataFrame:
    """Sum quantity per customer and stock code. Missing pairs are implicit zeros in the matrix."""
    return (
        purchases(lines)
        .groupBy(INTERACTION_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )


def build_purchase_matrix(lines: DataFrame) -> DataFrame:
    """Build and materialize the purchase matrix, with one sparse row per customer."""
    return materialize(
        build_sparse_rows(interactions(lines), *INTERACTION_KEY, "quantity")
    )


def index_interactions(lines: DataFrame) -> DataFrame:
    """Return interactions with contiguous customer and item indices, in lexicographic id order."""
    entries = materialize(interactions(lines))
    customer_index, item_index = run_concurrently(
        lines.sparkSession,
        lambda: build_dense_index(entries, "customer_id", "customer_index"),
        lambda: broadcast_if_small(
            build_dense_index(entries, "stock_code", "item_index")
        ),
    )
    indexed = entries.join(item_index, "stock_code").join(customer_index, "customer_id")
    return indexed.select(*INTERACTION_KEY, "customer_index", "item_index", "quantity")


def line_counts(lines: DataFrame) -> DataFrame:
    """Measure popularity as clean lines (not units or buyers) per code. Supports streaming."""
    return (
        clean_lines(lines).groupBy("stock_code").agg(F.count("*").alias("line_count"))
    )


def rank_by_popularity(counts: DataFrame) -> DataFrame:
    """Rank all stock codes from 1 by descending ``line_count``, breaking ties by ascending code."""
    ranked = with_row_index(counts, [F.desc("line_count"), "stock_code"], "place")
    return ranked.selectExpr("stock_code", "place + 1 AS rank", "line_count")


def best_sellers(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` of the popularity ranking without a full sort."""
    return top_n_overall(counts, "line_count", "stock_code", n)


def find_co_purchased_items(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` co-purchased items per stock code, with basket count and confidence.

    Counts are computed as B^T B for the basket-by-item matrix B, so large baskets are not truncated
    and no basket is exploded into item pairs.
    """
    basket_keys = ["invoice_no", "customer_id"]
    sales = purchases(lines).where(f"invoice_no IS NOT NULL AND NOT {IS_CANCELLED}")
    item_index = build_dense_index(sales, "stock_code", "position")
    item_lookup = broadcast_if_small(item_index)
    baskets = (
        sales.join(item_lookup, "stock_code")
        .groupBy(basket_keys)
        .agg(F.collect_set("position").alias("keys"))
        .withColumn("weights", F.expr("array_repeat(1D, size(keys))"))
    )
    top_pairs = top_cooccurrences(baskets, item_index.count(), n)
    partner_lookup = item_lookup.selectExpr(
        "position AS partner", "stock_code AS partner_code"
    )
    return (
        top_pairs.join(partner_lookup, "partner")
        .join(item_lookup, "position")
        .selectExpr(
            "stock_code",
            "rank",
            "partner_code",
            "bigint(shared) AS baskets",
            "shared / own AS confidence",
        )
    )
