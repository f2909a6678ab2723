"""List prices and discounted prices, in exact decimal arithmetic."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import discounted_price, money
from tillwise.plans.sizes import broadcast_if_small

# Available discounts in percent, and the fallback price for products missing from the price list.
DISCOUNTS = (0, 5, 10)
DEFAULT_PRICE = Decimal("10.00")


def with_prices(
    df: DataFrame, prices: DataFrame, default_price: Decimal = DEFAULT_PRICE
) -> DataFrame:
    """Add each stock code's unrounded ``price`` and a ``listed`` flag for price list matches."""
    price_lookup = broadcast_if_small(prices.select("stock_code", "price"))
    return df.join(price_lookup, "stock_code", "left").select(
        *df.columns,
        F.isnotnull("price").alias("listed"),
        F.coalesce("price", F.lit(default_price)).alias("price"),
    )


def build_price_list(
    products: DataFrame, prices: DataFrame, discounts: Sequence[int] = DISCOUNTS
) -> DataFrame:
    """Return original and discounted prices for each distinct stock code and discount."""
    priced = with_prices(products.select("stock_code").distinct(), prices)
    return priced.withColumn("discount", F.explode(F.lit(list(discounts)))).select(
        "stock_code",
        "discount",
        "listed",
        money(F.col("price")).alias("original_price"),
        discounted_price(F.col("price"), F.col("discount")).alias("discounted_price"),
    )
