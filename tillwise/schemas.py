"""Explicit schemas for all inputs. Schemas are never inferred, and IDs are always strings."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(38, 4)
VECTOR = ArrayType(DOUBLE)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINE = _struct(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=LONG,
    invoice_ts=TIMESTAMP,
    unit_price=PRICE,
    customer_id=TEXT,
    country=TEXT,
)

# Headers used in transaction files and workbooks for the columns of LINE, in the same order.
FILE_HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

INVOICE_LINES = StructType([*LINE, StructField("loaded_on", DateType())])
CSV_EXPORTS = _struct(file_name=TEXT, content=TEXT)
WORKBOOKS = _struct(file_name=TEXT, content=BinaryType())
PRODUCTS = _struct(row_no=LONG, stock_code=TEXT, description=TEXT)
PRICES = _struct(stock_code=TEXT, price=PRICE)
TOKEN_VECTORS = _struct(token=TEXT, weights=ArrayType(FloatType()))
OFFER_REQUESTS = _struct(request_id=LONG, received_ts=TIMESTAMP, body=TEXT)
DISCOUNT_FEEDBACK = _struct(
    feedback_id=LONG,
    request_id=LONG,
    customer_id=TEXT,
    total_purchases=LONG,
    avg_basket_size=DOUBLE,
    cancellation_rate=DOUBLE,
    last_purchase_days=LONG,
    abandonment_rate=DOUBLE,
    given_discount=INT,
    purchased=INT,
    outcome_ts=TIMESTAMP,
    logged_ts=TIMESTAMP,
)
BANDIT_STATES = _struct(customer_id=DOUBLE, model_version=TEXT, a=VECTOR, b=VECTOR)
BANDIT_VERSIONS = _struct(
    model_version=TEXT, alpha=DOUBLE, discount_actions=ArrayType(INT)
)

CUSTOMER_FEATURES = _struct(
    customer_id=TEXT,
    total_purchases=LONG,
    avg_basket_size=DOUBLE,
    cancellation_rate=DOUBLE,
    last_purchase_days=LONG,
    total_spent=AMOUNT,
    abandonment_rate=DOUBLE,
    target=INT,
)
TRAINING_SET = StructType(
    [f for f in CUSTOMER_FEATURES if f.name != "abandonment_rate"]
)

SHOP_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "csv_exports": CSV_EXPORTS,
    "workbooks": WORKBOOKS,
    "products": PRODUCTS,
    "prices": PRICES,
    "token_vectors": TOKEN_VECTORS,
    "offer_requests": OFFER_REQUESTS,
    "discount_feedback": DISCOUNT_FEEDBACK,
    "bandit_states": BANDIT_STATES,
    "bandit_versions": BANDIT_VERSIONS,
}
