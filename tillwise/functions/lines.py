"""Null-safe SQL predicates on a single invoice line. Each evaluates to true or false."""

HAS_CUSTOMER = "(customer_id IS NOT NULL)"
HAS_UNITS = "(quantity IS NOT NULL AND quantity > 0)"

# A product code is five or six ASCII letters or digits; anything else is a charge or a typo.
HAS_PRODUCT_CODE = (
    r"(stock_code IS NOT NULL AND stock_code RLIKE r'\A[a-zA-Z0-9]{5,6}\z')"
)

# Requires a customer ID, positive quantity and valid product code. Ignores the invoice number.
IS_CLEAN = f"({HAS_CUSTOMER} AND {HAS_UNITS} AND {HAS_PRODUCT_CODE})"

# The invoice number of a cancellation starts with a capital C.
IS_CANCELLED = "(invoice_no IS NOT NULL AND startswith(invoice_no, 'C'))"

# Positive quantity and not a cancellation. Includes charges such as postage.
IS_VALID_PURCHASE = f"({HAS_UNITS} AND NOT {IS_CANCELLED})"
