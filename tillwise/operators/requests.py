"""Parsing and validation of JSON offer requests, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.ids import clean_id, to_integer_string

# Required JSON feature keys, mapped to their output column names.
REQUIRED_FEATURES = {
    "TotalPurchases": "total_purchases",
    "AvgBasketSize": "avg_basket_size",
    "CancellationRate": "cancellation_rate",
    "LastPurchaseDays": "last_purchase_days",
    "AbandonmentRate": "abandonment_rate",
}
OPTIONAL_FEATURES = {"TotalSpent": "total_spent"}
REQUIRED_FEATURE_COLUMNS = tuple(REQUIRED_FEATURES.values())

# Fallback customer id for requests without a user_id key.
DEFAULT_USER = "12347"

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Spark returns every JSON value as an unquoted string. To distinguish "1e7" from 1e7 and "{}" from
# {}, every string in the body, including keys, is prefixed with this marker before parsing.
_STRING_MARKER = "s"
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _strip_marker(expr: str) -> str:
    return f"IF(startswith({expr}, '{_STRING_MARKER}'), substr({expr}, 2), {expr})"


def _deduplicate_keys(map_expr: str) -> str:
    """Return a SQL expression that deduplicates map keys, keeping the last value for each."""
    keys = f"map_keys({map_expr})"
    unique_keys = f"array_distinct(map_keys({map_expr}))"
    last_value = f"element_at(map_values({map_expr}), -int(array_position(reverse({keys}), key)))"
    deduplicated = (
        f"map_from_arrays({unique_keys}, transform({unique_keys}, key -> {last_value}))"
    )
    return f"IF(size({unique_keys}) < size({map_expr}), {deduplicated}, {map_expr})"


def _parse_json_fields(requests: DataFrame) -> DataFrame:
    """Parse the body into a ``fields`` map and its nested features into a ``features`` map.

    Each is null unless its input is exactly one strict JSON object. Spark's parser stops after the
    first value, so to detect trailing content the body is wrapped in an array that must end with
    a sentinel object whose key has no string marker.
    """
    marked_body = (
        f"""regexp_replace(body, r'{_JSON_STRING_PATTERN}', '"{_STRING_MARKER}$1')"""
    )
    wrapped_body = f"""concat('[', {marked_body}, ',{{"end":0}}]')"""
    is_single_object = "size(listed) = 2 AND map_contains_key(get(listed, 1), 'end')"
    features = f"fields['{_STRING_MARKER}features']"
    column_exprs = {
        "listed": f"from_json({wrapped_body}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})",
        "members": f"IF({is_single_object}, get(listed, 0), NULL)",
        "fields": _deduplicate_keys("members"),
        "sent": f"from_json(IF({features} LIKE '{{%', {features}, NULL), 'map<string,string>')",
        "features": _deduplicate_keys("sent"),
    }
    for name, expr in column_exprs.items():
        requests = requests.withColumn(name, F.expr(expr))
    return requests


def _extract_user_id(default_user: str | None) -> Column:
    raw_id = f"fields['{_STRING_MARKER}user_id']"
    return (
        F.when(F.expr("fields IS NULL OR size(fields) = 0"), None)
        .when(
            F.expr(f"NOT map_contains_key(fields, '{_STRING_MARKER}user_id')"),
            F.lit(default_user),
        )
        .when(
            F.expr(f"{raw_id} RLIKE '^[-0-9.]+[eE]'"), to_integer_string(F.expr(raw_id))
        )
        .otherwise(clean_id(F.expr(_strip_marker(raw_id))))
    )


def validate_requests(
    requests: DataFrame, default_user: str | None = DEFAULT_USER
) -> DataFrame:
    """Return one row per ``request_id`` with its user, typed features and first ``error``, if any.

    The errors are ``no_input``, ``malformed``, ``missing_features`` (listed in ``missing``) and
    ``invalid_value``. Rejected requests have null features. Duplicate keys keep their last value.
    Bodies are parsed before requests are deduplicated, so raw bodies are never shuffled.
    """
    raw_features = (
        "transform_keys(coalesce(features, map()), (key, text) -> substr(key, 2))"
    )
    raw_value = _strip_marker("text")
    numeric_value = f"IF({raw_value} RLIKE r'{_NUMBER_PATTERN}', try_cast({raw_value} AS DOUBLE), NULL)"
    parsed = _parse_json_fields(requests).select(
        "request_id",
        "received_ts",
        _extract_user_id(default_user).alias("user_id"),
        F.expr(
            r"body IS NULL OR body RLIKE r'(?U)\A\s*\z' OR size(fields) <=> 0 AS empty"
        ),
        F.expr("fields IS NULL AS malformed"),
        F.expr(
            f"transform_values({raw_features}, (key, text) -> {numeric_value}) AS numbers"
        ),
    )

    missing_keys = f"array_except(array{tuple(REQUIRED_FEATURES)}, map_keys(numbers))"
    has_non_finite = (
        "exists(map_values(numbers), x -> x IS NULL OR abs(x) = double('Infinity'))"
    )
    error_expr = f"""CASE
        WHEN empty THEN 'no_input'
        WHEN malformed THEN 'malformed'
        WHEN size({missing_keys}) > 0 THEN 'missing_features'
        WHEN {has_non_finite} OR numbers['LastPurchaseDays'] <= -1 THEN 'invalid_value'
    END"""
    features = REQUIRED_FEATURES | OPTIONAL_FEATURES
    validated = parsed.withColumn("error", F.expr(error_expr)).selectExpr(
        "request_id",
        "received_ts",
        "user_id",
        "error",
        f"IF(error = 'missing_features', {missing_keys}, array()) AS missing",
        *(
            f"IF(error IS NULL, numbers['{key}'], NULL) AS {name}"
            for key, name in features.items()
        ),
    )
    return validated.dropDuplicates(["request_id"])


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, deduplicated by ``request_id``."""
    return validate_requests(requests).where("error IS NULL").drop("error", "missing")


def count_hourly_statuses(validated: DataFrame) -> DataFrame:
    """Count requests per hour and status (the error code, or 'accepted')."""
    offset_in_hour = (
        "make_dt_interval(0, 0, minute(received_ts), extract(SECOND FROM received_ts))"
    )
    return validated.groupBy(
        F.expr(f"received_ts - {offset_in_hour} AS hour_start"),
        F.expr("coalesce(error, 'accepted') AS status"),
    ).agg(F.count("*").alias("requests"))
