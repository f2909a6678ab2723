"""Tests for request body validation. All valid and invalid bodies are synthetic."""

from datetime import datetime

from tests.support import collect_dicts, create_df
from tillwise.operators.requests import (
    REQUIRED_FEATURES,
    REQUIRED_FEATURE_COLUMNS,
    validate_requests,
)
from tillwise.schemas import OFFER_REQUESTS


def _make_request_body(user: str | None = '"7"', **changes: str | None) -> str:
    features = dict.fromkeys(REQUIRED_FEATURES, "1") | changes
    json_fields = ", ".join(
        f'"{key}": {value}' for key, value in features.items() if value is not None
    )
    return (
        "{"
        + (f'"user_id": {user}, ' if user else "")
        + f'"features": {{{json_fields}}}}}'
    )


def _validate(spark, bodies, **options) -> list[dict]:
    rows = [
        (request_id, datetime(2025, 1, 1), body)
        for request_id, body in enumerate(bodies)
    ]
    validated_df = validate_requests(
        create_df(spark, rows * 2, OFFER_REQUESTS), **options
    )
    return collect_dicts(validated_df.orderBy("request_id"))


def test_reports_first_applicable_error(spark):
    invalid_strings = ['""', '"1,5"', '"NaN"', '"inf"', '"1d"', '"0x1p3"']
    invalid_values = ["null", "true", "[1]", "1e999", *invalid_strings]
    bodies_by_error = {
        "no_input": [None, "", " \n\t", "{}", " { } "],
        "malformed": [
            *[
                "null",
                "5",
                '"text"',
                "[]",
                f"[{_make_request_body()}]",
                "user_id=7",
                "{'user_id': 7}",
            ],
            *[
                _make_request_body()[:-1],
                _make_request_body() + " x",
                _make_request_body() + "]",
                f"{_make_request_body()},{_make_request_body()}",
                "{} {}",
            ],
            *[
                _make_request_body(AvgBasketSize="NaN"),
                _make_request_body(AvgBasketSize="01"),
                _make_request_body()[:-1] + ",}",
            ],
        ],
        "missing_features": [
            *[
                '{"page": 1}',
                '{"features": null}',
                '{"features": [1]}',
                '{"features": "{}"}',
            ],
            _make_request_body(
                TotalPurchases=None, totalpurchases="1", AvgBasketSize="null"
            ),
        ],
        "invalid_value": [
            *(_make_request_body(AvgBasketSize=value) for value in invalid_values),
            *(_make_request_body(Extra=value) for value in invalid_values),
            _make_request_body(LastPurchaseDays="-1"),
        ],
        None: [
            _make_request_body(),
            _make_request_body(LastPurchaseDays="-0.5", Extra='" +.5e1 "'),
            f"\n{_make_request_body()}\r\n",
        ],
    }
    expected = {
        body: error for error, bodies in bodies_by_error.items() for body in bodies
    }
    rows = _validate(spark, expected)
    assert dict(zip(expected, (row["error"] for row in rows), strict=True)) == expected
    for row in rows:
        assert all(
            (row[name] is None) == bool(row["error"])
            for name in REQUIRED_FEATURE_COLUMNS
        )
        assert bool(row["missing"]) == (row["error"] == "missing_features")
        assert (row["user_id"] is None) == (row["error"] in ("no_input", "malformed"))


def test_missing_features_are_listed_in_order(spark):
    [row] = _validate(
        spark, [_make_request_body(AbandonmentRate=None, AvgBasketSize=None)]
    )
    assert row["missing"] == ["AvgBasketSize", "AbandonmentRate"]


def test_accepts_numeric_strings(spark):
    body = _make_request_body(
        TotalPurchases='"15"', AvgBasketSize="2.45e1", TotalSpent="0.1"
    )
    [row] = _validate(spark, [body])
    assert (row["total_purchases"], row["avg_basket_size"], row["total_spent"]) == (
        15,
        24.5,
        0.1,
    )


def test_user_ids_are_normalised(spark):
    expected_ids = {
        '"20417.0"': "20417",
        "20417356.0": "20417356",
        "2.0417356e7": "20417356",
        "20000000.00": "20000000",
        "12347.9": "12347",
        "1e30": "1" + "0" * 30,
        "-1.25E+40": "-125" + "0" * 38,
        "9" * 45: "9" * 45,
        "1e-5": "0",
        '"1e7"': "1e7",
        '" 007"': " 007",
        r'"s\"a\\\u00e9"': 's"a\\é',
        "null": None,
        None: "12347",
    }
    assert [
        row["user_id"]
        for row in _validate(spark, map(_make_request_body, expected_ids))
    ] == list(expected_ids.values())
    assert (
        _validate(spark, [_make_request_body(None)], default_user=None)[0]["user_id"]
        is None
    )


def test_duplicate_json_key_uses_last_value(spark):
    bodies = [
        _make_request_body('"1", "meta": {"a": 1, "a": 2}, "user_id": 2'),
        _make_request_body(TotalPurchases='null, "TotalPurchases": 4'),
        _make_request_body(TotalPurchases='4, "TotalPurchases": null'),
        _make_request_body('"7", "features": {"Extra": "x"}'),
        _make_request_body()[:-1] + ', "features": 5}',
    ]
    assert [
        (r["user_id"], r["total_purchases"], r["error"])
        for r in _validate(spark, bodies)
    ] == [
        ("2", 1, None),
        ("7", 4, None),
        ("7", None, "invalid_value"),
        ("7", 1, None),
        ("7", None, "missing_features"),
    ]


def test_body_with_very_long_string_is_valid_unless_truncated(spark):
    body = _make_request_body('"7", "note": "' + r"a \"quote\" " * 200_000 + '"')
    assert [row["error"] for row in _validate(spark, [body, body[:-500]])] == [
        None,
        "malformed",
    ]
