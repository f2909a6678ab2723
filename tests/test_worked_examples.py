"""Query tests on a synthetic shop dataset small enough to compute every result by hand.

Recency is measured as of 2025-01-01, and the data ends with Ben's line at 2024-12-20 09:00.

    customer  invoices  mean units  cancelled  recency  spent  abandoned  target
    ann       4         7 / 5       1 / 5      30       11.00  1 / 5      0
    ben       1         4           0          11       8.00   1          1
    cem       1         1           0          91       9.00   1 (idle)   1
    dia       1         0           1          none     -6.00  1          1
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_line, collect_sorted_tuples, write_rows
from tillwise.operators.requests import REQUIRED_FEATURES
from tillwise.queries.index import QUERIES
from tillwise.schemas import SHOP_TABLES

A, B, C = "1000A", "1000B", "1000C"
OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 1)

LINES = [
    make_line("cem", "2024-10-01 12:00:00", A, 1, "1", "2", "OLD MUG", "2024-10-02"),
    make_line("cem", "2024-10-01 12:00:00", B, 1, "1", "3", None, "2024-10-02"),
    make_line("cem", "2024-10-01 12:00:00", C, 1, "1", "4", "TRAY", "2024-12-21"),
    make_line("ann", "2024-10-01 08:00:00", A, 1, "2", "2", "MUG", "2024-10-02"),
    make_line("ann", "2024-12-01 10:00:00", A, 2, "3", "2", "MUG", "2024-12-02"),
    make_line("ann", "2024-12-01 10:00:00", A, 2, "3", "2", "MUG", "2024-12-02"),
    make_line("ann.0", "2024-12-01 10:15:00", B, 2, "4", "1.5", "JUG", "2024-12-02"),
    make_line("ann", "2024-12-01 10:16:30", A, -1, "C5", "2", "RED MUG", "2024-12-02"),
    make_line("ben", "2024-12-20 09:00:00", A, 4, "6", "2", "MUG", "2024-12-21"),
    make_line("dia", None, B, -2, "C7", "3", "JUG", "2024-12-21"),
    make_line(None, "2024-12-31 00:00:00", None, 0, "8", "1", "NOTE", "2024-12-21"),
]


def _make_request(request_id: int, user_id: str | None, purchases: int | str) -> tuple:
    features = dict(zip(REQUIRED_FEATURES, [purchases, 2, 0.5, 20, 0.5]))
    return (
        request_id,
        datetime(2025, 1, 1),
        json.dumps({"user_id": user_id, "features": features}),
    )


def _make_outcomes() -> list[tuple]:
    """Build feedback: 5/10 convert at 0% off, 0/3 at 5%, 1/1 at 10%, plus one abandoner at 5%."""
    outcomes = (
        [(0.5, 0, converted) for converted in (0, 1) * 5]
        + [(0.2, 5, 0)] * 3
        + [(0.2, 10, 1)]
    )
    outcomes += [(0.9, 5, 1), (None, 0, 1), (0.2, None, 1), (0.2, 0, 2)]
    rows = [
        (i, None, "eva.0", 1, 1.0, 0.0, 1, *outcome)
        for i, outcome in enumerate(outcomes)
    ]
    return rows + rows[:2]


TABLES = {
    "invoice_lines": LINES,
    "products": [(1, A, "FIRST"), (2, f"{A}.0", "LISTED MUG"), (3, B, None)],
    "prices": [
        (A, Decimal("6.50")),
        (C.lower(), Decimal("1.00")),
        (B, Decimal("0.125")),
    ],
    "offer_requests": [
        *[_make_request(1, "ann", 1)] * 2,
        _make_request(2, "ann.0", 6),
        _make_request(3, "dia", 2),
        _make_request(4, "ben", "many"),
        _make_request(5, "eva", 1),
        _make_request(6, None, 1),
    ],
    "discount_feedback": _make_outcomes(),
}


def _parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


def _make_price_rows(stock_code: str, is_listed: bool, *amounts: str) -> list[tuple]:
    prices = list(map(Decimal, amounts))
    return [
        (stock_code, discount, is_listed, prices[0], price)
        for discount, price in zip((0, 5, 10), prices)
    ]


EXPECTED = {
    "customer_timeline": [
        ("ann", 1, _parse_timestamp("10-01 08:00"), "2", A, None, True, 1),
        ("ann", 2, _parse_timestamp("12-01 10:00"), "3", A, 61 * 1440 + 120.0, True, 2),
        ("ann", 3, _parse_timestamp("12-01 10:00"), "3", A, 0.0, False, 2),
        ("ann", 4, _parse_timestamp("12-01 10:15"), "4", B, 15.0, False, 2),
        ("ann", 5, _parse_timestamp("12-01 10:16:30"), "C5", A, 1.5, False, 2),
        ("ben", 1, _parse_timestamp("12-20 09:00"), "6", A, None, True, 1),
        ("cem", 1, _parse_timestamp("10-01 12:00"), "1", A, None, True, 1),
        ("cem", 2, _parse_timestamp("10-01 12:00"), "1", B, 0.0, False, 1),
        ("cem", 3, _parse_timestamp("10-01 12:00"), "1", C, 0.0, False, 1),
        ("dia", 1, None, "C7", B, None, True, 1),
    ],
    "daily_quality_report": [
        (date(2024, 10, 2), 3, 0, 0, 0, 0, 0),
        (date(2024, 12, 2), 4, 0, 0, 1, 1, 0),
        (date(2024, 12, 21), 4, 1, 1, 2, 0, 1),
    ],
    "abandonment_by_product": [
        (A, 6, 1 / 6, 2 / 6, 3 / 6),
        (B, 3, 1 / 3, 1 / 3, 2 / 3),
        (C, 1, 0.0, 0.0, 1.0),
    ],
    "abandonment_by_country_month": [
        ("Norvale", "2024-10", 4, 4, 1.0, 2, Decimal(11)),
        ("Norvale", "2024-12", 5, 1, 0.2, 2, Decimal(8)),
        ("Norvale", "Unknown", 1, 1, 1.0, 1, Decimal(-6)),
    ],
    "abandoned_cart_recovery": [
        ("ann", 1, _parse_timestamp("10-01 08:00"), A, "lost", None, False),
        ("ben", 1, _parse_timestamp("12-20 09:00"), A, "open", None, False),
    ],
    "match_cancellations": [
        (
            "ann",
            "C5",
            A,
            -1,
            _parse_timestamp("12-01 10:16:30"),
            "3",
            _parse_timestamp("12-01 10:00"),
            4,
            990,
        ),
        ("dia", "C7", B, -2, None, None, None, None, None),
    ],
    "cohort_retention": [
        (OCTOBER, 0, 2, 1.0),
        (OCTOBER, 1, 0, 0.0),
        (OCTOBER, 2, 1, 0.5),
        (DECEMBER, 0, 1, 1.0),
    ],
    "class_balance": [
        (0, 1, 0.25, 4.0, 1.4, 0.2, 30.0, 11.0),
        (1, 3, 0.75, 1.0, 5 / 3, 1 / 3, 51.0, 11 / 3),
    ],
    "lookup_customer_features": [
        ("ann", 4, 1.4, 0.2, 30, Decimal(11), 0.2, 0),
        ("dia", 1, 0.0, 1.0, None, Decimal(-6), 1.0, 1),
    ],
    # Ranking above 0, 1, 2 or 3 of the four customers gives an RFM score of 1, 2, 3 or 4.
    "retargeting_segments": [
        ("ann", 3, 4, 4, "344", 0),
        ("ben", 4, 1, 2, "412", 1),
        ("cem", 2, 1, 3, "213", 1),
        ("dia", 1, 1, 1, "111", 1),
    ],
    # Two requests are from Ann and one is from Dia, whose recency is null.
    "request_feature_drift": [
        ("total_purchases", 3, 3.0, 3.0, 2.0),
        ("avg_basket_size", 3, 2.0, 2.8 / 3, 3.2 / 3),
        ("cancellation_rate", 3, 0.5, 1.4 / 3, 1.1 / 3),
        ("last_purchase_days", 2, 20.0, 30.0, 10.0),
        ("abandonment_rate", 3, 0.5, 1.4 / 3, 1.1 / 3),
    ],
    # Only Cem exceeds any threshold; the comparison is strict, so Ann's 30 days do not qualify.
    "recency_rule_metrics": [
        (days, 1, 0, 2, 1, 0.5, 1.0, 1 / 3, 0.5) for days in (30, 60, 90)
    ],
    # Cem's descriptions are the latest by first occurrence, as Dia's duplicates one of Ann's.
    "catalog_from_lines": [(A, "OLD MUG", 3), (B, "Unknown", 2), (C, "TRAY", 1)],
    # Only Cem's basket has multiple products. A is in four baskets, B in two and C in one.
    "items_bought_together": [
        (A, 1, B, 1, 0.25),
        (A, 2, C, 1, 0.25),
        (B, 1, A, 1, 0.5),
        (B, 2, C, 1, 0.5),
        (C, 1, A, 1, 1.0),
        (C, 2, B, 1, 1.0),
    ],
    "discounted_price_list": [
        *_make_price_rows(A, True, "6.50", "6.18", "5.85"),
        *_make_price_rows(B, True, "0.13", "0.12", "0.11"),
        *_make_price_rows(C, False, "10.00", "9.50", "9.00"),
    ],
    "cold_start_recommendations": [
        (customer_id, rank, stock_code, description, 0.0, "popular")
        for customer_id in ("dia", "eva")
        for rank, stock_code, description in [
            (1, A, "LISTED MUG"),
            (2, B, "Unknown"),
            (3, C, "Unknown"),
        ]
    ],
    "discount_conversion": [
        (False, 0, 10, 5, 0.5, 0.0),
        (False, 5, 3, 0, 0.0, -0.5),
        (False, 10, 1, 1, 1.0, 0.5),
        (True, 5, 1, 1, 1.0, None),
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("small_shop")
    for name, rows in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", rows, SHOP_TABLES[name])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, small_shop, name):
    assert_same_rows(
        collect_sorted_tuples(QUERIES[name](spark, small_shop)), EXPECTED[name]
    )


def test_uplift_is_not_significant_for_small_sample(spark, small_shop):
    """Wilson bounds are 0.5 +/- 0.2634 for 5/10, 0.5615 (upper) for 0/3 and 0.2065 (lower) for 1/1.
    The margins add in quadrature: sqrt(0.5615^2 + 0.2634^2) = 0.6202, and likewise 0.8360.
    """
    assert collect_sorted_tuples(
        QUERIES["discount_uplift_significance"](spark, small_shop)
    ) == [
        pytest.approx((False, 5, 3, -0.5, -0.7634, 0.1202, False, -0.5), abs=1e-4),
        pytest.approx((False, 10, 1, 0.5, -0.3360, 0.7634, False, 0.4), abs=1e-4),
        (True, 5, 1, None, None, None, None, None),
    ]
