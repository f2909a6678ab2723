"""A small synthetic shop dataset with a high rate of edge cases.

The data is skewed so that one customer has a third of the rows. Intervals between events fall on
and around the session gap threshold, and timestamps cross a daylight saving time transition.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np

from tests.ledgers import transaction_file, workbook
from tests.support import write_rows
from tillwise.operators.requests import REQUIRED_FEATURES
from tillwise.schemas import FILE_HEADERS, SHOP_TABLES

CUSTOMERS = [
    *map(str, range(95, 140)),
    "100.0",
    "12347",
    ".5",
    None,
    None,
    *["7", "7.0"] * 12,
]
PRODUCTS = [*(f"{10000 + i}" for i in range(30)), "10001a", "10001A", "PROMO"]
CODES = [*PRODUCTS, "SHIP", "10002 ", "10003\n", "1000345", "１０００１", "", None]
DESCRIPTIONS = [
    "RED MUG",
    "red  mug",
    " CRÈME jug ",
    'TRAY 9", BOXED',
    "a\\b\nc",
    "?",
    "Unknown",
    None,
]
GAPS_SECONDS = [0, 0, 0, 1, 299, 300, 301, 899, 900, 900.000001, 901, 1800, 1801]
DAYS = ["2024-03-10 02:00", "2024-08-31 23:45", "2024-10-31 23:50", "2024-11-03 01:30"]
RECENT_DAYS = ["2024-11-20 10:00", "2024-12-30 23:50", "2025-01-01 00:10"]


def _generate_lines(rng: random.Random, num_visits: int) -> list[tuple]:
    rows = []
    for visit in range(num_visits):
        customer = rng.choice(CUSTOMERS)
        invoice_ts = datetime.fromisoformat(rng.choice(DAYS * 2 + RECENT_DAYS))
        for _ in range(rng.randint(1, 9)):
            invoice_ts += timedelta(seconds=rng.choice(GAPS_SECONDS))
            row = (
                rng.choice([*[f"{visit}"] * 8, f"C{visit}", f"c{visit}", "1", None]),
                rng.choice(CODES),
                rng.choice(DESCRIPTIONS),
                rng.choice([*range(1, 12), 100, 150, 0, -3, None]),
                rng.choice([invoice_ts] * 15 + [None]),
                rng.choice(
                    [Decimal("2.50"), Decimal("0.0013"), Decimal(-4), Decimal(0), None]
                ),
                customer,
                rng.choice(
                    ["Norvale", "Norvale", "Kessara, Republic of", "Unknown", None]
                ),
                invoice_ts.date() + timedelta(days=rng.choice([1, 1, 1, 0, 2, 40, -3])),
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _generate_request_body(rng: random.Random) -> str | None:
    values = [
        rng.randint(1, 30),
        rng.uniform(1, 20),
        0.1,
        rng.choice([0, 0, 1, 90, "7"]),
        0.2,
    ]
    features = dict(zip(REQUIRED_FEATURES, values))
    overrides = [{"TotalSpent": 9.5}, {"Note": "x"}, {"AvgBasketSize": None}]
    features |= rng.choice([{}] * 6 + overrides)
    user = rng.choice(
        [{"user_id": rng.choice(CUSTOMERS)}] * 8 + [{"user_id": 100.0}, {}]
    )
    valid_json = json.dumps(user | {"features": features})
    return rng.choice(
        [valid_json] * 30
        + [None, " ", "{}", valid_json[:-9], f"[{valid_json}]", '{"page": 1}']
    )


def _generate_feedback(rng: random.Random, feedback_id: int, request: tuple) -> tuple:
    request_id, received_ts, _ = request
    outcome_ts = received_ts + timedelta(
        seconds=rng.choice([-1, 0, 59.9, 3600, 86_400, 86_400.5])
    )
    return (
        feedback_id,
        rng.choice([request_id] * 9 + [None, 99_999]),
        rng.choice([*CUSTOMERS, "900"]),
        rng.choice([*range(1, 30), None]),
        rng.choice([rng.uniform(1, 20)] * 20 + [math.nan, math.inf]),
        rng.choice([0.0, 0.1] * 10 + [-math.inf]),
        rng.choice([*range(20), -1, None]),
        rng.choice([0.2, 0.5, 0.9] * 8 + [math.nan, None]),
        rng.choice([0, 5, 10] * 5 + [15, None]),
        rng.choice([0, 0, 0, 1] * 5 + [2, None]),
        rng.choice([outcome_ts] * 9 + [None]),
        received_ts + timedelta(minutes=rng.choice([0, 30, 600])),
    )


def _generate_bandit_state(
    np_rng: np.random.Generator,
) -> tuple[list[float], list[float]]:
    contexts = np_rng.uniform(0, 2, (12, 5))
    return (np.eye(5) + contexts.T @ contexts).ravel().tolist(), contexts[:3].sum(
        axis=0
    ).tolist()


def generate_file_lines(rng: random.Random) -> list[tuple]:
    """Generate lines that export files can represent: whole-second timestamps, no empty strings."""
    return [
        (
            invoice,
            code or None,
            description,
            quantity,
            ts and ts.replace(microsecond=0),
            *rest,
        )
        for invoice, code, description, quantity, ts, *rest, _ in _generate_lines(
            rng, 25
        )
    ]


def _build_workbook(rows: list[tuple], inline: bool) -> bytes:
    def to_excel_date(ts: datetime | None) -> float | str | None:
        return ts and (
            str(ts) if inline else (ts - datetime(1899, 12, 30)) / timedelta(1)
        )

    return workbook(
        [FILE_HEADERS, *((*r[:4], to_excel_date(r[4]), *r[5:]) for r in rows)], inline
    )


CSV_LINES = {
    name: generate_file_lines(random.Random(name))
    for name in ["a.csv", "_b c+%20[é].csv"]
}
WORKBOOK_LINES = {
    name: generate_file_lines(random.Random(name)) for name in ["a.xlsx", ".b.xlsx"]
}


def write_edge_case_shop(output_dir: Path) -> None:
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    start = datetime(2025, 1, 1)
    requests = [
        (i, start + timedelta(minutes=30 * (i // 4)), _generate_request_body(rng))
        for i in range(300)
    ]
    feedback = [_generate_feedback(rng, i, rng.choice(requests)) for i in range(500)]
    lines = _generate_lines(rng, 260)
    null_line = (None, None, None, None, None, None, "800", None, date(2024, 5, 1))
    versions = ["20241101_000000", "20241201_000000", "20241231_000000"]
    tables = {
        "invoice_lines": [
            *lines,
            *[next(r for r in lines if r[6] == "7")] * 80,
            null_line,
        ],
        "csv_exports": [
            *zip(CSV_LINES, map(transaction_file, CSV_LINES.values(), ["\n", "\r\n"])),
            ("empty.csv", transaction_file([])),
            (
                "bad.csv",
                transaction_file(
                    [["1", "10001"], ["1", "10001", "", "six", *[""] * 4]]
                ),
            ),
        ],
        "workbooks": [
            *zip(
                WORKBOOK_LINES,
                map(_build_workbook, WORKBOOK_LINES.values(), [False, True]),
            ),
            ("cut.xlsx", workbook([FILE_HEADERS])[:400]),
        ],
        "products": [
            (
                i,
                rng.choice([*CODES[5:], "10007.0", "77777"]),
                rng.choice([*DESCRIPTIONS, ""]),
            )
            for i in range(80)
        ],
        "prices": [
            (code, Decimal(rng.randint(1, 9999)) / 1000) for code in PRODUCTS[::2]
        ],
        "token_vectors": [
            (token, np_rng.normal(size=384).tolist())
            for token in ["[unk]", "red", "mug", "crème", "9", "b"]
        ],
        "offer_requests": requests + requests[::9],
        "discount_feedback": feedback + feedback[::9],
        "bandit_states": [
            (float(customer), version, *_generate_bandit_state(np_rng))
            for offset, version in enumerate(versions)
            for customer in [7, 123_456_789_012_345, *range(95 + offset, 140, 3)]
        ],
        "bandit_versions": [
            (versions[1], 0.8, [0, 5, 10]),
            (versions[0], 1.5, [0, 5, 10]),
        ],
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", rows, SHOP_TABLES[name])
