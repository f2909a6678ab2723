"""Synthetic invoice lines near month boundaries, with late arrivals, nulls and duplicates."""

from datetime import datetime, timedelta
from random import Random

from tests.support import make_line


def generate_invoice_lines(count: int = 900) -> list[tuple]:
    choice, rows = Random(5).choice, []
    for _ in range(count):
        ts = datetime(2024, choice([2, 3, 4, 9]), 1) + timedelta(
            minutes=choice(range(-90, 90, 5))
        )
        load_date = ts.date() + timedelta(days=choice([-1, 0, 1, 1, 35, 70]))
        row = make_line(
            customer=choice([None, "", "1.0", *["1"] * 6, *map(str, range(2, 20))]),
            time=choice([None, *[str(ts)] * 20]),
            code=choice([None, "", "A", "a", "B", "B"]),
            quantity=choice([None, -1, 1, 2, 150]),
            invoice=choice([None, "C1", "1", "2", "3", "4"]),
            price=choice([None, "0.10", "2.50"]),
            loaded=str(load_date),
        )
        rows += [row] * choice([1, 1, 2])
    return rows
