"""Synthetic edge-case data for the shop's input tables.

IDs are sampled from small pools to produce duplicate keys, conflicting records and orphaned
foreign keys. Any value may be null.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from ordermart.schemas import SOURCE_TABLES
from tests.support.shop import at, to_money

# Edge cases for escaping, trimming and sorting. The last two sort in reverse order in UTF-16.
_EDGE_CASE_IDS = [
    "",
    " ",
    "it's",
    'say "hi", then',
    "back\\slash",
    "${x}",
    "É",
    "～",
    "\U0001f600",
]
_STATES = ["VK", "VK", "vk ", "ZU", " zu", "QL", "", "\tQL", "VK "]
_CITIES = [" Sankt ÖRN ", "town", "TOWN", "", "évora", "a, b"]
_CATEGORIES = [
    "toys",
    " Toys ",
    "garden",
    "BOOKS",
    "tools",
    "pets",
    "audio",
    "",
    " ",
    "unknown",
]
_STATUSES = ["delivered"] * 6 + [
    "shipped",
    "approved",
    "canceled",
    "Canceled",
    "canceled ",
    "",
]
_PRICES = [10, 10, 10, 12, 12, 19.99, 0.01, 99_999_999.99, 0, -5]
_AMOUNTS = [0, 0.1, 0.2, 7.35, 20, 100, 99_999_999.99, -3.5]

# Calendar boundaries, job cutoffs, a leap day, and two midnights skipped by daylight saving time.
_BOUNDARY_TIMESTAMPS = [
    "2015-12-31 23:59:59",
    "2016-01-01 00:00:00",
    "2016-02-29 12:00:00",
    "2017-10-15 00:30:00",
    "2017-12-31 23:59:59",
    "2018-01-01 00:00:00",
    "2018-06-15 23:59:59",
    "2018-06-16 00:00:00",
    "2018-11-04 00:00:00",
    "2018-12-31 23:59:59",
    "2019-01-01 00:00:00",
]
_BAD_FIELDS = [
    "0000-00-00 00:00:00",
    "2017-02-30 10:00:00",
    "1,5",
    "1.234",
    "007",
    " 7",
    "many",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    unique_ids = _generate_ids("u", 50)
    customer_ids = _generate_ids("c", 90)
    product_ids = _generate_ids("p", 12)
    order_ids = _generate_ids("o", 220)

    def make_timestamp() -> datetime:
        return at(choice(_BOUNDARY_TIMESTAMPS)) + timedelta(
            hours=choice([0, 0, rng.randrange(-200, 200)])
        )

    def make_order() -> tuple:
        purchased_at = make_timestamp()
        event_times = [
            purchased_at + timedelta(hours=choice([-30, 1, 24, 240, 240, 300]))
            for _ in range(4)
        ]
        return (
            choice(order_ids),
            choice(customer_ids),
            choice(_STATUSES),
            purchased_at,
            *event_times,
        )

    def make_order_item() -> tuple:
        amounts = to_money(choice(_PRICES)), to_money(choice(_AMOUNTS))
        return (
            choice(order_ids),
            rng.randint(1, 4),
            choice(product_ids),
            choice("st"),
            make_timestamp(),
            *amounts,
        )

    def with_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.04 else value for value in row)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    table_specs = {
        "customers": (
            200,
            lambda: (
                choice(customer_ids),
                choice(unique_ids),
                1,
                choice(_CITIES),
                choice(_STATES),
            ),
        ),
        "products": (
            35,
            lambda: (
                choice(product_ids),
                choice(_CATEGORIES),
                *rng.choices([-1, 0, 5, 2**31 - 1], k=7),
            ),
        ),
        "orders": (350, make_order),
        "order_items": (700, make_order_item),
        "order_payments": (
            400,
            lambda: (
                choice(order_ids),
                choice([1, 1, 2, 3]),
                choice("aA"),
                1,
                to_money(choice(_AMOUNTS)),
            ),
        ),
    }
    tables = {
        f"raw_{name}": with_duplicates([with_nulls(make_row()) for _ in range(count)])
        for name, (count, make_row) in table_specs.items()
    }
    delays = [timedelta(0), timedelta(hours=24), timedelta(hours=24, seconds=1)]
    changes = [(update_id, make_timestamp()) for update_id in range(300)]
    updates = [
        (*change, change[1] + choice(delays), *with_nulls(make_order()))
        for change in changes
    ]
    lines = [
        line
        for name in SOURCE_TABLES
        for line in _generate_csv_lines(name, tables[f"raw_{name}"], rng)
    ]
    return {
        **tables,
        "raw_order_updates": with_duplicates(updates),
        "source_csv_lines": lines,
    }


def _generate_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)] + _EDGE_CASE_IDS


def _generate_csv_lines(table: str, rows: list[tuple], rng: Random) -> list[tuple]:
    """Serialize ``rows`` as numbered CSV lines, some of them intentionally malformed."""
    lines = [",".join(SOURCE_TABLES[table].names), ""]
    for row in rows:
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.1:
            fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS)
        fields = rng.choice([fields] * 20 + [fields[:2], [*fields, "surplus"]])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append(buffer.getvalue())
    return [
        (f"{table}.csv", line_number, table, line)
        for line_number, line in enumerate(lines, 1)
    ]
