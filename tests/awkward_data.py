"""A small synthetic dataset of edge cases.

A third of the rows duplicate a single row, every column has nulls, keys repeat, values tie, ids
exceed 32 bits, strings contain special characters, and some CSV lines are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from martwright.schema import AUDIT_COLUMNS, DIMENSIONS, EXPORT_NAMES, MEASURES, ORDERS
from tests.support import HEADER_LINE, make_change_record, to_csv_line, make_sale

_EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "hi", twice',
    "a|b",
    "back\\slash",
    "#1",
    "null",
    "～",
    "\U0001f600",
]
_NAME_VARIANTS = ["Bré", "Bré", "BRÉ", " Bré", "Bré ", "Bre"]
_BOUNDARY_DATES = [
    date(2023, 1, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.10", "18.00", "20.00", "-7.50", "9999999999.99")
]
_STATUSES = [
    "pending",
    "pending",
    "complete",
    " Shipped ",
    "canceled",
    "REFUNDED",
    "on_hold",
    "",
]
_PRICES = ["10.00"] * 8 + ["0.00", "0.99", "1.00", "100.00", "100.01"]
_COLUMN_VALUES = {
    "order_id": [*range(1, 15), -3, 2**40],
    "ref_num": [900, 900, 901],
    "order_date": [
        day + timedelta(days=offset)
        for day in _BOUNDARY_DATES
        for offset in (0, 6, 7, 27, 28)
    ],
    "status": _STATUSES,
    "year": [2023, 2024, 2024, -1],
    "month": [1, 2, 12, 13],
    "item_id": [*range(8, 13), 2**35],
    "sku": ["blue kettle", "Blue Kettle", "x" * 5_000, *_EDGE_CASE_STRINGS],
    "category": ["Kitchen", "Kitchen", "kitchen ", "Health, Beauty", ""],
    "cust_id": [*range(100, 125), 2**33],
    "user_name": ["bulkdesk", "BULKDESK", "testuser", ""],
    "gender": ["F", "M", " "],
    "state": _NAME_VARIANTS,
    "place_name": ["Ford Green", "Ford Green", "ford green ", '"'],
    "zip": ["00420", "00420", "420"],
    "region": ["Coast", "COAST", "Uplands", *_EDGE_CASE_STRINGS[-2:]],
    "age": [-5, 0, 9, 10, 35, 119, 120],
    "discount_amount": [Decimal(text) for text in ("2.00", "2.01", "2.02", "0.00")],
    "price": [Decimal(text) for text in _PRICES],
    "qty_ordered": [3, 3, 3, 2, 2, 1, 0, -1],
    "total": _AMOUNTS,
    "value": _AMOUNTS,
    "discount_percent": [
        Decimal(text) for text in ("0.00", "10.00", "10.01", "-12.50", "999.99")
    ],
}
_INVALID_FIELDS = [
    ("order_id", "9223372036854775808"),
    ("order_id", "+5"),
    ("order_date", "2023-02-29"),
    ("order_date", "2024-3-5"),
    ("year", " 2024"),
    ("age", "2147483648"),
    ("price", "1.999"),
    ("price", "1e3"),
    ("total", "5."),
    ("qty_ordered", "two"),
    ("discount_percent", "1000"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    export = _add_duplicates(
        rng, [make_sale(), *(_generate_raw_row(rng) for _ in range(260))]
    )
    return {
        "sales_export": export,
        "sales_feed": _generate_change_feed(rng, export),
        "sales_csv": _generate_csv_archive(rng),
        **_generate_mart_tables(rng, export),
    }


def _generate_raw_row(rng: random.Random) -> dict:
    row = make_sale(
        **{column: rng.choice(values) for column, values in _COLUMN_VALUES.items()}
    )
    # Customers with adjacent ids occasionally share contact details, creating transitive matches.
    contact_id = row["cust_id"] + (rng.random() < 0.06)
    row["e_mail"] = rng.choice(
        [f"c{contact_id}@shop.example", f" C{contact_id}@SHOP.example", " "]
    )
    row["phone_no"] = rng.choice([f"000-{contact_id}", f"(000) {contact_id}", "n/a"])
    return {
        column: None if rng.random() < 0.02 else value for column, value in row.items()
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + [rows[0]] * (len(rows) // 2) + rng.choices(rows, k=10)
    return rng.sample(rows, len(rows))


def _generate_change_feed(rng: random.Random, export: list[dict]) -> list[dict]:
    def generate_payload() -> dict:
        new_line = {**_generate_raw_row(rng), "order_id": rng.randrange(500, 520)}
        hot_key_line = make_sale(
            order_id=2, status=rng.choice(_COLUMN_VALUES["status"])
        )
        return rng.choice(
            [_generate_raw_row(rng), rng.choice(export), new_line, hot_key_line]
        )

    minutes = [0, 0, 0.01, 59.999, 60, 1_439.5, 1_440, 3_000, 9_000.25, 20_000]
    changes = [
        make_change_record(
            2**34 + i,
            rng.choice(minutes),
            rng.choice([0, 1, 1, 2, 21]),
            **generate_payload(),
        )
        for i in range(120)
    ]
    return _add_duplicates(rng, changes)


def _generate_csv_archive(rng: random.Random) -> list[dict]:
    valid = [
        to_csv_line(row)
        for row in _add_duplicates(rng, [_generate_raw_row(rng) for _ in range(80)])
    ]
    line = to_csv_line(make_sale())
    malformed = [
        to_csv_line(make_sale(**{column: text})) for column, text in _INVALID_FIELDS
    ]
    malformed += [
        "",
        "   ",
        "-- cut --",
        HEADER_LINE,
        line + ",",
        line[:40],
        line.replace('",', ","),
    ]
    edge_cases = [
        "," * 35,
        line.replace("blue kettle", '6" kettle'),
        line.replace(",1/2", ',"1,2'),
    ]
    lines = rng.sample(
        valid + malformed + edge_cases, len(valid + malformed + edge_cases)
    )
    files = {"a.csv": lines[:20], "b 1+1=2 %41.csv": lines[20:], "header only.csv": []}
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate([HEADER_LINE, *file_lines], start=1)
    ]


def _generate_mart_tables(
    rng: random.Random, export: list[dict]
) -> dict[str, list[dict]]:
    ids = [*range(1, 20), 25, 2**20 - 1, 2**20, 2**45]
    audit_dates = {column.lower(): date(2022, 12, 1) for column in AUDIT_COLUMNS}
    tables = {}
    for dimension in DIMENSIONS:
        member_ids = ids + [1] * 8 + [2, 3] if dimension == ORDERS else ids
        tables[f"stored_{dimension.name}"] = [
            {
                dimension.id_column.lower(): member_id,
                **{
                    column.lower(): row[EXPORT_NAMES[column]]
                    for column in dimension.natural_key
                },
                **audit_dates,
            }
            for member_id, row in zip(
                member_ids, rng.choices(export, k=len(member_ids))
            )
        ]
    facts = [
        {
            "sales_id": sales_id * 2,
            **{
                d.id_column.lower(): rng.choice([*ids, *[1] * 9, 2**46])
                for d in DIMENSIONS
            },
            **{column.lower(): row[column.lower()] for column in MEASURES},
        }
        for sales_id, row in enumerate(
            (_generate_raw_row(rng) for _ in range(200)), start=1
        )
    ]
    staging = [
        {
            "sales_id": sales_id,
            **{mart.lower(): row[raw] for mart, raw in EXPORT_NAMES.items()},
        }
        for sales_id, row in enumerate(export[:300])
    ]
    return {
        **tables,
        "stored_fact": _add_duplicates(rng, facts),
        "stored_staging": staging,
    }
