"""Generate a small marketplace dataset in which almost every row is an edge case.

All names, addresses and malformed CSV lines are synthetic. The tables satisfy only the constraints the
sources guarantee: required columns are non-null, and rows that share a key are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starmart.sources.schemas import RAW_TABLES
from tests.support import cents_to_decimal

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "unknown",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "Ｚ",
    "😀",
    "é",
]

_BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2026, 2, 28, 23, 59, 59, 999_999),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 31, 23, 59, 59),
    datetime(2026, 6, 1, 23, 59, 59, 999_999),
    datetime(2026, 6, 2),
    datetime(2026, 6, 10, 6),
    datetime(2026, 6, 15, 23, 59, 59, 900_000),
    datetime(2026, 6, 16),
    datetime(2026, 6, 29, 23, 59, 59),
    datetime(2026, 6, 30),
    datetime(2026, 9, 30, 23, 59, 59, 999_999),
    datetime(2026, 10, 1),
]
_DELAYS = [
    timedelta(seconds=s)
    for s in (-9, -3, -0.2, 0, 0.2, 2.9, 3, 9, 600, 86_400, 86_400.000001, 700_000)
]
_LANDING_DAYS = [date(2026, 6, day) for day in (1, 2, 15, 16, 29, 30)] + [
    date(2026, 7, 7)
]
_EXTRACT_DAYS = [
    date(2026, 3, 8),
    date(2026, 6, 2),
    date(2026, 6, 10),
    date(2026, 6, 16),
]
_METHODS = ["card_visa"] * 9 + [
    "card_amex",
    "paynow",
    "grabpay",
    "bank_transfer",
    "card",
    "cardX",
    "PAYNOW",
    "",
    None,
]

# (valid, invalid) CSV cell values for each data type.
_CELL_VALUES_BY_TYPE = {
    "int": (
        ["1", "2", "3", "-0", "002", '"1"'],
        ["2147483648", "+1", " 1", "1.0", "１", "1 "],
    ),
    "bigint": (
        [str(n) for n in range(-2, 12)] + ["900"],
        ["9223372036854775808", "1e3", "7 ", "-"],
    ),
    "decimal(18,2)": (
        ["10", "2.5", "-3.25", "0007.10"],
        ["1.234", ".5", "5.", "1" * 17, "NaN", '"1,5"'],
    ),
    "date": (
        ["2024-02-29", "2026-06-01"],
        ["2026-02-29", "2026-6-1", "2026-06-01 00:00:00", "0000-01-01"],
    ),
    "timestamp_ntz": (
        ["2026-06-16 00:00:00", "2026-03-08 02:30:00.5", "2027-01-01 23:59:59.999999"],
        [
            "2026-06-16",
            "2026-06-16T00:00:00",
            "2026-06-16 24:00:00",
            "2026-06-16 23:59:60",
            "2026-06-16 01:02:03Z",
        ],
    ),
    "string": (
        [
            "paid",
            "paid",
            "refunded",
            " x ",
            "NULL",
            '"a,""b"""',
            '""""',
            "c\\",
            "d\re",
            '"' + 'é,""' * 3000 + '"',
        ],
        ['"open', 'mid"dle', '"closed"late'],
    ),
}


def generate_marketplace(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    """Generate all twelve source tables, with about ``size`` carts."""
    return _MarketplaceGenerator(random.Random(seed), size).tables()


class _MarketplaceGenerator:
    def __init__(self, rng: random.Random, size: int) -> None:
        self.rng, self.size = rng, size
        self.merchant_ids = ["M1", "M2", "M3", "M10", "m1", "M1 ", "", "Ｍ", "😀"]
        self.created = {cart_id: self.moment() for cart_id in range(size)}

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "raw_users": [self.user(user_id) for user_id in range(-3, 40)],
            "raw_merchants": [
                (key, *self.merchant_details()) for key in self.merchant_ids
            ],
            "raw_products": [self.product(product_id) for product_id in range(-1, 30)],
            "raw_carts": self.with_copies(map(self.cart, self.created)),
            "raw_cart_items": self.with_copies(self.cart_items()),
            "raw_orders": self.with_copies(map(self.order, range(self.size * 2 // 3))),
            "raw_order_items": self.with_copies(self.order_lines()),
            "raw_transactions": self.with_copies(
                map(self.attempt, range(self.size * 2))
            ),
            "merchant_extracts": self.extracts(
                self.merchant_ids, self.merchant_details
            ),
            "product_extracts": self.extracts(range(28), self.product_details),
            "export_lines": self.export_lines(),
            "lineage_nodes": [self.node(index) for index in range(70)],
        }

    def pick(self, *values):
        return self.rng.choice(values)

    def mostly(self, typical, *edge_cases):
        return typical if self.rng.random() < 0.88 else self.rng.choice(edge_cases)

    def hot(self, limit: int) -> int:
        """Return a possibly orphaned foreign key, skewed towards id 1."""
        return 1 if self.rng.random() < 0.25 else self.rng.randrange(-2, limit + 2)

    def moment(self) -> datetime:
        if self.rng.random() < 0.5:
            return self.pick(*_BOUNDARY_TIMESTAMPS)
        return datetime(2026, 5, 25) + timedelta(minutes=self.rng.randrange(60_000))

    def price(self) -> Decimal:
        return cents_to_decimal(
            self.mostly(self.pick(50, 100, 2499, 2500, 2501, 7999, 8000), 0, -50)
        )

    def quantity(self) -> int:
        return self.mostly(self.pick(1, 1, 2, 3), 0, -1)

    def seller(self) -> str:
        return self.mostly(self.pick(*self.merchant_ids), "gone", "also gone")

    def with_copies(self, rows) -> list[tuple]:
        rows_with_duplicates = [
            row for row in rows for _ in range(self.mostly(1, 2, 3))
        ]
        self.rng.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def user(self, user_id: int) -> tuple:
        tenure = timedelta(
            days=self.pick(-1, 0, 89, 90, 364, 365), microseconds=self.pick(-1, 0, 1)
        )
        return (
            user_id,
            self.mostly(f"user{user_id}@example.com", "shared@example.com", "", None),
            datetime(2026, 6, 29) - tenure,
            self.mostly(self.pick("XA", "XB"), None, "xa", "unknown"),
            self.pick(None, *EDGE_CASE_TEXTS),
            self.pick("direct", "direct", "Direct", "unknown", None),
            self.mostly(0, 1, 2),
        )

    def merchant_details(self) -> tuple:
        return (
            self.mostly("Shop", "shop", "Shop ", *EDGE_CASE_TEXTS),
            self.pick("toys", "unknown", ""),
            self.pick("XA", "XB"),
            self.mostly("gold", "bronze", "Gold", None),
            self.mostly(Decimal("0.1250"), Decimal("0.0100"), Decimal("1.5"), None),
            date(2025, 1, self.pick(1, 2)),
        )

    def product_details(self) -> tuple:
        status = self.mostly("active", "out_of_stock")
        return (
            self.pick(self.seller(), None),
            self.mostly(cents_to_decimal(100), cents_to_decimal(-5), None),
            self.price(),
            status,
        )

    def product(self, product_id: int) -> tuple:
        return (
            product_id,
            self.mostly(self.seller(), None),
            self.mostly(f"00{product_id + 1}", "007"),
            self.pick(*EDGE_CASE_TEXTS),
            self.pick("toys", "Toys", "unknown"),
            self.mostly(self.price(), None),
            self.mostly(self.price(), None),
            date(2025, 2, 3),
            self.pick("active", "active", "out_of_stock", "OUT_OF_STOCK"),
        )

    def cart(self, cart_id: int) -> tuple:
        status = self.mostly(self.pick("converted", "abandoned"), "Converted", "active")
        return cart_id, self.hot(40), self.created[cart_id], status

    def cart_items(self) -> list[tuple]:
        keys = {(self.hot(self.size), self.hot(30)) for _ in range(self.size * 3)}
        return [(*key, self.quantity(), self.moment()) for key in sorted(keys)]

    def order(self, order_id: int) -> tuple:
        cart_id = self.hot(self.size)
        return (
            order_id,
            self.mostly(self.hot(40), None),
            self.mostly(cart_id, None),
            self.mostly(
                self.created.get(cart_id, self.moment()) + self.pick(*_DELAYS), None
            ),
            self.pick(
                "paid",
                "paid",
                "paid",
                "paid",
                "refunded",
                "pending",
                "cancelled",
                "Paid",
            ),
            self.pick("XA", "XB", ""),
            "SGD",
        )

    def order_lines(self) -> list[tuple]:
        keys = {
            (self.hot(self.size * 2 // 3), self.rng.randrange(40))
            for _ in range(self.size * 2)
        }
        return [
            (
                *key,
                self.hot(30),
                self.seller(),
                self.quantity(),
                self.price(),
                self.mostly(
                    cents_to_decimal(self.pick(0, 0, 1, 46)),
                    None,
                    cents_to_decimal(-4),
                    cents_to_decimal(90_000),
                ),
                self.pick(*_LANDING_DAYS),
            )
            for key in sorted(keys)
        ]

    def attempt(self, txn_id: int) -> tuple:
        return (
            txn_id,
            self.hot(self.size * 2 // 3),
            self.moment(),
            self.price(),
            "SGD",
            self.pick(*_METHODS),
            self.mostly(
                self.pick("approved", "declined"), "refunded", "refunded", "Approved"
            ),
            self.pick(None, None, "none", "expired", "Ｚ", "😀", "", "_null_"),
            self.mostly(f"psp-{txn_id}", "psp-1", None),
            self.pick(*_LANDING_DAYS),
        )

    def extracts(self, keys, generate_details) -> list[tuple]:
        return self.with_copies(
            (key, day, *generate_details())
            for key in keys
            for day in _EXTRACT_DAYS
            if self.mostly(1, 0)
        )

    def export_lines(self) -> list[tuple]:
        lines = []
        for table in (
            "raw_users",
            "raw_products",
            "raw_orders",
            "raw_order_items",
            "raw_transactions",
        ):
            for day, suffix, num_records in (
                (6, "b", 40),
                (7, "a é=%/#" * 50, 40),
                (7, "Z", 40),
                (8, "empty", 0),
            ):
                file_lines = self.delivered_file(table, num_records)
                file_name = f"_{table} {suffix}.csv"
                lines += [
                    (file_name, line_no, table, date(2026, 7, day), text)
                    for line_no, text in enumerate(file_lines, start=1)
                ]
        self.rng.shuffle(lines)
        return lines

    def delivered_file(self, table: str, num_records: int) -> list[str]:
        schema = RAW_TABLES[table]
        types = {**schema.exported, '"note, extra"': "string", "Status": "string"}
        omitted_column = self.pick(
            *schema.defaults, *schema.defaults, list(schema.exported)[2], "Status"
        )
        header = [
            name
            for name in self.rng.sample(list(types), len(types))
            if name != omitted_column
        ]
        lines = [",".join(header)]
        for _ in range(num_records):
            invalid_column = self.pick(*header, *[None] * 2 * len(header))
            cells = [
                self.mostly(
                    self.pick(
                        *_CELL_VALUES_BY_TYPE[types[name]][name == invalid_column]
                    ),
                    "",
                    '""',
                )
                for name in header
            ]
            lines.append(
                self.mostly(
                    ",".join(cells),
                    "",
                    " ",
                    lines[0],
                    ",".join(cells[1:]),
                    ",".join(cells) + ",",
                )
            )
        return lines

    def node(self, index: int) -> tuple:
        """Generate a lineage node. Nodes 0 to 39 form a chain with a cycle; the rest have random parents."""
        if index < 40:
            parents = [f"n{index - 1}", *(["n24"] if index == 20 else [])]
        else:
            parents = self.mostly(
                [f"n{self.rng.randrange(38, index + 3)}" for _ in range(2)] * 2
                + [None],
                None,
                [],
            )
        materialization = self.pick("source", "view", "ephemeral", "table")
        return (
            f"n{index}",
            "model",
            self.pick("staging", "marts"),
            materialization,
            index % 11 == 0,
            parents,
        )
