"""A small marketplace test dataset with no data quality issues. All users and merchants are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import cents_to_decimal

INGESTION_DATE = date(2026, 7, 1)


def build_marketplace_tables() -> dict[str, list[tuple]]:
    """Build source tables with 30 two-product carts and 20 orders, one in five of which failed."""
    cart_timestamps = {
        cart_id: datetime(2026, 6, 1, 9) + timedelta(hours=21 * cart_id)
        for cart_id in range(30)
    }
    cart_items = [
        (cart_id, line_no, (cart_id + line_no) % 6)
        for cart_id in cart_timestamps
        for line_no in (1, 2)
    ]
    order_timestamps = {
        cart_id: ts + timedelta(minutes=5)
        for cart_id, ts in cart_timestamps.items()
        if cart_id % 3
    }
    return {
        "raw_users": [
            (n, f"user{n}@example.com", datetime(2026, 1, 1), "XA", None, "direct", 0)
            for n in range(5)
        ],
        "raw_merchants": [
            (f"M{n}", f"Shop {n}", "toys", "XA", "gold", Decimal("0.1"), INGESTION_DATE)
            for n in range(3)
        ],
        "raw_products": [
            (
                n,
                f"M{n % 3}",
                f"K{n}",
                f"Toy {n}",
                "toys",
                _price(n),
                cents_to_decimal(500),
                INGESTION_DATE,
                "active",
            )
            for n in range(6)
        ],
        "raw_carts": [
            (n, n % 5, ts, "converted" if n in order_timestamps else "abandoned")
            for n, ts in cart_timestamps.items()
        ],
        "raw_cart_items": [
            (cart_id, product_id, line_no, cart_timestamps[cart_id])
            for cart_id, line_no, product_id in cart_items
        ],
        "raw_orders": [
            (n, n % 5, n, ts, "paid" if n % 5 else "failed", "XA", "SGD")
            for n, ts in order_timestamps.items()
        ],
        "raw_order_items": [
            (
                cart_id,
                line_no,
                product_id,
                f"M{product_id % 3}",
                line_no,
                _price(product_id),
                cents_to_decimal(10),
                INGESTION_DATE,
            )
            for cart_id, line_no, product_id in cart_items
            if cart_id in order_timestamps
        ],
        "raw_transactions": [
            (
                n,
                n,
                ts,
                cents_to_decimal(1000),
                "SGD",
                "paynow",
                "approved" if n % 5 else "declined",
                None,
                f"psp-{n}",
                INGESTION_DATE,
            )
            for n, ts in order_timestamps.items()
        ],
    }


def _price(product_id: int) -> Decimal:
    return cents_to_decimal(1000 + 2000 * product_id)
