"""Marketplace code values and the warehouse's sentinels for missing data."""

from datetime import date
from typing import NamedTuple


class PaymentMethod(NamedTuple):
    code: str
    label: str
    family: str


# Accepted values for the source system's enum columns.
MERCHANT_TIERS = ("bronze", "silver", "gold", "platinum")
CART_STATUSES = ("active", "abandoned", "converted")
TRANSACTION_STATUSES = ("approved", "declined", "refunded")

# Known payment methods, ordered by conformed dimension key.
PAYMENT_METHODS = (
    PaymentMethod("card_visa", "Visa", "card"),
    PaymentMethod("card_mastercard", "Mastercard", "card"),
    PaymentMethod("card_amex", "Amex", "card"),
    PaymentMethod("paynow", "PayNow", "bank"),
    PaymentMethod("grabpay", "GrabPay", "wallet"),
    PaymentMethod("bank_transfer", "Bank transfer", "bank"),
)

# Order statuses that count as revenue. Refunded orders are included because they were paid first.
SETTLED_STATUSES = ("paid", "refunded")

# Sentinels for missing or unresolved values, keys and dates.
UNKNOWN = "unknown"
UNKNOWN_CODE = "UNK"
UNKNOWN_KEY = -1
UNKNOWN_HASH_KEY = "-1"
UNKNOWN_DATE = date(1900, 1, 1)
NO_DECLINE_REASON = "none"
NULL_PLACEHOLDER = "_null_"

# End date for current SCD Type 2 versions.
OPEN_END_DATE = date(9999, 12, 31)
