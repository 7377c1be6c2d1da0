"""The schema rules of the payment tables, as data plus column expressions.

A rule never fires on a null value except ``not_null`` itself, so each rule
counts exactly one kind of fault.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Allowed values per column, compared as exact text.
DOMAINS = {
    "pricing_model": ["SmartCharge", "SFR"],
    "merchant_tier": ["Silver", "Gold", "Platinum"],
    "terminal_type": ["Android", "D210e"],
    "payment_method": ["Visa", "Mastercard", "Amex", "EFTPOS"],
    "transaction_channel": ["InPerson", "MOTO"],
    "transaction_status": ["Approved", "Declined", "Refunded"],
}

# Declared maximum text lengths.
MAX_LENGTHS = {
    "merchants": {
        "merchant_name": 150,
        "industry": 100,
        "city": 100,
        "state": 10,
        "pricing_model": 20,
        "merchant_tier": 20,
        "status": 20,
    },
    "terminals": {"terminal_type": 20},
    "price_profiles": {"pricing_model": 20, "merchant_tier": 20},
    "transactions": {"payment_method": 20, "transaction_channel": 10, "transaction_status": 20},
}

# Columns that may be null; every other schema column is required.
OPTIONAL = {"merchants": ["industry", "city", "state"]}

ID_COLUMNS = {
    "merchants": ["merchant_id"],
    "terminals": ["terminal_id", "merchant_id"],
    "price_profiles": ["price_profile_id", "merchant_id"],
    "transactions": ["transaction_id", "merchant_id", "terminal_id"],
}

PRIMARY_KEYS = {
    "merchants": "merchant_id",
    "terminals": "terminal_id",
    "price_profiles": "price_profile_id",
    "transactions": "transaction_id",
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("terminals", "merchant_id", "merchants", "merchant_id"),
    ("price_profiles", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "terminal_id", "terminals", "terminal_id"),
]

# Domain rules per table (price_profiles.merchant_tier is deliberately unchecked).
DOMAIN_COLUMNS = {
    "merchants": ["pricing_model", "merchant_tier"],
    "terminals": ["terminal_type"],
    "price_profiles": ["pricing_model"],
    "transactions": ["payment_method", "transaction_channel", "transaction_status"],
}


def is_uuid(c: Column) -> Column:
    return c.rlike(UUID_PATTERN)


def bad_uuid(c: Column) -> Column:
    return c.isNotNull() & ~is_uuid(c)


def not_of_type(text: Column, kind: T.DataType) -> Column:
    """Text that is no value of a type.

    Dates are existing days as yyyy-MM-dd from year 1, decimals have no more
    digits than their type and no signs but a minus; for other types, text is
    right if Spark can cast it.
    """
    if isinstance(kind, T.DateType):
        right = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000") & text.try_cast(kind).isNotNull()
    elif isinstance(kind, T.DecimalType):
        right = text.rlike(rf"^-?[0-9]{{1,{kind.precision - kind.scale}}}(\.[0-9]{{1,{kind.scale}}})?\z")
    else:
        right = text.try_cast(kind).isNotNull()
    return text.isNotNull() & ~right


def outside_domain(c: Column, values: list[str]) -> Column:
    return c.isNotNull() & ~c.isin(*values)


def too_long(c: Column, limit: int) -> Column:
    return c.isNotNull() & (F.length(c) > limit)
