"""Explicit schemas of the payment tables.

Every table is read with its own ``StructType`` so that a file whose types
drift (a float amount, a zoned timestamp) fails loudly instead of silently
changing arithmetic.  Money is always an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(10, 2)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", S),
        T.StructField("merchant_name", S),
        T.StructField("industry", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("pricing_model", S),
        T.StructField("merchant_tier", S),
        T.StructField("start_date", T.DateType()),
        T.StructField("status", S),
    ]
)

TERMINALS = T.StructType(
    [
        T.StructField("terminal_id", S),
        T.StructField("merchant_id", S),
        T.StructField("terminal_type", S),
        T.StructField("activation_date", T.DateType()),
    ]
)

PRICE_PROFILES = T.StructType(
    [
        T.StructField("price_profile_id", S),
        T.StructField("merchant_id", S),
        T.StructField("pricing_model", S),
        T.StructField("merchant_tier", S),
        T.StructField("base_rate", T.DecimalType(6, 4)),
        T.StructField("created_at", T.DateType()),
    ]
)

# The staged feed as delivered: the table columns plus ``pricing_model``
# (copied from the merchant at staging time) and ``received_at`` (arrival).
TRANSACTIONS_FEED = T.StructType(
    [
        T.StructField("transaction_id", S),
        T.StructField("merchant_id", S),
        T.StructField("terminal_id", S),
        T.StructField("payment_method", S),
        T.StructField("transaction_channel", S),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("transaction_amount", MONEY),
        T.StructField("pricing_model", S),
        T.StructField("fee_amount", MONEY),
        T.StructField("transaction_status", S),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The nine columns of the stored transaction table.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "merchant_id",
    "terminal_id",
    "payment_method",
    "transaction_channel",
    "transaction_timestamp",
    "transaction_amount",
    "fee_amount",
    "transaction_status",
]

# The clean keyed table kept by the upsert jobs: table columns plus arrival time.
CLEAN_TRANSACTION_COLUMNS = TRANSACTION_COLUMNS + ["received_at"]

TRANSACTIONS = T.StructType([TRANSACTIONS_FEED[c] for c in TRANSACTION_COLUMNS])

# The monthly profitability report arrives as text; every column is a string.
EXTERNAL_REPORT = T.StructType(
    [
        T.StructField(name, S)
        for name in [
            "mid",
            "trading_name",
            "value_of_transactions",
            "msf_margin",
            "merchant_service_fee",
            "number_of_transactions",
            "average_transaction",
            "mcc",
            "industry",
            "month",
        ]
    ]
)

# Refund notices arrive as text; the stored table has real dates and amounts.
REFUND_NOTICES = T.StructType(
    [
        T.StructField("refund_transaction_id", S),
        T.StructField("original_transaction_id", S),
        T.StructField("refund_date", T.DateType()),
        T.StructField("refund_amount", MONEY),
    ]
)
REFUND_NOTICES_TEXT = T.StructType([T.StructField(name, S) for name in REFUND_NOTICES.fieldNames()])

MERCHANT_MONTHLY_PROFITABILITY = T.StructType(
    [
        T.StructField("merchant_id", S),
        T.StructField("month", T.DateType()),
        T.StructField("number_of_transactions", T.IntegerType()),
        T.StructField("total_transaction_value", T.DecimalType(14, 2)),
        T.StructField("merchant_service_fee", T.DecimalType(14, 2)),
        T.StructField("avg_transaction_value", T.DecimalType(10, 2)),
        T.StructField("pricing_model", S),
    ]
)

TABLE_SCHEMAS = {
    "merchants": MERCHANTS,
    "terminals": TERMINALS,
    "price_profiles": PRICE_PROFILES,
    "transactions": TRANSACTIONS_FEED,
    "external_profitability": EXTERNAL_REPORT,
    "refund_notices": REFUND_NOTICES_TEXT,
}
