"""Pseudonymising and cleaning the monthly profitability report received from outside.

The report identifies a merchant by the sender's ``mid`` and a trading name.
Each distinct (mid, trading name) pair - null counting as a value, so a
renamed merchant gets two pseudonyms - is mapped to a fake ``MI`` number and
a fake business name.  The mapping reverses the anonymisation, so it is
written apart from the report.

Ordinals are dense (0..n-1) without a global sort into one task: each pair
gets a salted 120-bit hash, and the ordinal is the hash's rank computed by
the distributed ranking (value ranges ranked in parallel plus offsets).
The fake number is ``(a * ordinal + b) mod 10^10`` with ``a`` coprime to 10,
a bijection on ten-digit numbers, so fake numbers are unique by construction.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.money import parse_count, parse_money
from merchant_analytics.operators.common import with_totals
from merchant_analytics.operators.ranking import rank_descending

# Word lists of the fake business names: adjective, then noun.
NAME_ADJECTIVES = [
    "Blue", "Urban", "Coastal", "Prime", "Summit", "Dynamic",
    "Elite", "NextGen", "Global", "Apex", "Bright", "Vertex",
]
NAME_NOUNS = [
    "Retail", "Supplies", "Trading", "Group", "Solutions",
    "Services", "Enterprises", "Holdings", "Store", "Market",
]

MONEY_COLUMNS = ["value_of_transactions", "msf_margin", "merchant_service_fee", "average_transaction"]
IDENTITY = ["mid", "trading_name"]
MID_SPACE = 10**10


def _salt_constants(salt: str) -> tuple[int, int]:
    """Multiplier coprime to 10 and offset of the fake-number bijection."""
    digest = hashlib.sha256(salt.encode("utf-8")).digest()
    a = int.from_bytes(digest[:8], "big") % MID_SPACE
    while a % 2 == 0 or a % 5 == 0:
        a = (a + 1) % MID_SPACE
    b = int.from_bytes(digest[8:16], "big") % MID_SPACE
    return a, b


def pseudonym_mapping(report: DataFrame, salt: str, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct (mid, trading_name) with a unique fake mid and name.

    The same salt and input always give the same mapping.  With an
    ``existing`` mapping (made with the same salt), only pairs it does not
    hold are returned, with ordinals continuing after its largest one, so
    pseudonyms stay stable from one monthly report to the next and fake
    numbers stay unique across both.
    """
    pairs = report.select(*IDENTITY).distinct()
    first_ordinal = F.lit(0).cast("bigint")
    if existing is not None:
        known = existing.select(F.col("mid").alias("_mid"), F.col("trading_name").alias("_name"))
        same = F.col("mid").eqNullSafe(F.col("_mid")) & F.col("trading_name").eqNullSafe(F.col("_name"))
        pairs = pairs.join(known, same, "left_anti")
        used = existing.agg(
            F.coalesce(F.max(F.regexp_extract("new_name", r"(\d+)$", 1).cast("bigint")) + 1, F.lit(0)).alias(
                "_first_ordinal"
            )
        )
        pairs = with_totals(pairs, used)
        first_ordinal = F.col("_first_ordinal")
    hashed = F.sha2(
        F.concat_ws(
            "\u0001",
            F.lit(salt),
            F.coalesce("mid", F.lit("\u0000")),
            F.coalesce("trading_name", F.lit("\u0000")),
            F.col("mid").isNull().cast("string"),
            F.col("trading_name").isNull().cast("string"),
        ),
        256,
    )
    high = F.conv(F.substring("_h", 1, 15), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring("_h", 16, 15), 16, 10).cast("decimal(38,0)")
    keyed = pairs.withColumn("_h", hashed).withColumn(
        "_order", (high * F.lit(2**60).cast("decimal(38,0)") + low).cast("decimal(38,0)")
    )
    ranked = rank_descending(keyed, "_order", "_rank", nulls="none")
    ordinal = (first_ordinal + F.col("_rank") - 1).cast("bigint")
    a, b = _salt_constants(salt)
    fake_number = ((ordinal.cast("decimal(20,0)") * F.lit(a) + F.lit(b)) % F.lit(MID_SPACE)).cast("bigint")
    adjective = F.element_at(
        F.array(*[F.lit(w) for w in NAME_ADJECTIVES]),
        (F.conv(F.substring("_h", 31, 8), 16, 10).cast("bigint") % len(NAME_ADJECTIVES) + 1).cast("int"),
    )
    noun = F.element_at(
        F.array(*[F.lit(w) for w in NAME_NOUNS]),
        (F.conv(F.substring("_h", 39, 8), 16, 10).cast("bigint") % len(NAME_NOUNS) + 1).cast("int"),
    )
    return ranked.select(
        "mid",
        "trading_name",
        F.concat(F.lit("MI"), F.format_string("%010d", fake_number)).alias("new_mid"),
        F.concat(adjective, F.lit(" "), noun, F.lit(" Pty Ltd "), F.format_string("%04d", ordinal)).alias("new_name"),
    )


def pseudonymize(report: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace mid and trading name by their pseudonyms; null matches null; every row kept."""
    m = mapping.select(
        F.col("mid").alias("_mid"), F.col("trading_name").alias("_name"), "new_mid", "new_name"
    )
    cond = F.col("mid").eqNullSafe(F.col("_mid")) & F.col("trading_name").eqNullSafe(F.col("_name"))
    joined = report.join(m, cond, "left")
    others = [c for c in report.columns if c not in IDENTITY]
    return joined.select(F.col("new_mid").alias("mid"), F.col("new_name").alias("trading_name"), *others)


def clean_currency(df: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """Parse the given money-text columns to ``decimal(18,4)`` in place; other columns are kept."""
    return df.withColumns({c: parse_money(F.col(c)) for c in columns})


# Headers of the report file as received, and their table column names.
REPORT_HEADERS = {
    "MID": "mid",
    "Trading name": "trading_name",
    "Value of Transactions": "value_of_transactions",
    "MSF Margin": "msf_margin",
    "Merchant service fee": "merchant_service_fee",
    "Number of Transactions": "number_of_transactions",
    "Average Transaction": "average_transaction",
    "Mcc": "mcc",
    "Industry": "industry",
    "Month": "month",
}


def normalize_report(raw: DataFrame) -> DataFrame:
    """Rename the received headers to the table's snake-case names; other columns are dropped."""
    present = {c: REPORT_HEADERS.get(c, c) for c in raw.columns}
    renamed = raw.withColumnsRenamed({k: v for k, v in present.items() if k != v})
    return renamed.select(*[F.col(c).cast("string").alias(c) for c in REPORT_HEADERS.values()])


def clean_report(report: DataFrame, month_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parse money, counts and month; a non-null month that does not parse fails the job."""
    month_text = F.col("month")
    # Parsed as a date, so the result is midnight without any session time zone.
    parsed = F.try_to_date(month_text, month_format).cast("timestamp_ntz")
    month = F.when(
        month_text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable report month: "), month_text)),
    ).otherwise(parsed)
    def parsed_column(name: str) -> F.Column:
        if name in MONEY_COLUMNS:
            return parse_money(F.col(name)).alias(name)
        if name == "number_of_transactions":
            return parse_count(F.col(name)).alias(name)
        if name == "month":
            return month.cast("timestamp_ntz").alias(name)
        return F.col(name)

    return report.select(*[parsed_column(c) for c in REPORT_HEADERS.values()])


def external_report_by_industry(report: DataFrame) -> DataFrame:
    """Totals of the cleaned report per industry and month."""
    clean = clean_report(report)
    total = "decimal(28,4)"
    return clean.groupBy("industry", F.col("month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("value_of_transactions").cast(total).alias("total_value"),
        F.sum("merchant_service_fee").cast(total).alias("total_service_fee"),
        F.sum("msf_margin").cast(total).alias("total_msf_margin"),
        F.sum("number_of_transactions").cast("bigint").alias("total_transactions"),
    )



def _money_text_sql(column: str) -> str:
    """DuckDB expression with the same money-text rules as :func:`parse_money`."""
    bare = f"replace(replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), '$', ''), ',', '')"
    signed = (
        f"CASE WHEN regexp_matches({bare}, '^\\(.*\\)$') "
        f"THEN '-' || regexp_extract({bare}, '^\\((.*)\\)$', 1) ELSE {bare} END"
    )
    return (
        f"CASE WHEN regexp_matches({signed}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN ({signed})::DECIMAL(18,4) END"
    )


_COUNT_TEXT_EXPR = (
    "CASE WHEN regexp_matches(replace(regexp_replace(number_of_transactions, '^\\s+|\\s+$', '', 'g'), ',', ''), "
    "'^-?[0-9]+$') THEN replace(regexp_replace(number_of_transactions, '^\\s+|\\s+$', '', 'g'), ',', '')::BIGINT END"
)

EXTERNAL_REPORT_BY_INDUSTRY_SQL = f"""
SELECT industry, strptime(month, '%Y-%m-%d')::DATE AS month, count(*)::BIGINT AS report_rows,
       sum({_money_text_sql("value_of_transactions")})::DECIMAL(28,4) AS total_value,
       sum({_money_text_sql("merchant_service_fee")})::DECIMAL(28,4) AS total_service_fee,
       sum({_money_text_sql("msf_margin")})::DECIMAL(28,4) AS total_msf_margin,
       sum({_COUNT_TEXT_EXPR})::BIGINT AS total_transactions
FROM external_profitability GROUP BY 1, 2
"""
