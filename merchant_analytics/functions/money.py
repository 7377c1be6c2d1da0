"""Parsing the money and count text of the external profitability report.

Money text looks like ``$1,234.50``; a negative is written ``($12.30)`` or
``$(12.30)``.  Placeholders such as ``-``, ``pending``, ``n/a`` or an empty
field mean "no value".  All parsing is done with built-in string functions
and a lenient ``try_cast``, so a bad field becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"

_PLAIN_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE_NUMBER = r"^-?[0-9]+\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_money(c: Column) -> Column:
    """Money text to ``decimal(18,4)``; anything that is not a plain number is null."""
    bare = F.translate(_strip(c), "$,", "")
    signed = F.when(bare.rlike(r"^\(.*\)$"), F.concat(F.lit("-"), F.regexp_extract(bare, r"^\((.*)\)$", 1))).otherwise(
        bare
    )
    return F.when(signed.rlike(_PLAIN_NUMBER), signed.try_cast(MONEY_TYPE))


def parse_count(c: Column) -> Column:
    """Count text with optional thousands commas to ``bigint``; null unless a whole number."""
    bare = F.translate(_strip(c), ",", "")
    return F.when(bare.rlike(_WHOLE_NUMBER), bare.try_cast("bigint"))
