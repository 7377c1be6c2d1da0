"""Allow or block URLs by pattern rules.

Every rule is indexed by its rarest literal word.  A URL looks up its own words,
and only the rules found there run their regular expressions, inside the scan of
the table: no row moves, however many URLs share a host.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` is a host and the start of a path: ``example.com/en/`` also fits ``m.example.com/en/1``.

    ``*`` stands for any characters and ``^`` for a separator or either end.  A pattern that
    begins with ``*`` fits anywhere in host and path and ignores case.
    """

    verdict: str
    pattern: str


HOST_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)

#: Words of gambling, pill, adult and account pages, which hold little text worth keeping.
UNWANTED_WORDS = "casino poker bets betting jackpot pills pharmacy viagra porn xxx escort torrent warez login signin cart checkout".split()
RULES = (*HOST_RULES, *(Rule("block", f"*^{word}^") for word in UNWANTED_WORDS))

_BUCKETS = 1024
_ENTRY = "struct<token:string,regex:string,place:int>"


def _anywhere(rule: Rule) -> bool:
    return rule.pattern.startswith("*")


def _regex(rule: Rule) -> str:
    body = "".join({"*": ".*", "^": "(?:^|$|[^0-9A-Za-z])"}.get(c, re.escape(c)) for c in rule.pattern.lstrip("*"))
    return ("(?is)" if _anywhere(rule) else r"(?s)^(?:[^/]*\.)?") + body


def _literals(rule: Rule) -> list[str]:
    """Whole words that every fitting URL holds; words next to ``*`` or the open end may go on."""
    return [w.lower() for w in re.findall(r"[0-9A-Za-z*]+", rule.pattern + "*") if "*" not in w]


def _lower(text: Column) -> Column:
    """Lower case of A-Z alone; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(target: Column) -> Column:
    """Distinct words of a host and path, and the empty word, under which rules without a literal are kept."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(_lower(target), "[^0-9a-z]+")))


def _parts(url: Column) -> tuple[Column, Column]:
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return _lower(host), path


def _index(target: Column, urls: DataFrame, ranked: Sequence[Rule]) -> Column:
    """Rules by the bucket of their rarest literal word, as one constant.

    Words are counted over all URLs; only those of rules leave the scan.
    """
    literals = {w for rule in ranked for w in _literals(rule)}
    words = urls.select(F.explode(_words(target)).alias("word")).where(F.col("word").isin(sorted(literals)))
    seen = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    buckets: list[list[dict]] = [[] for _ in range(_BUCKETS)]
    for place, rule in enumerate(ranked):
        token = min(_literals(rule), key=lambda w: (seen.get(w, 0), w), default="")
        buckets[zlib.crc32(token.encode()) % _BUCKETS].append({"token": token, "regex": _regex(rule), "place": place})
    return F.from_json(F.lit(json.dumps(buckets)), f"array<array<{_ENTRY}>>")


def judge(urls: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the pattern that decided, else null) and ``verdict`` to every row with a ``url``.

    Rules of a host come before patterns that fit anywhere, then longer before shorter
    patterns and ``block`` before ``allow``.  URLs without a fitting rule are allowed.  A null
    URL, or one without ``://``, has an empty host and path.  Repeated rows stay, and columns
    of these four names are replaced.  ``rules`` is a list of the caller and is sent to all tasks.
    """
    ranked = sorted(set(rules), key=lambda r: (_anywhere(r), -len(r.pattern), r.verdict != "block", r.pattern))
    host, path = _parts(F.col("url"))
    target = F.concat("host", "path")
    split = urls.withColumns({"host": host, "path": path})
    if not ranked:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    index = _index(target, split.select("host", "path"), ranked)
    bucket = lambda word: F.get(index, (F.crc32(word.cast("binary")) % _BUCKETS).cast("int"))
    found = F.flatten(F.transform(_words(target), lambda word: F.filter(bucket(word), lambda r: r["token"] == word)))
    fitting = F.filter(found, lambda r: F.regexp_like(target, r["regex"]))
    place = F.array_min(F.transform(fitting, lambda r: r["place"]))
    ordered = lambda field: F.array(*[F.lit(getattr(rule, field)) for rule in ranked])
    return (
        split.withColumn("_place", place)
        .withColumns({"rule": F.get(ordered("pattern"), F.col("_place")), "verdict": F.coalesce(F.get(ordered("verdict"), F.col("_place")), F.lit("allow"))})
        .drop("_place")
    )
