"""Find licence notices in documents by diagonal voting, with DataFrame operations only.

Every run of ``GRAM`` words of every document is joined by its hash to the
places where the same words stand in known notices.  Matches of one copied
notice share the same offset between document and template - a diagonal - and
inserted or missing words only move it a little.  So matches are counted by
diagonal, neighbouring diagonals are merged, and a merged span counts if it
covers enough of the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import let, run_hashes

GRAM = 4
#: Share of a notice's words that a span must cover.
COVERED = 0.7
#: How far diagonals may lie apart within one span.
SLACK = 5

#: Everything that is no letter, digit or character beyond ASCII, once text is in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licences that count wherever their words stand one after another, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wording of licence notices by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def _grams(found: Column, wanted: list[int] | None = None) -> Column:
    """Place and hash of every run of GRAM words, or of those with a wanted hash."""
    hashes = run_hashes(found, GRAM)
    if wanted is None:
        return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
    return F.array_compact(F.transform(hashes, lambda h, i: F.when(h.isin(wanted), F.struct(i.alias("at"), h.alias("hash")))))


def _templates(spark: SparkSession) -> DataFrame:
    """Every run of words of the notices, and one row that each document's own figures meet."""
    notices = F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for n, (label, text) in enumerate(NOTICES)])
    own = spark.range(1).select(F.explode(notices).alias("t")).select("t.notice", "t.label", words(F.col("t.text")).alias("w"))
    grams = own.select("notice", "label", F.size("w").alias("notice_words"), "w", F.explode(_grams(F.col("w"))).alias("g"))
    rows = grams.select("notice", "label", "notice_words", F.col("g.at").alias("place"), F.slice("w", F.col("g.at") + 1, GRAM).alias("gram"), F.col("g.hash").alias("hash"))
    return rows.union(spark.range(1).select(F.lit(-1), F.lit(None), F.lit(0), F.lit(0), F.lit(None), F.lit(0).cast("long")))


def _phrase_figures(found: Column) -> Column:
    """Number, first and last place of the licence names in a list of words, and their labels."""
    line = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
    names = "|".join(PHRASES)
    spaces = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))

    def figures(s: Column) -> Column:
        labels = F.array_compact(F.array(*[F.when(s.contains(f" {name} "), label) for name, label in PHRASES.items()]))
        places = F.regexp_count(s, F.lit(f"(?<= )(?:{names})(?= )"))
        some = places > 0
        first = F.when(some, spaces(F.split(s, f"(?<= )(?:{names})(?= )", 2)[0]) - 1)
        last = F.when(some, spaces(F.regexp_extract(s, f"(?s)^(.* )(?:{names}) ", 1)) - 1)
        return F.struct(places.cast("long").alias("n"), first.cast("long").alias("first"), last.cast("long").alias("last"), labels.alias("labels"))

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"), F.array().cast("array<string>").alias("labels"))
    return let(line, lambda s: F.when(s.contains(" license ") | s.contains(" cc by "), figures(s)).otherwise(nothing))


def scan(docs: DataFrame) -> DataFrame:
    """Licences of every row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans.

    The base figures concern the licence names of PHRASES; ``labels`` adds
    those of the notices found, ``spans`` lists the notices with their place in
    words.  ``score`` is the largest share of a notice that was found, 1 for a
    licence name.  Null and empty texts have no words and no labels; repeated
    rows are scanned each; other columns are ignored.
    """
    each = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), words(F.coalesce("text", F.lit(""))).alias("w"))
    own = F.named_struct(F.lit("doc_id"), "doc_id", F.lit("n_words"), F.size("w").cast("long"), F.lit("base"), _phrase_figures(F.col("w")))
    # The first entry of every document meets the extra row of the templates and carries its figures through the join.
    start = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).cast("long").alias("hash")))
    templates = _templates(docs.sparkSession)
    hashes = [r["hash"] for r in templates.select("hash").distinct().collect()]  # a few hundred, whatever the documents
    figures = each.select("row", "w", own.alias("own"))  # once a document, before its words are laid out
    grams = figures.select("row", "w", "own", F.explode(F.concat(start, _grams(F.col("w"), hashes))).alias("g"))
    met = grams.join(F.broadcast(templates), F.col("g.hash") == F.col("hash"))
    is_own = F.col("g.at") < 0
    same = (is_own & F.col("gram").isNull()) | (F.slice("w", F.col("g.at") + 1, GRAM) == F.col("gram"))
    matches = met.where(same).select("row", F.when(is_own, F.col("own")).alias("own"), "notice", "label", "notice_words", "place", F.col("g.at").alias("at"))

    by_diagonal = (
        matches.repartition("row")
        .groupBy("row", "notice", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.any_value("own", True).alias("own"), F.first("label").alias("label"), F.first("notice_words").alias("notice_words"), F.collect_set("place").alias("places"), F.min("at").alias("first"), (F.max("at") + GRAM).alias("last"))
    )
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True))
    spans = (
        by_diagonal.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "notice", "span")
        .agg(F.any_value("own", True).alias("own"), F.first("label").alias("label"), F.first("notice_words").alias("notice_words"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("covered", (F.col("places") + GRAM - 1) / F.greatest("notice_words", F.lit(1)))
    )
    real = (F.col("notice") >= 0) & (F.col("covered") >= COVERED)
    found = F.when(real, F.struct("label", "first", "last", "covered"))
    docs_found = spans.groupBy("row").agg(F.any_value("own", True).alias("own"), F.sort_array(F.collect_list(found)).alias("spans"))
    base = F.col("own.base")
    labels = F.sort_array(F.array_union(base["labels"], F.transform("spans", lambda s: s["label"])))
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: F.least(s["covered"], F.lit(1.0)))), F.lit(0.0))
    return docs_found.select(
        "own.doc_id",
        "own.n_words",
        base["n"].alias("n_base"),
        base["first"].alias("first_word"),
        base["last"].alias("last_word"),
        F.array_join(F.sort_array(base["labels"]), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(base["n"] > 0, F.lit(1.0)).otherwise(best).alias("score"),
        "spans",
    )
