"""Runnable jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.llm import backoff_model, collocations, language_id, licenses, mixing, packing, page_text, quality, simhash, token_store, url_filter, vector_search
from merchant_analytics.llm.shared import fold, table
from merchant_analytics.session import work_dir


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = page_text.extract(table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    predict = language_id.predictor(language_id.learn(docs.where(~held_out)))
    found = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = backoff_model.score(docs, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest(table(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and read back each one's place, length and checksum."""
    path = work_dir(spark, "token-store")
    token_store.write_tokens(table(spark, tables_dir, "documents", "doc_id", "text"), path)
    return token_store.read_tokens(spark, path, with_ids=False)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan(table(spark, tables_dir, "documents", "doc_id", "text")).drop("spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 tokens."""
    return packing.pack(table(spark, tables_dir, "documents", "doc_id", "text"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix(table(spark, tables_dir, "documents", "*"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality.assess(table(spark, tables_dir, "documents", "doc_id", "text", "lang"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by the host rule that fits or else by unwanted words in it."""
    judged = url_filter.judge(table(spark, tables_dir, "pages", "page_id", "url"))
    of_host = F.col("rule").isin([rule.pattern for rule in url_filter.HOST_RULES])
    return judged.select("page_id", "host", "path", F.when(of_host, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("pattern"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most."""
    return collocations.collocations(table(spark, tables_dir, "documents", "text", "lang"))
