"""The operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (decontamination, exact_copies, lm_scoring, main_text, packing, phrases, pseudonyms, quality,
                            secret_scan, simhash, toxicity, whitening)
from ledgerflow.llm.url_filter import Rule, judge_urls
from ledgerflow.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
# Words in host names of advertising, adult, gambling and link-farm sites.
UNWANTED_HOSTS = r"(?<![\p{L}\p{N}])(?:ads|adult|bets|casino|pills|spam)(?![\p{L}\p{N}])"
PSEUDONYM_KEY = "spark.ledgerflow.pseudonymKey"



def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, language distances and the verdict for each document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    report = decontamination.contamination_report(read_table(spark, folder, "documents"),
                                                  read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), "contaminated", "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the basic kinds and every span."""
    found = secret_scan.with_secret_spans(read_table(spark, folder, "documents"))
    basic = F.filter("spans", lambda span: span["kind"].isin(*secret_scan.BASE_KINDS))
    counts = [(F.size("spans") - F.size(F.array_remove(F.col("spans.kind"), kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.BASE_KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(secret_scan.listed(basic), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and where they lie in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page and its length."""
    texts = main_text.main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Which page addresses to crawl, by fixed rules and a blocklist.

    ``blocked_hosts`` (column host) is the list to use; without one, it is
    the pages' own hosts that have an unwanted word in their name.
    """
    pages = read_table(spark, folder, "pages")
    if blocked_hosts is None:
        hosts = pages.select(main_text.url_host("url").alias("host"))
        blocked_hosts = hosts.filter(F.col("host").rlike(UNWANTED_HOSTS))
    return judge_urls(pages, URL_RULES, blocked_hosts)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced.

    Whoever knows the key can link pseudonyms back. Set
    ``spark.ledgerflow.pseudonymKey`` to a secret of your own to get the same
    pseudonyms in later sessions; otherwise the session gets a random one.
    """
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return pseudonyms.pseudonymised(read_table(spark, folder, "documents"), spark.conf.get(PSEUDONYM_KEY))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good, per token."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # One plan at every size: a small label table would otherwise be broadcast.
    known = docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    return lm_scoring.cross_entropy_difference(known, F.col("quality") == 1)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    copies = exact_copies.exact_copies(read_table(spark, folder, "documents"))
    return copies.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of equal variance.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    values = whitening.whitened_vectors(read_table(spark, folder, "embeddings"))
    return values.withColumn("deviation", F.col("deviation").try_cast("long"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))
