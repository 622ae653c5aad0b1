"""Ready-made jobs over a folder of corpus tables, one per operator.

Each takes ``(spark, tables_dir)`` and applies its operator, with the
parameters meant for production, to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, collocations, common, decontaminate, language_model, line_dedup, mixing, passages, quality, simhash, toxicity
from strata.llm import personal_data as pii
from strata.plans.inputs import read_table
from strata.session import configure

TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them; the rest are held out."""
    configure(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(common.fold(F.col("doc_id"), 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    held_out = common.fold(F.col("doc_id"), 3) == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    configure(spark)
    docs = read_table(spark, tables_dir, "documents")
    sized = common.saved(docs.select("doc_id", "source", common.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc.doc_id", "doc.size", "source_size", "target", "taken", "copies")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, divergence from ordinary text and verdict for every document."""
    configure(spark)
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def page_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats on many pages."""
    configure(spark)
    pages = read_table(spark, tables_dir, "pages")
    text = pages.select("page_id", line_dedup.url_host(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    cleaned = line_dedup.drop_boilerplate_lines(common.saved(text, "page-text"), "host", "text", count_copies=True)
    return cleaned.select("page.*", "lines_dropped")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    configure(spark)
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items found in it."""
    configure(spark)
    found = decontaminate.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("found")).select("doc_id", "found.*")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact forms, their digest, and all spans."""
    configure(spark)
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter(F.col("base.kind"), lambda kind: kind == k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them; the rest are held out."""
    configure(spark)
    held_out = common.fold(F.col("doc_id"), 5) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return language_model.score_texts(docs).withColumn("held_out", held_out)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    configure(spark)
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that stand out in each language: the 2,000 of 2 to 5 words that occur most beyond chance, 100 times or more."""
    configure(spark)
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to.

    The tokenizer file ``byte_bpe_50k.json`` is taken from ``tokenizer_dir``, or from the folder named by TOKENIZER_DIR.
    """
    configure(spark)
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    decoded = bpe.decode_ids(encoded, tokenizer)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
