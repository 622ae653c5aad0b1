"""From raw documents to a training mix: five stages, each written and read again before the next.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; the last one says how often the mix takes each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import common, decontaminate, line_dedup, mixing, simhash, toxicity
from strata.plans.inputs import read_table
from strata.session import configure

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic, judged by a classifier trained on the labelled ones."""
    configure(spark)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats in many of them; ``n_chars`` follows the text."""
    configure(spark)
    cleaned = line_dedup.drop_boilerplate_lines(docs, "source", "text").select("page.*", "lines_dropped")
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    configure(spark)
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    configure(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies."""
    configure(spark)
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", common.word_count(F.col("text")).alias("size"), "doc_id")
    mixed = mixing.mix_sources(sized).where("copies > 0")
    return mixed.select("doc.row.*", F.col("copies").alias("mix_copies"), F.col("taken").alias("mix_words"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    configure(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
