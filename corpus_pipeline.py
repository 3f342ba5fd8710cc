"""From raw documents to a training mix: the stages, in order, and a function that runs them.

Each stage takes documents, as the one before it wrote them or from anywhere else, and the
data folder with the other tables, and returns what it keeps. All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm import fair_mixing, jaccard_join, phrase_index, secret_scan
from breachlake.llm.quality_network import quality_score
from breachlake.llm.tables import read_table, stored_rows, without_rows
from breachlake.session import materialize

#: A benchmark item of fewer than ten words tells of a leak if its words stand in a row by chance at less than so many places.
CHANCE = 1e-15


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely junk than good text, as learned from ``labels``."""
    return docs.where(quality_score(docs, read_table(spark, sf_dir, "labels")) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word n-grams are 80 % the same or more."""
    docs = stored_rows(docs)
    return without_rows(docs, lambda: jaccard_join.similar_documents(docs, words=5, percent=80).where("not first_of_group"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of ``benchmark``, or all of a shorter item that is no common phrase.

    An item like "Yes" stands in many clean documents, and these are kept.
    """
    docs = stored_rows(docs)
    items = read_table(spark, sf_dir, "benchmark")
    return without_rows(docs, lambda: phrase_index.contamination(docs, items, 10, short_chance=CHANCE).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows."""
    row = docs.select(F.struct("*").alias("document"), "text")
    scanned = secret_scan.scan(row, columns=["document"]).select("document.*", F.col("spans").alias("_secrets"))
    masked = scanned.withColumn("text", secret_scan.redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in its order: sources weigh 3, 1, 2 in turn, and none is seen more than twice."""
    return fair_mixing.mix(docs, weights=(3, 1, 2), budget=1.5, repeats=2)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` of a data folder, each on what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
