"""Labelled documents to learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning: a fixed quarter, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents that may be learned from.

    The sample is the same on every run. Of a document labelled twice, the higher label counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` ids are broadcast; a repeated document counts once.
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return found.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
