"""Dealing documents to shards by weighted rendezvous hashing.

Every shard draws a number from a record's key and its own, and the highest draw gets the
record. A shard's draws depend on no other shard, so a new shard takes its share from all
of them and no record moves between the old ones. The records of a shard that is given weight 0
go to the others, and no other record moves. No table of assignments is kept, so any
task of any run finds a record's shard from its key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import read_table
from breachlake.session import materialize


def shard_of(weights: Sequence[float], *key: str) -> Column:
    """The shard, from 0, for a record with this key; each gets records in proportion to its weight.

    Equal keys go to one shard; a null in a key is a value like any other. A shard with
    weight 0 gets nothing, and one weight at least must be above 0.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shard weights must not be negative, and one must be above 0")
    missing = [F.col(k).isNull() for k in key]

    def draw(weight: Column, shard: Column) -> Column:
        # 52 bits of the hash as a number between 0 and 1; with the logarithm, the chance to win is the weight's share.
        number = (F.shiftrightunsigned(F.xxhash64(*key, *missing, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-weight / F.log(number)).alias("draw"), (-shard).alias("lower_first"))

    draws = F.transform(F.array(*(F.lit(float(w)) for w in weights)), draw)
    return -F.array_max(draws)["lower_first"]


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as the column ``slot``.

    The rows are written to the shared work folder, in each file by shard. A row's slot is
    its place among its shard's rows of that file, after all those in earlier files, so
    only counts per file and shard are put in order. Rows take slots as they are stored: their
    shard stays the same on every run, their slot may not.
    """
    stored = materialize(rows.drop("slot").sortWithinPartitions("shard"), "shards")
    stored = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    parts = stored.groupBy("shard", "_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "_file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return stored.join(parts, ["shard", "_file"]).select(*rows.drop("slot").columns, (F.col("_row") + F.col("_shift")).alias("slot"))


def write_shards(documents: DataFrame, path: str, weights: Sequence[float], *key: str) -> None:
    """Write whole documents to one folder per shard (``shard=0`` and so on) under a new ``path``.

    A column of the documents that is named ``shard`` is replaced. Large shards are written by several tasks.
    """
    documents.withColumn("shard", shard_of(weights, *key)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` dealt to eight equal shards by ``doc_id``, with the shard that each would have among nine."""
    text = F.coalesce("text", F.lit(""))
    dealt = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of([1] * 8, "doc_id").alias("shard"), shard_of([1] * 9, "doc_id").alias("grown_shard"),
    )
    return with_slots(dealt).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
