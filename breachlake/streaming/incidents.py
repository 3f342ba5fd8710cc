"""Streaming incident jobs: ingest arriving feed files, keep reports current.

All of them checkpoint their progress, so a stopped job restarted with the same
checkpoint folder resumes where it stopped, neither losing nor repeating input.
Aggregating jobs keep per-key counts in Spark's state store (one row per sector,
or per year and vector), never the incident rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breachlake.functions.text import is_known
from breachlake.schema import RAW_INCIDENT_SCHEMA
from breachlake.sources.feed import CSV_FEED_OPTIONS, conform_incidents
from breachlake.streaming.sinks import epoch_writer


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    file_format: str = "csv",
    null_value: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed files arriving in ``source_dir`` as a stream of 22 raw text columns, no inference."""
    reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA)
    if file_format == "csv":
        reader = reader.options(**CSV_FEED_OPTIONS)
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(source_dir)


def ingest_feed(raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed feed rows and append them to the Parquet incident table at ``table_path``.

    The file sink commits each micro-batch's files in its own log together with
    the source offsets, so readers never see a partial batch and a restart
    neither loses nor repeats rows.
    """
    writer = (
        conform_incidents(raw_stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def most_targeted_sectors_stream(
    raw_stream: DataFrame, out_path: str, checkpoint: str, after_year: int = 2015, limit: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the most-targeted-sectors ranking current as incident rows arrive.

    Counts per sector live in the state store; every micro-batch writes the
    current top ``limit`` to its own epoch folder.
    """
    counts = (
        conform_incidents(raw_stream)
        .where(F.col("year") > after_year)
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )

    def rank(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.col("incidents").desc(), F.col("sector").asc_nulls_last()).limit(limit)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_path, rank))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def attack_vector_year_counts_stream(
    raw_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep incident counts per (year, known vector) current as rows arrive.

    Update mode writes only the counts a micro-batch changed; the current table
    is the newest value per key across epochs.
    """
    counts = (
        conform_incidents(raw_stream)
        .where(is_known("attack_vector"))
        .groupBy("year", "attack_vector")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def order_vector_year_counts(counts: DataFrame) -> DataFrame:
    """The counts in report order: newest year first, then vector."""
    return counts.orderBy(F.col("year").desc_nulls_last(), F.col("attack_vector").asc())

