"""Exactly-once sinks for streaming jobs built on ``foreachBatch``.

Each micro-batch writes its output to its own folder ``<path>/epoch=<id>``,
replacing whatever a failed earlier attempt of the same micro-batch left
there. Spark replays a micro-batch with the same id and the same input after a
restart, so a replay rewrites the same rows and nothing is lost or doubled.
Readers pick the folders they need by the ``epoch`` partition column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_path(path: str, epoch_id: int) -> str:
    return f"{path.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(epoch_path(path, epoch_id))


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes (transformed) micro-batches per epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch) if transform else batch, path, epoch_id)

    return write


def read_epochs(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All epoch folders under ``path`` with an ``epoch`` column; None before the first write."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the newest epoch folder: the current result of a complete-mode job."""
    epochs = read_epochs(spark, path)
    if epochs is None:
        return None
    newest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.where(F.col("epoch") == newest).drop("epoch")


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Merge an update-mode log: per key, the values written by the newest epoch holding it.

    A grouped ``max_by`` (partial aggregation) reduces the log, so a key updated
    in many epochs never gathers its history in one task. An epoch holds a key once,
    so there is nothing to merge after the first.
    """
    epochs = read_epochs(spark, path)
    if epochs is None:
        return None
    if epochs.where("epoch > 0").isEmpty():
        return epochs.select(*keys, *values)
    latest = epochs.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
