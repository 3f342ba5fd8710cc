"""A stored table that is replaced as a whole, version by version, under one path.

Each change writes a complete new version beside the earlier ones and then records it as
the current one, so a run that stops halfway leaves the earlier version in force.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.streaming.sinks import write_epoch

#: Versions that are kept; the newest one replaces the oldest.
KEPT_SNAPSHOTS = 3


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, int] | None:
    """The number of the last recorded version (before a given one) and its place; None without any."""
    try:
        versions = spark.read.schema("place int, epoch long").parquet(f"{path}-versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = (versions if before is None else versions.where(F.col("epoch") < before)).agg(F.max(F.struct("epoch", "place")).alias("v")).first()["v"]
    return newest and (newest["epoch"], newest["place"])


def place_path(path: str, version: tuple[int, int]) -> str:
    return f"{path}/place={version[1]}"


def read_version(spark: SparkSession, path: str, version: tuple[int, int] | None, base: DataFrame) -> DataFrame:
    """The rows of a version; those of ``base``, which also gives the columns, where there is none."""
    return base if version is None else spark.read.schema(base.schema).parquet(place_path(path, version))


def write_version(rows: DataFrame, path: str, previous: tuple[int, int] | None, number: int) -> None:
    """Write the version that follows ``previous`` and then record it as the current one."""
    place = (previous[1] + 1) % KEPT_SNAPSHOTS if previous else 0
    rows.write.mode("overwrite").parquet(place_path(path, (number, place)))
    write_epoch(rows.sparkSession.range(1).select(F.lit(place).alias("place")), f"{path}-versions", number)


def latest_snapshot(spark: SparkSession, path: str, base: DataFrame) -> DataFrame:
    """The current version, or ``base`` before the first one."""
    return read_version(spark, path, newest_version(spark, path), base)


def next_snapshot(spark: SparkSession, path: str, base: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the current version (``base`` before the first one) and keep the result as the next."""
    previous = newest_version(spark, path)
    write_version(change(read_version(spark, path, previous, base)), path, previous, previous[0] + 1 if previous else 0)
    return latest_snapshot(spark, path, base)
