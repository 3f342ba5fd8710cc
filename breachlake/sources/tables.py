"""Catalog tables for incidents: plain, partitioned, bucketed, and partition overwrite.

Tables are written as Parquet through the session catalog, so filters and
column selections reach the scan, and partition filters skip whole folders.
Reads return columns in the incident schema's order, whatever the layout moved
to the end (partition columns are stored last).

Partitioned writes first *rebalance* rows by the partition column (the
``rebalance`` hint). A plain hash repartition would give the hot country (one
value holds most rows) to one task; a rebalance lets adaptive execution split
that shuffle partition into pieces of the advisory size and merge small ones, so
each write task writes a few partition folders with files of a sensible size,
instead of every input task writing a small file into every folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.schema import INCIDENT_COLUMNS
from breachlake.session import session_conf


#: Stands before an empty partition value, which Spark would store as NULL, and before values that begin with it.
EMPTY_MARK = "\u2205"


def _text_columns(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c, (_, kind) in zip(columns, df.select(*columns).dtypes) if kind == "string"]


def _marked(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with their text partition values in a form that keeps '' apart from NULL."""
    text = _text_columns(df, columns)
    return df.withColumns({c: F.when((F.col(c) == "") | F.col(c).startswith(EMPTY_MARK), F.concat(F.lit(EMPTY_MARK), c)).otherwise(F.col(c)) for c in text})


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog table with its columns in the given (default: incident) order."""
    rows = spark.table(table)
    text = _text_columns(rows, _partition_columns(spark, table))
    plain = {c.lower(): F.when(F.col(c).startswith(EMPTY_MARK), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in text}
    return rows.select(*(plain[c.lower()].alias(c) if c.lower() in plain else c for c in columns or INCIDENT_COLUMNS))


def table_load(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Write rows to a managed table; ``overwrite`` replaces earlier rows, so a rerun never doubles them."""
    df.select(*INCIDENT_COLUMNS).write.mode(mode).format("parquet").saveAsTable(table)


def partitioned_load(df: DataFrame, table: str, by: str = "country", mode: str = "append") -> None:
    """Append rows to a table partitioned by one column; each distinct value is a folder.

    NULL values and values holding a slash are escaped by Spark and read back
    unchanged; an empty text is marked, so read it with ``read_table``.
    """
    (
        _marked(df.select(*INCIDENT_COLUMNS), [by])
        .hint("rebalance", by)
        .write.mode(mode)
        .format("parquet")
        .partitionBy(by)
        .saveAsTable(table)
    )


def partition_overwrite(df: DataFrame, table: str) -> None:
    """Replace only the partitions that receive rows; all other partitions stay.

    ``insertInto`` matches columns by position, so the rows are first put in
    the table's own column order (partition column last). Dynamic overwrite is
    set on the session for the duration of the write: ``insertInto`` ignores
    the writer option and would otherwise replace the whole table.
    """
    spark = df.sparkSession
    target_order = spark.table(table).columns
    partition_columns = _partition_columns(spark, table)
    rows = _marked(df.select(*target_order), partition_columns)
    if partition_columns:
        rows = rows.hint("rebalance", *partition_columns)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)


def bucketed_load(
    df: DataFrame,
    table: str,
    by: str = "country",
    bucket_by: str = "attacker",
    buckets: int = 3,
    mode: str = "overwrite",
) -> None:
    """Write a catalog table partitioned by ``by`` and clustered into ``buckets`` on ``bucket_by``.

    The bucket spec is recorded in the catalog, so later aggregations and joins
    on ``bucket_by`` can skip their shuffle. ``attacker`` has very few values, so it fills
    few buckets; a wider key such as ``organisation`` spreads rows far better.
    """
    (
        _marked(df.select(*INCIDENT_COLUMNS), [by])
        .hint("rebalance", by)
        .write.mode(mode)
        .format("parquet")
        .partitionBy(by)
        .bucketBy(buckets, bucket_by)
        .sortBy(bucket_by)
        .saveAsTable(table)
    )
