"""Read the raw incident feed and conform it to the incident table's schema.

The feed is 22 text columns matched to the schema **by position**, whatever its
header says. Conforming keeps every row (repeats included), parses ``year`` and
``number_of_users_affected`` and copies every other value exactly: no trimming,
no case change, and 'NA' stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.functions.text import parse_whole_number
from breachlake.schema import INCIDENT_COLUMNS, PARSED_TYPES, RAW_INCIDENT_SCHEMA

# Options that make Spark's CSV reader keep values exactly: RFC 4180 quotes,
# quoted line breaks, and no trimming of outer spaces.
CSV_FEED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class FeedShapeError(ValueError):
    """The feed does not have the 22 columns the incident table needs."""


def _check_width(raw: DataFrame) -> None:
    if len(raw.columns) != len(INCIDENT_COLUMNS):
        raise FeedShapeError(
            f"incident feed has {len(raw.columns)} columns, the table needs {len(INCIDENT_COLUMNS)}"
        )


def name_by_position(raw: DataFrame) -> DataFrame:
    """Give a 22-column feed the schema's names, matching columns by position."""
    _check_width(raw)
    return raw.toDF(*INCIDENT_COLUMNS)


def conform_incidents(raw: DataFrame) -> DataFrame:
    """Parse a raw 22-column feed into incident-table rows, one per feed row.

    One projection: columns are taken by position and renamed, the two numeric
    columns parsed, every other column passed through (cast to text only if the
    source typed it otherwise).
    """
    _check_width(raw)
    columns = []
    for (source, data_type), name in zip(raw.dtypes, INCIDENT_COLUMNS):
        text = F.col(f"`{source}`")
        if data_type != "string":
            text = text.cast("string")
        if name in PARSED_TYPES:
            text = parse_whole_number(text, PARSED_TYPES[name].simpleString())
        columns.append(text.alias(name))
    return raw.select(*columns)


def read_feed_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Read CSV feed files with a header row as 22 text columns, by position.

    The header names are ignored; a file whose width is not 22 is refused. No
    schema is inferred, so every value stays the text the feed holds.
    ``null_value`` is the field text that stands for NULL, when the feed has one.
    """
    reader = spark.read.options(**CSV_FEED_OPTIONS)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    # Read the header without a schema first, only to check the width.
    header = reader.option("inferSchema", "false").csv(path).columns
    if len(header) != len(INCIDENT_COLUMNS):
        raise FeedShapeError(
            f"incident feed has {len(header)} columns, the table needs {len(INCIDENT_COLUMNS)}"
        )
    return reader.schema(RAW_INCIDENT_SCHEMA).csv(path)


def csv_ingest(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    view: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row, optionally inferring types and naming a temp view.

    Inference costs an extra pass over the files and guesses types from the
    values (a year column of digits becomes a number, but 'NA' keeps it text),
    so the incident load reads text and parses it itself (``read_feed_csv``).
    ``view`` registers the result for SQL.
    """
    reader = spark.read.options(**CSV_FEED_OPTIONS).option("inferSchema", str(infer_schema).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_raw_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar (Parquet) copy of the raw feed, columns by position."""
    return name_by_position(spark.read.parquet(path))


def load_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The conformed incident rows of a Parquet feed at ``path``."""
    return conform_incidents(spark.read.parquet(path))
