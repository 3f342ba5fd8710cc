"""The legacy delimited text table format, written and read with Spark's text source.

One line per row, fields separated by U+0001, NULL written as the two
characters ``\\N``, no header, no quoting and no escaping. Because nothing is
escaped, a value holding the separator, a line feed or a carriage return, or a
value equal to ``\\N``, cannot be written. The writer sets rows with such values
apart, or else refuses the whole write, rather than produce a file that reads back
differently.

Reading splits each line with ``split(..., -1)`` so empty trailing fields are
kept, and an empty field stays an empty string, distinct from ``\\N`` (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "\u0001"
NULL_TEXT = "\\N"


class UnwritableValueError(ValueError):
    """A value the delimited format has no way to carry."""


def is_unwritable(df: DataFrame) -> Column:
    """True for rows holding a value the format cannot carry."""
    bad = F.lit(False)
    for name in df.columns:
        text = F.col(name).cast("string")
        bad = bad | F.coalesce(text.rlike("[\u0001\n\r]") | (text == NULL_TEXT), F.lit(False))
    return bad


def write_delimited(df: DataFrame, path: str, set_apart: str | None = None) -> None:
    """Write rows as a folder of delimited text.

    Rows that the format cannot carry are written whole, as Parquet, to ``set_apart``.
    Without that folder, one such row refuses the write; the check stops at the first.
    """
    bad = is_unwritable(df)
    if set_apart:
        df.where(bad).write.mode("overwrite").parquet(set_apart)
        df = df.where(~bad)
    elif not df.where(bad).isEmpty():
        raise UnwritableValueError(
            "a value holds U+0001, a line break, or equals \\N; the delimited format cannot carry it"
        )
    line = F.concat_ws(
        SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in df.columns]
    )
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a delimited text folder with a fixed schema; ``\\N`` is NULL, numbers parse leniently."""
    fields = F.split(F.col("value"), SEPARATOR, -1)
    columns = []
    for i, field in enumerate(schema.fields):
        text = fields.getItem(i)
        value = F.when(text == NULL_TEXT, F.lit(None)).otherwise(text)
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return spark.read.text(path).select(*columns)
