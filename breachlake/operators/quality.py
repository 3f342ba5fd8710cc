"""Checks of the raw incident feed before it is loaded.

``incident_quality_profile`` counts missing, 'NA', blank, padded, distinct and
unparseable values of every feed column. ``quarantine_rows`` sets apart the rows
whose year or user count the load would silently turn into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.text import is_blank, is_padded, is_unparsed
from breachlake.schema import INCIDENT_COLUMNS, PARSED_TYPES


def incident_quality_profile(raw: DataFrame) -> DataFrame:
    """One row per feed column with value counts over all feed rows, repeats included.

    The feed is unpivoted to (column, value) and counted per distinct value
    first; a partial aggregation that collapses repeated values in every task.
    The per-column figures are then sums over those distinct values, so the
    blank, padded and parse checks run once per distinct value, not per row.
    """
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in INCIDENT_COLUMNS]).unpivot(
        [], INCIDENT_COLUMNS, "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    n = F.col("n")

    def total_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    unparsed = F.lit(False)
    for name, data_type in PARSED_TYPES.items():
        unparsed = F.when(F.col("column_name") == name, is_unparsed(value, data_type.simpleString())).otherwise(
            unparsed
        )
    profile = per_value.groupBy("column_name").agg(
        F.sum(n).alias("total_rows"),
        total_where(value.isNull()).alias("null_values"),
        total_where(value == "NA").alias("na_values"),
        total_where(is_blank(value)).alias("blank_values"),
        total_where(is_padded(value)).alias("padded_values"),
        F.count(value).alias("distinct_values"),
        total_where(F.coalesce(unparsed, F.lit(False))).alias("unparsed_values"),
    )
    return profile.select(
        "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in [
            "total_rows", "null_values", "na_values", "blank_values", "padded_values", "distinct_values"
        ]],
        F.when(F.col("column_name").isin(*PARSED_TYPES), F.col("unparsed_values").cast("bigint")).alias(
            "unparsed_values"
        ),
    )


INCIDENT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS null_values,
  count(*) FILTER (WHERE {c} = 'NA') AS na_values,
  count(*) FILTER (WHERE regexp_full_match({c}, '[\\t\\n\\x0b\\f\\r ]*')) AS blank_values,
  count(*) FILTER (WHERE NOT regexp_full_match({c}, '[\\t\\n\\x0b\\f\\r ]*')
                   AND regexp_matches({c}, '^[\\t\\n\\x0b\\f\\r ]|[\\t\\n\\x0b\\f\\r ]$')) AS padded_values,
  count(DISTINCT {c}) AS distinct_values,
  """
    + (
        f"""count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NA'
      AND NOT regexp_full_match({c}, '[\\t\\n\\x0b\\f\\r ]*')
      AND TRY_CAST(NULLIF(regexp_extract({c}, '^[\\t\\n\\x0b\\f\\r ]*([+-]?[0-9]+)[\\t\\n\\x0b\\f\\r ]*$', 1), '')
                   AS {'INTEGER' if c == 'year' else 'BIGINT'}) IS NULL) AS unparsed_values"""
        if c in PARSED_TYPES
        else "CAST(NULL AS BIGINT) AS unparsed_values"
    )
    + "\nFROM incidents"
    for c in INCIDENT_COLUMNS
)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Feed rows whose year or user count is present but unparseable, with the failing names.

    All 22 columns stay raw text; ``bad_columns`` lists the failing fields, year
    first. A filter and a projection only: no shuffle.
    """
    texts = raw.select(*[F.col(c).cast("string").alias(c) for c in INCIDENT_COLUMNS])
    failing = [
        F.when(is_unparsed(F.col(name), data_type.simpleString()), F.lit(name))
        for name, data_type in PARSED_TYPES.items()
    ]
    return texts.withColumn("bad_columns", F.array_compact(F.array(*failing))).where(
        F.size("bad_columns") > 0
    )


INCIDENT_CONFORM_QUARANTINE_SQL = r"""
WITH checked AS (
  SELECT *, list_filter([
      CASE WHEN year IS NOT NULL AND year <> 'NA' AND NOT regexp_full_match(year, '[\t\n\x0b\f\r ]*')
            AND TRY_CAST(NULLIF(regexp_extract(year, '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)[\t\n\x0b\f\r ]*$', 1), '') AS INTEGER) IS NULL
           THEN 'year' END,
      CASE WHEN number_of_users_affected IS NOT NULL AND number_of_users_affected <> 'NA'
            AND NOT regexp_full_match(number_of_users_affected, '[\t\n\x0b\f\r ]*')
            AND TRY_CAST(NULLIF(regexp_extract(number_of_users_affected, '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)[\t\n\x0b\f\r ]*$', 1), '') AS BIGINT) IS NULL
           THEN 'number_of_users_affected' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM incidents
)
SELECT * FROM checked WHERE len(bad_columns) > 0
"""
