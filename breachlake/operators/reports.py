"""The fixed breach reports over the incident table.

Every report takes the conformed incident DataFrame and returns a lazy
DataFrame. Ranked reports spell out a full tie-breaking order, so a cut through a
tie is always the same rows. A sort followed by a limit plans as a per-partition
top-k (``TakeOrderedAndProject``) with no global sort; counts plan as a partial
aggregate before one shuffle, so a hot sector or vector is pre-summed in every
task. Each ``*_SQL`` constant states the same result in plain SQL over the raw
``incidents`` table, for checking against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.text import is_known

INCIDENT_REPORT_COLUMNS = ["year", "organisation", "number_of_users_affected", "attack_type"]
UNENCRYPTED_COLUMNS = ["year", "organisation", "country", "number_of_users_affected"]

# Parsing of the two numeric feed columns, in plain SQL: outer white space is
# dropped and an optionally signed whole decimal number is kept.
PARSED_INCIDENTS_SQL = r"""
WITH parsed AS (
  SELECT * REPLACE (
    TRY_CAST(NULLIF(regexp_extract(year,
      '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)[\t\n\x0b\f\r ]*$', 1), '') AS INTEGER) AS year,
    TRY_CAST(NULLIF(regexp_extract(number_of_users_affected,
      '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)[\t\n\x0b\f\r ]*$', 1), '') AS BIGINT) AS number_of_users_affected
  )
  FROM incidents
)
"""


def _asc(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def incidents_by_year(incidents: DataFrame, limit: int | None = 10) -> DataFrame:
    """Incidents oldest first, NULL year first; 'NA' types and NULL counts stay."""
    ordered = incidents.select(*INCIDENT_REPORT_COLUMNS).orderBy(
        F.col("year").asc_nulls_first(), *_asc("organisation", "number_of_users_affected", "attack_type")
    )
    return ordered if limit is None else ordered.limit(limit)


INCIDENTS_BY_YEAR_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, organisation, number_of_users_affected, attack_type FROM parsed
ORDER BY year ASC NULLS FIRST, organisation ASC NULLS LAST,
         number_of_users_affected ASC NULLS LAST, attack_type ASC NULLS LAST
LIMIT 10
"""


def largest_breaches(incidents: DataFrame, limit: int | None = 50) -> DataFrame:
    """Incidents with the most users affected first, NULL counts last; no year filter."""
    ordered = incidents.select(*INCIDENT_REPORT_COLUMNS).orderBy(
        F.col("number_of_users_affected").desc_nulls_last(), *_asc("year", "organisation", "attack_type")
    )
    return ordered if limit is None else ordered.limit(limit)


LARGEST_BREACHES_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, organisation, number_of_users_affected, attack_type FROM parsed
ORDER BY number_of_users_affected DESC NULLS LAST, year ASC NULLS LAST,
         organisation ASC NULLS LAST, attack_type ASC NULLS LAST
LIMIT 50
"""


def distinct_attack_types(incidents: DataFrame) -> DataFrame:
    """Distinct known attack types, compared exactly; unordered."""
    return incidents.where(is_known("attack_type")).select("attack_type").distinct()


DISTINCT_ATTACK_TYPES_SQL = """
SELECT DISTINCT attack_type FROM incidents
WHERE attack_type IS NOT NULL AND attack_type <> 'NA'
"""


def attack_type_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per known attack type; unordered and unlimited."""
    return (
        incidents.where(is_known("attack_type"))
        .groupBy("attack_type")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


ATTACK_TYPE_COUNTS_SQL = """
SELECT attack_type, count(*) AS incidents FROM incidents
WHERE attack_type IS NOT NULL AND attack_type <> 'NA'
GROUP BY attack_type
"""


def unencrypted_breaches(incidents: DataFrame, limit: int | None = 10) -> DataFrame:
    """Largest incidents whose absence_of_encryption is exactly 'Yes', one row per incident."""
    ordered = (
        incidents.where(F.col("absence_of_encryption") == "Yes")
        .select(*UNENCRYPTED_COLUMNS)
        .orderBy(F.col("number_of_users_affected").desc_nulls_last(), *_asc("year", "organisation", "country"))
    )
    return ordered if limit is None else ordered.limit(limit)


UNENCRYPTED_BREACHES_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, organisation, country, number_of_users_affected FROM parsed
WHERE absence_of_encryption = 'Yes'
ORDER BY number_of_users_affected DESC NULLS LAST, year ASC NULLS LAST,
         organisation ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10
"""


def _ranked_sector_counts(rows: DataFrame, limit: int | None) -> DataFrame:
    ranked = (
        rows.groupBy("sector")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("incidents").desc(), F.col("sector").asc_nulls_last())
    )
    return ranked if limit is None else ranked.limit(limit)


def most_targeted_sectors(incidents: DataFrame, after_year: int = 2015, limit: int | None = 10) -> DataFrame:
    """Sectors with the most incidents in years strictly after ``after_year``."""
    return _ranked_sector_counts(incidents.where(F.col("year") > after_year), limit)


MOST_TARGETED_SECTORS_SQL = PARSED_INCIDENTS_SQL + """
SELECT sector, count(*) AS incidents FROM parsed
WHERE year > 2015
GROUP BY sector
ORDER BY incidents DESC, sector ASC NULLS LAST
LIMIT 10
"""


def fraud_by_sector(incidents: DataFrame, limit: int | None = 10) -> DataFrame:
    """Sectors with the most incidents whose stolen data was later used for fraud; a count."""
    return _ranked_sector_counts(
        incidents.where(F.col("subsequent_fraudulent_use_of_data") == "Yes"), limit
    )


FRAUD_BY_SECTOR_SQL = """
SELECT sector, count(*) AS incidents FROM incidents
WHERE subsequent_fraudulent_use_of_data = 'Yes'
GROUP BY sector
ORDER BY incidents DESC, sector ASC NULLS LAST
LIMIT 10
"""


def attack_vector_counts(incidents: DataFrame, limit: int | None = 10) -> DataFrame:
    """Known attack vectors ranked by incidents."""
    ranked = (
        incidents.where(is_known("attack_vector"))
        .groupBy("attack_vector")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("incidents").desc(), F.col("attack_vector").asc())
    )
    return ranked if limit is None else ranked.limit(limit)


ATTACK_VECTOR_COUNTS_SQL = """
SELECT attack_vector, count(*) AS incidents FROM incidents
WHERE attack_vector IS NOT NULL AND attack_vector <> 'NA'
GROUP BY attack_vector
ORDER BY incidents DESC, attack_vector ASC
LIMIT 10
"""


def attack_vectors_by_year(incidents: DataFrame, limit: int | None = 50) -> DataFrame:
    """One row per incident with a known vector, newest year first; repeats stay.

    With ``limit=None`` this is the full export listing, a range-partitioned
    global sort. Rows differ in their number, the last sort key, so that the many rows of
    one year and vector can be dealt to several partitions.
    """
    known = incidents.where(is_known("attack_vector")).select("year", "attack_vector")
    order = [F.col("year").desc_nulls_last(), F.col("attack_vector").asc()]
    if limit is not None:
        return known.orderBy(*order).limit(limit)
    return known.withColumn("_row", F.monotonically_increasing_id()).orderBy(*order, "_row").drop("_row")


ATTACK_VECTORS_BY_YEAR_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, attack_vector FROM parsed
WHERE attack_vector IS NOT NULL AND attack_vector <> 'NA'
ORDER BY year DESC NULLS LAST, attack_vector ASC
LIMIT 50
"""

ATTACK_VECTORS_BY_YEAR_ALL_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, attack_vector FROM parsed
WHERE attack_vector IS NOT NULL AND attack_vector <> 'NA'
ORDER BY year DESC NULLS LAST, attack_vector ASC
"""


def attack_vector_year_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (year, known vector), newest year first; NULL year is its own group."""
    return (
        incidents.where(is_known("attack_vector"))
        .groupBy("year", "attack_vector")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("year").desc_nulls_last(), F.col("attack_vector").asc())
    )


ATTACK_VECTOR_YEAR_COUNTS_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, attack_vector, count(*) AS incidents FROM parsed
WHERE attack_vector IS NOT NULL AND attack_vector <> 'NA'
GROUP BY year, attack_vector
ORDER BY year DESC NULLS LAST, attack_vector ASC
"""


def report_suite(incidents: DataFrame) -> dict[str, DataFrame]:
    """The fixed set of reports, in menu order, over one incident table."""
    return {
        "incidents_by_year": incidents_by_year(incidents),
        "largest_breaches": largest_breaches(incidents),
        "distinct_attack_types": distinct_attack_types(incidents),
        "attack_type_counts": attack_type_counts(incidents),
        "unencrypted_breaches": unencrypted_breaches(incidents),
        "most_targeted_sectors": most_targeted_sectors(incidents),
        "fraud_by_sector": fraud_by_sector(incidents),
        "attack_vector_counts": attack_vector_counts(incidents),
        "attack_vectors_by_year": attack_vectors_by_year(incidents),
    }
