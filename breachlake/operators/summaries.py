"""Grouped summaries of the incident table: trends, sizes, shares and rankings.

Every summary is one partial-then-final hash aggregation (a single shuffle on
the grouping keys). Values are grouped exactly as given; NULL is a group of its
own. Per-group rankings use a window over already aggregated rows, never over
raw incidents, so a hot key costs one pre-summed row, not a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.functions.text import is_known, parse_year
from breachlake.operators.reports import PARSED_INCIDENTS_SQL
from breachlake.schema import EXPOSURE_FLAGS, INCIDENT_COLUMNS


def sector_year_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (sector, year)."""
    return incidents.groupBy("sector", "year").agg(F.count(F.lit(1)).alias("incidents"))


SECTOR_YEAR_COUNTS_SQL = PARSED_INCIDENTS_SQL + """
SELECT sector, year, count(*) AS incidents FROM parsed GROUP BY sector, year
"""


def total_users(users: Column) -> Column:
    """The sum of user counts; NULL where it exceeds 64 bits, so one mistyped count stops no report."""
    return F.sum(users.cast("decimal(38,0)")).try_cast("bigint")


def country_incident_counts(incidents: DataFrame) -> DataFrame:
    """Incidents, rows with a known user count, and their total, per country."""
    users = F.col("number_of_users_affected")
    return incidents.groupBy("country").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(users).alias("known_counts"),
        total_users(users).alias("users_affected"),
    )


COUNTRY_INCIDENT_COUNTS_SQL = PARSED_INCIDENTS_SQL + """
SELECT country, count(*) AS incidents, count(number_of_users_affected) AS known_counts,
       sum(number_of_users_affected)::BIGINT AS users_affected
FROM parsed GROUP BY country
"""


def attack_type_year_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (year, known attack type)."""
    return (
        incidents.where(is_known("attack_type"))
        .groupBy("year", "attack_type")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


ATTACK_TYPE_YEAR_COUNTS_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, attack_type, count(*) AS incidents FROM parsed
WHERE attack_type IS NOT NULL AND attack_type <> 'NA'
GROUP BY year, attack_type
"""


def organisation_breach_history(incidents: DataFrame) -> DataFrame:
    """Per organisation (exact spelling): incidents, first and last year, largest breach."""
    return (
        incidents.where(F.col("organisation").isNotNull())
        .groupBy("organisation")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("number_of_users_affected").alias("largest_breach"),
        )
    )


ORGANISATION_BREACH_HISTORY_SQL = PARSED_INCIDENTS_SQL + """
SELECT organisation, count(*) AS incidents, min(year) AS first_year, max(year) AS last_year,
       max(number_of_users_affected) AS largest_breach
FROM parsed WHERE organisation IS NOT NULL GROUP BY organisation
"""


def repeated_incident_pairs(raw: DataFrame) -> DataFrame:
    """(year, organisation) pairs held by two or more rows, and how many distinct rows they are.

    ``raw`` is the 22-column text feed; the year is parsed from it. Distinct rows
    compare all 22 raw texts, NULL equal to NULL. Rows are first counted per
    (pair, whole row) and those counts summed per pair: two partial aggregations
    rather than a per-pair set, so a pair or a group of copies with very many
    rows is pre-summed in every task and never gathered in one place.
    """
    keyed = raw.select(
        parse_year("year").alias("pyear"),
        F.col("organisation").alias("porg"),
        *INCIDENT_COLUMNS,
    ).where(F.col("pyear").isNotNull() & F.col("porg").isNotNull())
    per_row = keyed.groupBy("pyear", "porg", *INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("pyear", "porg")
        .agg(F.sum("copies").alias("incidents"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("incidents") >= 2)
        .select(
            F.col("pyear").alias("year"),
            F.col("porg").alias("organisation"),
            "incidents",
            "distinct_rows",
        )
    )


REPEATED_INCIDENT_PAIRS_SQL = r"""
WITH keyed AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(year,
           '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)[\t\n\x0b\f\r ]*$', 1), '') AS INTEGER) AS pyear,
         organisation AS porg, *
  FROM incidents
)
SELECT pyear AS year, porg AS organisation, count(*) AS incidents,
       count(DISTINCT (year, organisation, critical_industry, organisation_size, sector, country,
         improper_network_segmentation, inappropriate_remote_access, absence_of_encryption,
         restructuring_after_attack, ransom_paid, number_of_users_affected, attack_type, attacker,
         attack_vector, names_exposed, address_leaked, pii_exposed, credit_card_details_leaked,
         ssn_taxid_leaked, subsequent_fraudulent_use_of_data, summary)) AS distinct_rows
FROM keyed WHERE pyear IS NOT NULL AND porg IS NOT NULL
GROUP BY pyear, porg HAVING count(*) >= 2
"""


def exposure_flag_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (exposure flag, value as given), NULL a value of its own.

    The five flags are unpivoted into one (exposure, value) column pair and
    counted in a single aggregation, one scan of the five columns.
    """
    return (
        incidents.select(*EXPOSURE_FLAGS)
        .unpivot([], EXPOSURE_FLAGS, "exposure", "value")
        .groupBy("exposure", "value")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


EXPOSURE_FLAG_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{flag}' AS exposure, {flag} AS value, count(*) AS incidents FROM incidents GROUP BY {flag}"
    for flag in EXPOSURE_FLAGS
)


def users_affected_by_attack_type(incidents: DataFrame) -> DataFrame:
    """Per attack type as given ('NA' and NULL included): size of its breaches."""
    users = F.col("number_of_users_affected")
    return incidents.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(users).alias("known_counts"),
        total_users(users).alias("total_users"),
        F.max(users).alias("largest"),
    )


USERS_AFFECTED_BY_ATTACK_TYPE_SQL = PARSED_INCIDENTS_SQL + """
SELECT attack_type, count(*) AS incidents, count(number_of_users_affected) AS known_counts,
       sum(number_of_users_affected)::BIGINT AS total_users, max(number_of_users_affected) AS largest
FROM parsed GROUP BY attack_type
"""


def top_vector_per_year(incidents: DataFrame) -> DataFrame:
    """The most frequent known vector of each year; ties go to the smallest vector text.

    The window ranks the pre-aggregated (year, vector) counts, one row per pair,
    so a year's partition holds as many rows as it has distinct vectors.
    """
    counts = (
        incidents.where(is_known("attack_vector"))
        .groupBy("year", "attack_vector")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc(), F.col("attack_vector").asc())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("year", "attack_vector", "incidents")
    )


TOP_VECTOR_PER_YEAR_SQL = PARSED_INCIDENTS_SQL + """
, counts AS (
  SELECT year, attack_vector, count(*) AS incidents FROM parsed
  WHERE attack_vector IS NOT NULL AND attack_vector <> 'NA'
  GROUP BY year, attack_vector
)
SELECT year, attack_vector, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incidents DESC, attack_vector ASC) AS rk
  FROM counts
) WHERE rk = 1
"""


def incidents_running_total_by_year(incidents: DataFrame) -> DataFrame:
    """Incidents per year and the running total from the earliest year.

    The running sum is a window over the per-year counts, one row per year, so
    its single ordered partition holds only as many rows as there are years.
    """
    per_year = (
        incidents.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.withColumn("cumulative_incidents", F.sum("incidents").over(running))


INCIDENTS_RUNNING_TOTAL_BY_YEAR_SQL = PARSED_INCIDENTS_SQL + """
SELECT year, incidents, sum(incidents) OVER (ORDER BY year)::BIGINT AS cumulative_incidents
FROM (SELECT year, count(*) AS incidents FROM parsed WHERE year IS NOT NULL GROUP BY year)
"""


def unencrypted_breaches_by_country(incidents: DataFrame, top: int = 3) -> DataFrame:
    """Per country, the ``top`` largest incidents lacking encryption.

    A single window ranks rows within each country. Spark plans a ``rank <=
    top`` filter over ``row_number`` as a partial ``WindowGroupLimit`` before
    the shuffle, so every input partition sends at most ``top`` rows per
    country: the hot country (most rows sit in one) is cut down map-side and
    never sorted whole in one task.
    """
    order = Window.partitionBy("country").orderBy(
        F.col("number_of_users_affected").desc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("organisation").asc_nulls_last(),
    )
    return (
        incidents.where(F.col("absence_of_encryption") == "Yes")
        .select("country", "year", "organisation", "number_of_users_affected")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("country", "rank", "year", "organisation", "number_of_users_affected")
    )


UNENCRYPTED_BREACHES_BY_COUNTRY_SQL = PARSED_INCIDENTS_SQL + """
SELECT country, rank, year, organisation, number_of_users_affected FROM (
  SELECT country, year, organisation, number_of_users_affected,
         CAST(row_number() OVER (PARTITION BY country ORDER BY number_of_users_affected DESC NULLS LAST,
                                 year ASC NULLS LAST, organisation ASC NULLS LAST) AS INTEGER) AS rank
  FROM parsed WHERE absence_of_encryption = 'Yes'
) WHERE rank <= 3
"""


def fraud_share_by_sector(incidents: DataFrame) -> DataFrame:
    """Per sector: rows with a known fraud outcome, those that are 'Yes', and the share."""
    outcome = F.col("subsequent_fraudulent_use_of_data")
    return (
        incidents.groupBy("sector")
        .agg(
            F.count(F.when(outcome.isin("Yes", "No"), F.lit(1))).alias("labelled"),
            F.count(F.when(outcome == "Yes", F.lit(1))).alias("fraud_yes"),
        )
        .withColumn(
            "fraud_share",
            F.when(F.col("labelled") > 0, F.col("fraud_yes").cast("double") / F.col("labelled")),
        )
    )


FRAUD_SHARE_BY_SECTOR_SQL = """
SELECT sector,
       count(*) FILTER (WHERE subsequent_fraudulent_use_of_data IN ('Yes', 'No')) AS labelled,
       count(*) FILTER (WHERE subsequent_fraudulent_use_of_data = 'Yes') AS fraud_yes,
       CASE WHEN labelled > 0 THEN fraud_yes::DOUBLE / labelled END AS fraud_share
FROM incidents GROUP BY sector
"""


#: Weaknesses of the organisation and kinds of leaked data, in the order in which they are named.
BREACH_CONDITIONS = ["improper_network_segmentation", "inappropriate_remote_access", "absence_of_encryption", *EXPOSURE_FLAGS]


def breach_condition_patterns(incidents: DataFrame) -> DataFrame:
    """How often each set of conditions holds together, and the share of fraud among known outcomes.

    Incidents are counted once per exact combination of conditions; only these few hundred
    counts are then dealt to the subsets they hold for.
    """
    outcome = F.col("subsequent_fraudulent_use_of_data")
    held = F.array_compact(F.array(*(F.when(F.col(c) == "Yes", F.lit(c)) for c in BREACH_CONDITIONS)))
    exact = incidents.groupBy(held.alias("held")).agg(
        F.count("*").alias("incidents"), F.count_if(outcome.isin("Yes", "No")).alias("known_outcomes"), F.count_if(outcome == "Yes").alias("fraud")
    )
    # Start from the empty set and add each condition in turn to the sets found so far.
    subsets = F.aggregate("held", F.array(F.lit("")), lambda sets, c: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.lit("+"), c))))
    dealt = exact.select(F.explode(subsets).alias("set"), "incidents", "known_outcomes", "fraud").where("set <> ''")
    return dealt.groupBy(F.substring("set", 2, 1 << 30).alias("conditions")).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("known_outcomes").alias("known_outcomes"),
        F.try_divide(F.sum("fraud"), F.sum("known_outcomes")).alias("fraud_share"),
    )


BREACH_CONDITION_PATTERNS_SQL = f"""
WITH sets AS (
  SELECT s, concat_ws('+', {", ".join(f"CASE WHEN s >> {i} & 1 = 1 THEN '{c}' END" for i, c in enumerate(BREACH_CONDITIONS))}) AS conditions
  FROM range(1, {1 << len(BREACH_CONDITIONS)}) AS r(s)
),
flags AS (
  SELECT {" + ".join(f"CASE WHEN {c} = 'Yes' THEN {1 << i} ELSE 0 END" for i, c in enumerate(BREACH_CONDITIONS))} AS held,
         subsequent_fraudulent_use_of_data AS outcome
  FROM incidents
)
SELECT conditions, count(*) AS incidents, count(*) FILTER (outcome IN ('Yes', 'No')) AS known_outcomes,
       count(*) FILTER (outcome = 'Yes') / nullif(count(*) FILTER (outcome IN ('Yes', 'No')), 0) AS fraud_share
FROM sets JOIN flags ON (held & s) = s
GROUP BY conditions
"""
