"""Numbered incident files: the current row per incident, live sector counts, and every past state.

Which row of an incident counts depends only on its file number and arrival id, so files
may be applied in any order, in any number of runs, and more than once. Withdrawn
incidents stay in the stored rows, marked as such; otherwise an older file that arrives
after the withdrawal would bring the incident back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlake.functions.text import parse_whole_number
from breachlake.operators.reports import PARSED_INCIDENTS_SQL
from breachlake.schema import INCIDENT_COLUMNS, PARSED_TYPES

KEY_COLUMNS = ["incident_id", "file_number", "arrival_id", "withdrawn"]
SECTOR_COUNTS = ["incidents_after_2015", "fraud_incidents"]


def conform_files(files: DataFrame, *more: str) -> DataFrame:
    """File rows with their keys and ``more`` columns; the 22 feed columns are parsed as for the incident table."""
    parsed = {name: parse_whole_number(F.col(name), kind.simpleString()) for name, kind in PARSED_TYPES.items()}
    return files.select(*KEY_COLUMNS, *more, *INCIDENT_COLUMNS).withColumns(parsed)


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per incident, the row of the highest file number and, within it, the highest arrival id."""
    newest = rows.groupBy("incident_id").agg(F.max_by(F.struct(*rows.columns), F.struct("file_number", "arrival_id")).alias("row"))
    return newest.select("row.*")


INCIDENT_FILES_MERGE_SQL = PARSED_INCIDENTS_SQL.replace("FROM incidents", "FROM incident_files") + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY file_number DESC, arrival_id DESC) AS place FROM parsed
)
SELECT incident_id, file_number, {", ".join(INCIDENT_COLUMNS)}
FROM ranked WHERE place = 1 AND withdrawn IS NOT TRUE
"""


def sector_marks(rows: DataFrame) -> DataFrame:
    """What each conformed file row says for the sector reports: ``counts`` is null for a withdrawn incident."""
    counts = F.struct(
        "sector", F.coalesce((F.col("year") > 2015).cast("long"), F.lit(0)).alias(SECTOR_COUNTS[0]),
        F.coalesce((F.col("subsequent_fraudulent_use_of_data") == "Yes").cast("long"), F.lit(0)).alias(SECTOR_COUNTS[1]),
    )
    return rows.select("incident_id", "file_number", "arrival_id", F.when(~F.coalesce("withdrawn", F.lit(False)), counts).alias("counts"))


def changed_marks(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The incidents that newly arrived marks change, with their marks and, as ``before``, the counts they had.

    ``stored`` may hold older marks of an incident too. Only incidents that arrived are
    looked up in it.
    """
    newest = newest_rows(arrived)
    known = newest_rows(stored.join(newest.select("incident_id"), "incident_id", "left_semi"))
    known = known.select("incident_id", F.struct("file_number", "arrival_id").alias("_version"), F.col("counts").alias("before"))
    changed = newest.join(known, "incident_id", "left").where(F.col("_version").isNull() | (F.struct("file_number", "arrival_id") > F.col("_version")))
    return changed.drop("_version")


def moved_counts(counts: DataFrame, changed: DataFrame) -> DataFrame:
    """Sector counts after a change: each changed incident leaves its old counts and enters its new ones."""
    leaving = changed.where("before is not null").select("before.sector", *(-F.col(f"before.{c}").alias(c) for c in SECTOR_COUNTS))
    entering = changed.where("counts is not null").select("counts.*")
    moved = counts.union(leaving).union(entering).groupBy("sector").agg(*(F.sum(c).alias(c) for c in SECTOR_COUNTS))
    return moved.where(" or ".join(f"{c} <> 0" for c in SECTOR_COUNTS))


SECTOR_COUNTS_FROM_CHANGES_SQL = INCIDENT_FILES_MERGE_SQL.replace("SELECT incident_id", ", current AS (SELECT incident_id") + """)
SELECT sector, count(*) FILTER (year > 2015) AS incidents_after_2015, count(*) FILTER (subsequent_fraudulent_use_of_data = 'Yes') AS fraud_incidents
FROM current GROUP BY sector HAVING incidents_after_2015 > 0 OR fraud_incidents > 0
"""


def state_changes(rows: DataFrame) -> DataFrame:
    """The file rows with which an incident's current row changed, withdrawals among them.

    ``rows`` holds file rows of any number of arrivals. A row takes effect if no earlier
    arrival of the incident has a higher file number, and is a change if it then differs from
    the row before it. Of a withdrawn incident only the file number is compared, and only that is kept.
    """
    gone = F.coalesce("withdrawn", F.lit(False))
    rows = rows.withColumns({"withdrawn": gone} | {c: F.when(~gone, F.col(c)) for c in INCIDENT_COLUMNS})
    arrivals = Window.partitionBy("incident_id").orderBy("arrival_id")
    highest = F.max("file_number").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    state = F.struct("file_number", "withdrawn", *INCIDENT_COLUMNS)
    effective = rows.withColumn("_highest", highest).where("_highest is null or file_number >= _highest").drop("_highest")
    return effective.withColumn("_before", F.lag(state).over(arrivals)).where(~F.col("_before").eqNullSafe(state)).drop("_before")


def new_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The changes that newly arrived rows make to incidents whose earlier changes are ``stored``.

    Rows must be handed over in the order in which they arrived; those that were handed over before change nothing.
    """
    touched = stored.join(arrived.select("incident_id").distinct(), "incident_id", "left_semi")
    last = touched.groupBy("incident_id").agg(F.max_by(F.struct(*stored.columns), "arrival_id").alias("row")).select("row.*")
    known = last.select("incident_id", F.col("arrival_id").alias("_last"))
    later = arrived.join(known, "incident_id", "left").where("_last is null or arrival_id > _last").drop("_last")
    changes = state_changes(last.unionByName(later))
    return changes.join(known, "incident_id", "left").where("_last is null or arrival_id > _last").select(stored.columns)


#: Versions from stored changes: each holds until the incident's next change; a withdrawal only ends one.
VERSIONS_SQL = f"""
SELECT incident_id, from_arrival_id, to_arrival_id, known_from, known_until, file_number, {", ".join(INCIDENT_COLUMNS)}
FROM (
  SELECT *, arrival_id AS from_arrival_id, arrived_at AS known_from, lead(arrival_id) OVER arrivals AS to_arrival_id, lead(arrived_at) OVER arrivals AS known_until
  FROM {{changes}} WINDOW arrivals AS (PARTITION BY incident_id ORDER BY arrival_id)
) WHERE NOT withdrawn
"""

INCIDENT_KNOWLEDGE_AS_OF_SQL = PARSED_INCIDENTS_SQL.replace("FROM incidents", "FROM incident_files") + f"""
, moments AS (
  SELECT now.incident_id, now.arrival_id, now.arrived_at, arg_max(told.arrival_id, {{'file': told.file_number, 'arrival': told.arrival_id}}) AS told_by
  FROM parsed now JOIN parsed told ON told.incident_id = now.incident_id AND told.arrival_id <= now.arrival_id
  GROUP BY ALL
)
, states AS (
  SELECT m.*, p.withdrawn IS NOT TRUE AS holds, md5(concat_ws('|', p.file_number, {", ".join(f"coalesce('=' || p.{c}, '-')" for c in INCIDENT_COLUMNS)})) AS content
  FROM moments m JOIN parsed p ON p.arrival_id = m.told_by
), changes AS (
  SELECT *, lag(CASE WHEN holds THEN content ELSE '' END, 1, '') OVER (PARTITION BY incident_id ORDER BY arrival_id) AS before FROM states
), versions AS (
  SELECT *, lead(arrival_id) OVER w AS to_arrival_id, lead(arrived_at) OVER w AS known_until
  FROM changes WHERE before <> CASE WHEN holds THEN content ELSE '' END WINDOW w AS (PARTITION BY incident_id ORDER BY arrival_id)
)
SELECT v.incident_id, v.arrival_id, v.to_arrival_id, v.arrived_at, v.known_until, p.file_number, {", ".join(f"p.{c}" for c in INCIDENT_COLUMNS)}
FROM versions v JOIN parsed p ON p.arrival_id = v.told_by WHERE holds
"""
