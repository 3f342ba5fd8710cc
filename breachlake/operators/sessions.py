"""Bursts of login attempts from one client address, as sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Attempts that are no more than so many microseconds apart share a session.
LONGEST_PAUSE = 30 * 60 * 1_000_000

SESSION_COLUMNS = ["client_address", "session_start", "session_end", "attempts", "refused", "logins"]


def client_sessions(placed: DataFrame) -> DataFrame:
    """One row per session of each client address: its first and last attempt, attempts, refusals and distinct logins.

    ``placed(request_id, client_address, attempted_at, login, refused)`` may hold an attempt more than once. Attempts are first counted
    in fixed half hours, none of which spans a longer pause. Only these counts are put in
    order, a few dozen for each day of an address, so a busy address gathers no more than half an hour's attempts in one task.
    """
    slot = F.floor(F.unix_micros("attempted_at") / LONGEST_PAUSE)
    placed = placed.withColumn("slot", slot)
    # Dealt once by half hour, so that copies, logins and counts meet there without being sent again.
    attempts = placed.repartition("client_address", "slot").distinct().groupBy("client_address", "slot", "login").agg(
        F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"), F.count("*").alias("attempts"), F.count_if("refused").alias("refused")
    )
    slots = placed.groupBy("client_address", "slot").agg(F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"))
    in_order = Window.partitionBy("client_address").orderBy("slot")
    begins = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > LONGEST_PAUSE, F.lit(True))
    slots = slots.withColumn("begins", F.when(begins, F.col("first")))
    slots = slots.select("client_address", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session_start"))
    per_login = attempts.join(slots, ["client_address", "slot"]).groupBy("client_address", "session_start", "login").agg(
        F.max("last").alias("last"), F.sum("attempts").alias("attempts"), F.sum("refused").alias("refused")
    )
    return per_login.groupBy("client_address", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("attempts").alias("attempts"), F.sum("refused").alias("refused"), F.count("login").alias("logins")
    )


CLIENT_SESSIONS_SQL = """
, placed AS (
  SELECT client_address, attempted_at, login, role FROM judged JOIN attempt_clients USING (request_id) WHERE client_address IS NOT NULL AND attempted_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM placed WINDOW w AS (PARTITION BY client_address ORDER BY attempted_at)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY client_address ORDER BY attempted_at) AS session FROM marked
)
SELECT client_address, min(attempted_at) AS session_start, max(attempted_at) AS session_end, count(*) AS attempts, count(*) - count(role) AS refused, count(DISTINCT login) AS logins
FROM numbered GROUP BY client_address, session
"""
