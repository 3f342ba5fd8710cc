"""Audits of login attempts against an account snapshot.

An attempt is normalised the way the login prompt read it: characters U+0000 to
U+0020 are removed from both ends of login and password, and the login is
lower-cased. It matches an account whose login equals the normalised login and
whose digest equals the digest of the normalised password. The verdict is
'Admin' if any matching account is an admin, else 'User' if any is a user, else
refused (NULL).

The snapshot is first reduced to one best role per (login, digest): a partial
aggregation whose output is never larger than the snapshot and is unique on the
join key. Attempts then join it N:1. One login can draw a large share of all
attempts (a brute-force target); adaptive execution splits that skewed join
partition, and aggregations over verdicts are partial, so no task gathers the
hot login's attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.accounts import attempt_digest, attempt_login, digest_bytes, password_digest
from breachlake.functions.text import day_utc, hour_start_utc, strip_outer_control
from breachlake.session import materialize


def normalised_attempts(attempts: DataFrame) -> DataFrame:
    """One row per distinct ``request_id``: normalised login, password digest and time.

    Repeated deliveries are equal in every column, so ``distinct`` removes them
    with a hash aggregation (partial before the shuffle); ``dropDuplicates`` on
    the id alone would need a sort-based aggregate to carry the text columns.
    """
    return attempts.select("request_id", "login", "password", "attempted_at").distinct().select(
        "request_id",
        attempt_login("login").alias("login"),
        attempt_digest("password").alias("_digest"),
        "attempted_at",
    )


def account_roles(accounts: DataFrame) -> DataFrame:
    """The best role per (login, digest): 'Admin' over 'User'; other roles admit nobody."""
    return (
        accounts.where(F.col("role").isin("Admin", "User"))
        .groupBy(F.col("login").alias("_login"), F.col("password_hash").alias("_hash"))
        .agg(
            F.when(F.max(F.col("role") == "Admin"), F.lit("Admin")).otherwise(F.lit("User")).alias("role")
        )
    )


def with_role(attempts: DataFrame, roles: DataFrame) -> DataFrame:
    """``attempts(login, _digest, ...)`` with the ``role`` they are admitted as by ``account_roles``, NULL when refused.

    Digests are compared as bytes, which are most of what such a join shuffles.
    """
    attempts = attempts.withColumn("_digest", digest_bytes("_digest"))
    roles = roles.select("_login", digest_bytes("_hash").alias("_hash"), "role")
    return attempts.join(roles, (attempts["login"] == roles["_login"]) & (attempts["_digest"] == roles["_hash"]), "left").drop("_digest", "_login", "_hash")


def judge_attempts(accounts: DataFrame, normalised: DataFrame) -> DataFrame:
    """Normalised attempts with the role they are admitted as, NULL when refused."""
    roles = account_roles(accounts)
    return normalised.join(
        roles,
        (normalised["login"] == roles["_login"]) & (normalised["_digest"] == roles["_hash"]),
        "left",
    ).select("request_id", "login", "attempted_at", "role")


def login_role_audit(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """One verdict per distinct attempt: ``request_id, login, role``."""
    return judge_attempts(accounts, normalised_attempts(attempts)).select("request_id", "login", "role")


# Attempts normalised as the login prompt does: outer U+0000-U+0020 removed, login lower-cased.
NORMALISED_ATTEMPTS_SQL = r"""
WITH norm AS (
  SELECT DISTINCT request_id,
         lower(regexp_replace(login, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS login,
         ltrim(sha256(regexp_replace(password, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '0') AS digest,
         attempted_at
  FROM attempts
),
roles AS (
  SELECT login, password_hash,
         CASE WHEN bool_or(role = 'Admin') THEN 'Admin' ELSE 'User' END AS role
  FROM accounts WHERE role IN ('Admin', 'User') GROUP BY login, password_hash
),
judged AS (
  SELECT n.request_id, n.login, n.attempted_at, r.role
  FROM norm n LEFT JOIN roles r ON n.login = r.login AND n.digest = r.password_hash
)
"""

LOGIN_ROLE_AUDIT_SQL = NORMALISED_ATTEMPTS_SQL + "SELECT request_id, login, role FROM judged"


def accounts_match_credentials(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Accounts whose login and digest some attempt's normalised credentials match.

    Attempts are reduced to their distinct (login, trimmed password) pairs
    first, a partial aggregation that collapses repeated guesses, and only the
    distinct pairs are hashed, so a password tried a million times costs one
    SHA-256.
    """
    pairs = (
        attempts.where(F.col("login").isNotNull() & F.col("password").isNotNull())
        .select(attempt_login("login").alias("_login"), strip_outer_control("password").alias("_pw"))
        .distinct()
        .select("_login", password_digest("_pw").alias("_hash"))
    )
    return accounts.join(
        pairs,
        (accounts["login"] == pairs["_login"]) & (accounts["password_hash"] == pairs["_hash"]),
        "left_semi",
    )


ACCOUNTS_MATCH_CREDENTIALS_SQL = NORMALISED_ATTEMPTS_SQL + """
SELECT * FROM accounts a
WHERE EXISTS (SELECT 1 FROM norm n WHERE n.login = a.login AND n.digest = a.password_hash)
"""


def failed_login_counts(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per normalised login: attempts, admitted and refused."""
    judged = judge_attempts(accounts, normalised_attempts(attempts))
    admitted = F.count(F.col("role"))
    return judged.groupBy("login").agg(
        F.count(F.lit(1)).alias("attempts"),
        admitted.alias("admitted"),
        (F.count(F.lit(1)) - admitted).alias("refused"),
    )


FAILED_LOGIN_COUNTS_SQL = NORMALISED_ATTEMPTS_SQL + """
SELECT login, count(*) AS attempts, count(role) AS admitted, count(*) - count(role) AS refused
FROM judged GROUP BY login
"""


def refused_by_hour(judged: DataFrame) -> DataFrame:
    """Refused attempts per (login, UTC hour of the attempt); no-time attempts left out."""
    return (
        judged.where(F.col("role").isNull() & F.col("attempted_at").isNotNull())
        .groupBy("login", hour_start_utc("attempted_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("refused"))
    )


def failed_login_hourly(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Refused attempts per normalised login and UTC hour; late attempts count in their own hour."""
    return refused_by_hour(judge_attempts(accounts, normalised_attempts(attempts)))


FAILED_LOGIN_HOURLY_SQL = NORMALISED_ATTEMPTS_SQL + """
SELECT login, date_trunc('hour', attempted_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS refused
FROM judged WHERE role IS NULL AND attempted_at IS NOT NULL
GROUP BY 1, 2
"""


def distinct_logins_attempted_approx(attempts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct normalised logins tried per UTC day (HyperLogLog++).

    ``approx_count_distinct`` merges fixed-size sketches, so a day with billions
    of attempts costs the same memory as a quiet one. The default relative
    standard deviation of 1% keeps estimates well inside 5%.
    """
    return (
        attempts.where(F.col("attempted_at").isNotNull() & F.col("login").isNotNull())
        .groupBy(day_utc("attempted_at").alias("day"))
        .agg(F.approx_count_distinct(attempt_login("login"), rsd=relative_error).alias("logins"))
    )


DISTINCT_LOGINS_ATTEMPTED_SQL = r"""
SELECT CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT lower(regexp_replace(login, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS logins
FROM attempts WHERE attempted_at IS NOT NULL AND login IS NOT NULL
GROUP BY 1
"""


def refused_attempt_bursts(
    accounts: DataFrame,
    attempts: DataFrame,
    threshold: int = 20,
    window: str = "1 hour",
    slide: str = "10 minutes",
) -> DataFrame:
    """Logins with at least ``threshold`` refused attempts in one sliding time window.

    Each refused attempt is counted in every ``window``-long window (starting
    every ``slide``, aligned to UTC epoch) that holds its ``attempted_at``;
    a grouped count per (login, window) is partial before the shuffle, so a
    login under heavy attack is pre-counted in every task. One row per
    (login, window) at or above the threshold: ``login, window_start,
    window_end, refused``.
    """
    judged = judge_attempts(accounts, normalised_attempts(attempts))
    refused = judged.where(F.col("role").isNull() & F.col("attempted_at").isNotNull())
    return (
        refused.groupBy("login", F.window("attempted_at", window, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("refused"))
        .where(F.col("refused") >= threshold)
        .select("login", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "refused")
    )


REFUSED_ATTEMPT_BURSTS_SQL = NORMALISED_ATTEMPTS_SQL + """
, refused AS (
  SELECT login, CAST(floor(epoch(attempted_at) / 600) * 600 AS BIGINT) AS slot
  FROM judged WHERE role IS NULL AND attempted_at IS NOT NULL
)
SELECT login,
       make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 3600) * 1000000) AS window_end,
       count(*) AS refused
FROM (SELECT login, unnest(generate_series(slot - 3000, slot, 600)) AS s FROM refused)
GROUP BY login, s HAVING count(*) >= 20
"""


def hostile_addresses(per_login: DataFrame, threshold: int = 20) -> DataFrame:
    """Addresses that were ``refused`` on ``threshold`` or more logins, from a row per ``client_address`` and ``login``."""
    refused = per_login.where("refused > 0 and login is not null").groupBy("client_address").agg(F.count("*").alias("refused_logins"))
    return refused.where(F.col("refused_logins") >= threshold)


def credential_stuffing_takeovers(accounts: DataFrame, attempts: DataFrame, clients: DataFrame, threshold: int = 20) -> DataFrame:
    """Logins admitted from an address whose refused attempts name ``threshold`` or more distinct logins.

    Attempts are first counted per (address, login), partially before the shuffle; only these
    counts, written once, are grouped again by address, so a busy address gathers no attempts in
    one task. Attempts without a known address are left out.
    """
    judged = judge_attempts(accounts, normalised_attempts(attempts))
    known = clients.where(F.col("client_address").isNotNull()).select("request_id", "client_address")
    admitted = F.col("role").isNotNull()
    per_login = materialize(
        judged.join(known, "request_id").groupBy("client_address", "login").agg(
            F.count_if(~admitted).alias("refused"),
            F.count_if(admitted).alias("admitted_attempts"),
            F.min(F.when(admitted, F.col("attempted_at"))).alias("first_admitted_at"),
        ),
        "logins-per-address",
    )
    return per_login.where("admitted_attempts > 0").join(hostile_addresses(per_login, threshold), "client_address").select(
        "client_address", "login", "refused_logins", "admitted_attempts", "first_admitted_at"
    )


CREDENTIAL_STUFFING_TAKEOVERS_SQL = NORMALISED_ATTEMPTS_SQL + """
, placed AS (
  SELECT j.*, c.client_address FROM judged j JOIN attempt_clients c USING (request_id) WHERE c.client_address IS NOT NULL
),
hostile AS (
  SELECT client_address, count(DISTINCT login) AS refused_logins
  FROM placed WHERE role IS NULL GROUP BY client_address HAVING count(DISTINCT login) >= 20
)
SELECT client_address, login, refused_logins, count(*) AS admitted_attempts, min(attempted_at) AS first_admitted_at
FROM placed JOIN hostile USING (client_address) WHERE role IS NOT NULL
GROUP BY client_address, login, refused_logins
"""
