"""Bulk account jobs: validate, derive, hash, and apply request batches to a snapshot.

The account store used to take one prompt and send one statement per change.
Here every change is a table of requests applied to a whole snapshot with joins:

* a signup batch appends valid signups as new accounts;
* a rename, reset or delete batch finds accounts by login. Every request names
  an account by its login lower-cased (not trimmed); per login the valid
  request with the highest ``request_id`` wins, so each login gets at most one
  change and joins never multiply rows. Every request applies to the snapshot
  the batch started from, so renames do not chain within a batch.

Winners are chosen with a grouped ``max_by``, a partial aggregation that stays
cheap for a login named by very many requests. The join of the snapshot to the
winners is N:1 on the login; adaptive execution broadcasts the winners when
their measured size is small and splits skewed login partitions otherwise.
Each job returns a new snapshot; the caller writes it to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.accounts import (
    derive_login,
    password_digest,
    password_ok,
    request_login_key,
    signup_errors,
    signup_valid,
)
from breachlake.schema import ACCOUNT_COLUMNS


def accounts_validate(signups: DataFrame) -> DataFrame:
    """Every signup row with ``errors``: the rules it breaks, in rule order."""
    return signups.withColumn("errors", signup_errors())


ACCOUNTS_VALIDATE_SQL = """
SELECT *, list_filter([
    CASE WHEN first_name IS NULL OR length(first_name) < 3 THEN 'first_name' END,
    CASE WHEN last_name IS NULL OR length(last_name) < 3 THEN 'last_name' END,
    CASE WHEN role IS NULL OR role NOT IN ('Admin', 'User') THEN 'role' END,
    CASE WHEN password IS NULL OR length(password) < 8 THEN 'password' END], lambda x: x IS NOT NULL) AS errors
FROM signups
"""


def accounts_derive_logins(signups: DataFrame) -> DataFrame:
    """Every signup row with its derived ``login``; collisions are allowed."""
    return signups.withColumn("login", derive_login())


ACCOUNTS_DERIVE_LOGINS_SQL = """
SELECT *, lower(substr(last_name, 1, 3) || substr(first_name, 1, 3)) AS login FROM signups
"""


def accounts_hash_passwords(signups: DataFrame) -> DataFrame:
    """Every signup row with its plain password replaced by the compatibility digest."""
    columns = [c for c in signups.columns if c != "password"]
    return signups.select(*columns, password_digest("password").alias("password_hash"))


ACCOUNTS_HASH_PASSWORDS_SQL = """
SELECT * EXCLUDE (password), ltrim(sha256(password), '0') AS password_hash FROM signups
"""


def new_accounts(
    signups: DataFrame,
    first_user_id: int,
    first_request_id: int,
    created_at: dt.datetime,
    keep_request_id: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Accounts for the valid signups, one per distinct ``request_id``.

    ``user_id`` is ``first_user_id + (request_id - first_request_id)``: request
    ids never repeat, so new ids are unique, and they start above the snapshot's
    largest id. ``created_at`` is the request time, or ``created_at`` when the
    request carries none. ``keep_request_id`` names an extra column that keeps
    the request id. ``dedupe=False`` skips removing repeated deliveries, for
    callers (streams) that already did.
    """
    valid = signups.where(signup_valid()).select(
        "request_id", "first_name", "last_name", "role", "password", "requested_at"
    )
    if dedupe:
        # repeated deliveries are equal in every column
        valid = valid.distinct()
    extra = [F.col("request_id").alias(keep_request_id)] if keep_request_id else []
    return valid.select(
        (F.lit(first_user_id) + (F.col("request_id") - F.lit(first_request_id))).cast("bigint").alias("user_id"),
        "first_name",
        "last_name",
        "role",
        derive_login().alias("login"),
        password_digest("password").alias("password_hash"),
        F.coalesce(F.col("requested_at"), F.lit(created_at).cast("timestamp")).alias("created_at"),
        *extra,
    )


def next_user_id(accounts: DataFrame) -> int:
    """One more than the largest ``user_id`` of a snapshot (1 for an empty one)."""
    top = accounts.agg(F.max("user_id")).first()[0]
    return 1 if top is None else int(top) + 1


def first_request_id(requests: DataFrame) -> int:
    low = requests.agg(F.min("request_id")).first()[0]
    return 0 if low is None else int(low)


def account_signup_batch(
    accounts: DataFrame, signups: DataFrame, created_at: dt.datetime | None = None
) -> DataFrame:
    """The snapshot plus one new account per distinct valid signup request."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    added = new_accounts(signups, next_user_id(accounts), first_request_id(signups), created_at)
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(added)


def _rename_winners(renames: DataFrame) -> DataFrame:
    applies = F.col("login").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    return (
        renames.where(applies)
        .groupBy(request_login_key().alias("_key"))
        .agg(
            F.max_by(F.struct("first_name", "last_name"), "request_id").alias("_new"),
        )
        .select("_key", F.col("_new.first_name").alias("_first"), F.col("_new.last_name").alias("_last"))
    )


def _reset_winners(resets: DataFrame) -> DataFrame:
    valid = F.col("login").isNotNull() & password_ok("password")
    return (
        resets.where(valid)
        .groupBy(request_login_key().alias("_key"))
        .agg(F.max_by("password", "request_id").alias("_password"))
        .select("_key", password_digest("_password").alias("_hash"))
    )


def _delete_keys(deletes: DataFrame) -> DataFrame:
    return (
        deletes.where(F.col("login").isNotNull())
        .select(request_login_key().alias("_key"))
        .distinct()
    )


def _apply_renames(accounts: DataFrame, winners: DataFrame) -> DataFrame:
    joined = accounts.join(winners, accounts["login"] == winners["_key"], "left")
    hit = F.col("_key").isNotNull()
    return joined.select(
        "user_id",
        F.when(hit, F.col("_first")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(hit, F.col("_last")).otherwise(F.col("last_name")).alias("last_name"),
        "role",
        F.when(hit, derive_login("_first", "_last")).otherwise(F.col("login")).alias("login"),
        "password_hash",
        "created_at",
        # keep the login the batch matched on, for later steps of a merge
        F.col("login").alias("_old_login"),
    )


def account_rename_batch(accounts: DataFrame, renames: DataFrame) -> DataFrame:
    """Accounts renamed by the winning rename of their login; others unchanged."""
    return _apply_renames(accounts.select(*ACCOUNT_COLUMNS), _rename_winners(renames)).select(*ACCOUNT_COLUMNS)


ACCOUNT_RENAME_BATCH_SQL = """
WITH winners AS (
  SELECT lower(login) AS k, arg_max(first_name, request_id) AS nf, arg_max(last_name, request_id) AS nl
  FROM renames WHERE login IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  GROUP BY lower(login)
)
SELECT a.user_id,
       CASE WHEN w.k IS NULL THEN a.first_name ELSE w.nf END AS first_name,
       CASE WHEN w.k IS NULL THEN a.last_name ELSE w.nl END AS last_name,
       a.role,
       CASE WHEN w.k IS NULL THEN a.login ELSE lower(substr(w.nl, 1, 3) || substr(w.nf, 1, 3)) END AS login,
       a.password_hash, a.created_at
FROM accounts a LEFT JOIN winners w ON a.login = w.k
"""


def _apply_resets(accounts: DataFrame, winners: DataFrame, on: str = "login") -> DataFrame:
    joined = accounts.join(winners, accounts[on] == winners["_key"], "left")
    columns = [c for c in accounts.columns if c != "password_hash"]
    out = joined.select(*columns, F.coalesce(F.col("_hash"), F.col("password_hash")).alias("password_hash"))
    return out


def password_reset_batch(accounts: DataFrame, resets: DataFrame) -> DataFrame:
    """Accounts whose login has a winning valid reset get its digest; others unchanged."""
    return _apply_resets(accounts.select(*ACCOUNT_COLUMNS), _reset_winners(resets)).select(*ACCOUNT_COLUMNS)


PASSWORD_RESET_BATCH_SQL = """
WITH winners AS (
  SELECT lower(login) AS k, arg_max(password, request_id) AS pw
  FROM resets WHERE login IS NOT NULL AND password IS NOT NULL AND length(password) >= 8
  GROUP BY lower(login)
)
SELECT a.user_id, a.first_name, a.last_name, a.role, a.login,
       coalesce(ltrim(sha256(w.pw), '0'), a.password_hash) AS password_hash, a.created_at
FROM accounts a LEFT JOIN winners w ON a.login = w.k
"""


def account_delete_batch(accounts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Accounts left after removing every account whose login a delete request names."""
    keys = _delete_keys(deletes)
    return accounts.select(*ACCOUNT_COLUMNS).join(keys, F.col("login") == keys["_key"], "left_anti")


ACCOUNT_DELETE_BATCH_SQL = """
SELECT * FROM accounts
WHERE login NOT IN (SELECT lower(login) FROM deletes WHERE login IS NOT NULL)
"""


def account_changes_merge(
    accounts: DataFrame,
    signups: DataFrame | None,
    renames: DataFrame,
    resets: DataFrame,
    deletes: DataFrame,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Apply one batch of signups, renames, resets and deletes as a single merge.

    All requests look at the starting snapshot. An account whose starting login
    is named by a delete is removed, whatever else the batch says about it.
    Otherwise the winning rename and the winning reset of its starting login
    both apply. Valid signups are appended as new accounts; the batch's
    renames, resets and deletes do not touch them.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = accounts.select(*ACCOUNT_COLUMNS)
    kept = start.join(_delete_keys(deletes), F.col("login") == F.col("_key"), "left_anti")
    renamed = _apply_renames(kept, _rename_winners(renames))
    reset = _apply_resets(renamed, _reset_winners(resets), on="_old_login").select(*ACCOUNT_COLUMNS)
    if signups is None:
        return reset
    added = new_accounts(signups, next_user_id(accounts), first_request_id(signups), created_at)
    return reset.unionByName(added)


def account_login_mismatches(accounts: DataFrame) -> DataFrame:
    """Accounts whose stored login differs from the one their names derive (or cannot derive)."""
    expected = derive_login()
    return accounts.select("user_id", "login", expected.alias("expected_login")).where(
        F.col("expected_login").isNull() | (F.col("expected_login") != F.col("login"))
    )


ACCOUNT_LOGIN_MISMATCHES_SQL = """
SELECT user_id, login, expected_login FROM (
  SELECT user_id, login, lower(substr(last_name, 1, 3) || substr(first_name, 1, 3)) AS expected_login
  FROM accounts
) WHERE expected_login IS NULL OR expected_login <> login
"""


def login_collisions(accounts: DataFrame) -> DataFrame:
    """Logins held by two or more accounts, with admins and distinct digests among them."""
    return (
        accounts.groupBy("login")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count(F.when(F.col("role") == "Admin", F.lit(1))).alias("admins"),
            F.countDistinct("password_hash").alias("distinct_hashes"),
        )
        .where(F.col("accounts") >= 2)
    )


LOGIN_COLLISIONS_SQL = """
SELECT login, count(*) AS accounts, count(*) FILTER (WHERE role = 'Admin') AS admins,
       count(DISTINCT password_hash) AS distinct_hashes
FROM accounts GROUP BY login HAVING count(*) >= 2
"""


def signup_login_conflicts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Valid signups whose derived login some account already holds, with how many do."""
    held = accounts.groupBy("login").agg(F.count(F.lit(1)).alias("existing_accounts"))
    wanted = signups.where(signup_valid()).select("request_id", derive_login().alias("login")).distinct()
    return wanted.join(held, "login", "inner").select("request_id", "login", "existing_accounts")


SIGNUP_LOGIN_CONFLICTS_SQL = """
WITH wanted AS (
  SELECT DISTINCT request_id, lower(substr(last_name, 1, 3) || substr(first_name, 1, 3)) AS login
  FROM signups
  WHERE length(first_name) >= 3 AND length(last_name) >= 3 AND role IN ('Admin', 'User')
    AND length(password) >= 8
)
SELECT w.request_id, w.login, count(*) AS existing_accounts
FROM wanted w JOIN accounts a ON a.login = w.login
GROUP BY w.request_id, w.login
"""


def unknown_login_requests(
    accounts: DataFrame, renames: DataFrame, resets: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Rename, reset and delete requests whose lower-cased login no account holds."""
    requests = (
        renames.select(F.lit("renames").alias("request_table"), "request_id", "login")
        .unionByName(resets.select(F.lit("resets").alias("request_table"), "request_id", "login"))
        .unionByName(deletes.select(F.lit("deletes").alias("request_table"), "request_id", "login"))
        .distinct()
    )
    held = accounts.select(F.col("login").alias("_held")).distinct()
    return requests.join(held, request_login_key() == F.col("_held"), "left_anti")


UNKNOWN_LOGIN_REQUESTS_SQL = """
WITH requests AS (
  SELECT DISTINCT 'renames' AS request_table, request_id, login FROM renames
  UNION ALL SELECT DISTINCT 'resets', request_id, login FROM resets
  UNION ALL SELECT DISTINCT 'deletes', request_id, login FROM deletes
)
SELECT * FROM requests r
WHERE r.login IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.login = lower(r.login))
"""


def admin_role_escalations(accounts: DataFrame) -> DataFrame:
    """Non-admin accounts that a login check would admit as Admin.

    The login check answers Admin when any account with the supplied login and
    digest is an admin. A user account sharing both login and digest with an
    admin account (same derived login, same password) is therefore admitted as
    Admin. One row per such account: ``user_id, login, role``, and ``admins``,
    the number of admin accounts it shares login and digest with.
    """
    admins = (
        accounts.where(F.col("role") == "Admin")
        .groupBy(F.col("login").alias("_login"), F.col("password_hash").alias("_hash"))
        .agg(F.count(F.lit(1)).alias("admins"))
    )
    others = accounts.where(F.col("role").isNull() | (F.col("role") != "Admin"))
    return others.join(
        admins, (others["login"] == admins["_login"]) & (others["password_hash"] == admins["_hash"]), "inner"
    ).select("user_id", "login", "role", "admins")


ADMIN_ROLE_ESCALATIONS_SQL = """
SELECT u.user_id, u.login, u.role, count(*) AS admins
FROM accounts u JOIN accounts a
  ON a.role = 'Admin' AND a.login = u.login AND a.password_hash = u.password_hash
WHERE u.role IS NULL OR u.role <> 'Admin'
GROUP BY u.user_id, u.login, u.role
"""


def shared_password_digests(accounts: DataFrame) -> DataFrame:
    """Digests held by two or more accounts: reused or common passwords.

    The digest is unsalted, so equal passwords give equal digests. One row per
    such digest with ``accounts``, ``logins`` (distinct logins among them) and
    ``admins``.
    """
    return (
        accounts.groupBy("password_hash")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.countDistinct("login").alias("logins"),
            F.count(F.when(F.col("role") == "Admin", F.lit(1))).alias("admins"),
        )
        .where(F.col("accounts") >= 2)
    )


SHARED_PASSWORD_DIGESTS_SQL = """
SELECT password_hash, count(*) AS accounts, count(DISTINCT login) AS logins,
       count(*) FILTER (WHERE role = 'Admin') AS admins
FROM accounts GROUP BY password_hash HAVING count(*) >= 2
"""
