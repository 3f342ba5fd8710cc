"""Account jobs: each reads the account snapshot and request tables from a data folder.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``accounts.parquet``
and the request tables ``signups``, ``renames``, ``resets``, ``deletes`` and
``attempts`` as Parquet. Jobs that produce a new snapshot write it to a new
folder under the session's shared work root (never over the snapshot being
read) and return it as read back. Given a ``state_dir``, they start from the snapshot
that the last such job left there and leave theirs, so that one batch can follow another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from breachlake.operators import accounts as acct
from breachlake.operators import change_points, history, logins, replay, suspicion, typing_slips
from breachlake.schema import ACCOUNT_COLUMNS
from breachlake.session import fresh_path
from breachlake.sources.snapshots import newest_version, next_snapshot


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def changed_accounts(spark: SparkSession, data_dir: str, change: Callable[[DataFrame], DataFrame], label: str, state_dir: str | None) -> DataFrame:
    """Write the account snapshot after ``change`` and return it as read back."""
    accounts = table(spark, data_dir, "accounts").select(*ACCOUNT_COLUMNS)
    return next_snapshot(spark, f"{state_dir.rstrip('/')}/accounts" if state_dir else fresh_path(spark, label), accounts, change)


def accounts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.accounts_validate(table(spark, data_dir, "signups"))


def accounts_derive_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.accounts_derive_logins(table(spark, data_dir, "signups"))


def accounts_hash_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.accounts_hash_passwords(table(spark, data_dir, "signups"))


def account_signup_batch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    signups = table(spark, data_dir, "signups")
    return changed_accounts(spark, data_dir, lambda accounts: acct.account_signup_batch(accounts, signups), "accounts-after-signups", state_dir)


def account_rename_batch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    renames = table(spark, data_dir, "renames")
    return changed_accounts(spark, data_dir, lambda accounts: acct.account_rename_batch(accounts, renames), "accounts-after-renames", state_dir)


def password_reset_batch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    resets = table(spark, data_dir, "resets")
    return changed_accounts(spark, data_dir, lambda accounts: acct.password_reset_batch(accounts, resets), "accounts-after-resets", state_dir)


def account_delete_batch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    deletes = table(spark, data_dir, "deletes")
    return changed_accounts(spark, data_dir, lambda accounts: acct.account_delete_batch(accounts, deletes), "accounts-after-deletes", state_dir)


def account_changes_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    requests = [table(spark, data_dir, name) for name in ("signups", "renames", "resets", "deletes")]
    return changed_accounts(spark, data_dir, lambda accounts: acct.account_changes_merge(accounts, *requests), "accounts-after-merge", state_dir)


def account_batches_in_turn(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The account table after the signup, rename, reset and delete batches, each on what the last one left.

    If a run stops between two batches, the next one with the same ``state_dir`` goes on with
    the batch that is due. Keep that folder to this job: it tells what is due by the number
    of batches done.
    """
    state_dir = state_dir or fresh_path(spark, "accounts-in-turn")
    batches = [account_signup_batch, account_rename_batch, password_reset_batch, account_delete_batch]
    newest = newest_version(spark, f"{state_dir.rstrip('/')}/accounts")
    for batch in batches[(newest[0] + 1) % len(batches) if newest else 0 :]:
        accounts = batch(spark, data_dir, state_dir)
    return accounts


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every account, with the requests that began and ended it."""
    return history.account_history(*(table(spark, data_dir, name) for name in ("accounts", "signups", "renames", "resets", "deletes")))


def credential_stuffing_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that an address got into which was refused on many others."""
    return logins.credential_stuffing_takeovers(*(table(spark, data_dir, name) for name in ("accounts", "attempts", "attempt_clients")))


def account_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely shared addresses and devices tie each login to hostile addresses."""
    return suspicion.account_risk_ranking(*(table(spark, data_dir, name) for name in ("accounts", "attempts", "attempt_clients")))


def refused_login_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each login's refused attempts lay clearly above their usual level."""
    return change_points.refused_login_change_points(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def mistyped_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which refused attempts were typing slips rather than guesses."""
    return typing_slips.mistyped_passwords(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def account_login_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.account_login_mismatches(table(spark, data_dir, "accounts"))


def login_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.login_collisions(table(spark, data_dir, "accounts"))


def signup_login_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.signup_login_conflicts(table(spark, data_dir, "accounts"), table(spark, data_dir, "signups"))


def unknown_login_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.unknown_login_requests(
        table(spark, data_dir, "accounts"),
        table(spark, data_dir, "renames"),
        table(spark, data_dir, "resets"),
        table(spark, data_dir, "deletes"),
    )


def accounts_match_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.accounts_match_credentials(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def login_role_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.login_role_audit(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def failed_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.failed_login_counts(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def failed_login_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.failed_login_hourly(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))


def distinct_logins_attempted_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.distinct_logins_attempted_approx(table(spark, data_dir, "attempts"))


def request_replay_sequential(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The snapshot after every request of every table, one at a time in request order."""
    requests = [table(spark, data_dir, name) for name in ("signups", "renames", "resets", "deletes")]
    return changed_accounts(spark, data_dir, lambda accounts: replay.request_replay_sequential(accounts, *requests), "accounts-after-replay", state_dir)


def admin_role_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.admin_role_escalations(table(spark, data_dir, "accounts"))


def shared_password_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.shared_password_digests(table(spark, data_dir, "accounts"))


def refused_attempt_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.refused_attempt_bursts(table(spark, data_dir, "accounts"), table(spark, data_dir, "attempts"))
