"""The audit trail of the account store: every version of every account.

An account's history is its path through the logins it held (see ``replay``). Here the
whole path is listed instead of its end: the stays that an account reaches are found by
doubling the length of the hops, so long chains of renames take few rounds. Within a stay
the account gets the resets of that login. What changes nothing is then left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.operators.accounts import new_accounts
from breachlake.operators.asof import busy_keys, first_after, last_before
from breachlake.operators.replay import arrival_steps, login_timeline, request_bounds, request_events
from breachlake.session import materialize

ACCOUNT = ["source", "account_id"]


def later_stays(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """For each of ``starts`` a row per later arrival (``k``, ``t``) that renames lead it to."""
    stays = starts.withColumn("later", F.lit(False))
    hops = materialize(steps.where("next_k is not null").select("k", "t", "next_k", "next_t"), "history-hops")
    while not hops.isEmpty():
        further = stays.join(hops, ["k", "t"]).withColumns({"k": F.col("next_k"), "t": F.col("next_t"), "later": F.lit(True)}).select(*stays.columns)
        stays = materialize(stays.unionByName(further), "history-stays")
        onward = hops.select(F.col("k").alias("next_k"), F.col("t").alias("next_t"), F.col("next_k").alias("k2"), F.col("next_t").alias("t2"))
        hops = materialize(hops.join(onward, ["next_k", "next_t"]).select("k", "t", F.col("k2").alias("next_k"), F.col("t2").alias("next_t")), "history-hops")
    return stays.where("later").drop("later")


def account_history(accounts: DataFrame, signups: DataFrame, renames: DataFrame, resets: DataFrame, deletes: DataFrame, blocks: int = 4096) -> DataFrame:
    """One row per version of an account, when requests apply one at a time in ``request_id`` order.

    ``source`` and ``account_id`` name the account: a ``user_id`` of ``accounts``, or the
    request that signed it up. ``from_request_id`` began the version (null for the
    snapshot's own), ``to_request_id`` ended it (null for a current one).
    """
    low, high = request_bounds(signups, renames, resets, deletes) or (0, 0)
    start, end = 2 * low - 1, 2 * high + 2
    width = max(1, (end - start) // blocks + 1)
    events = materialize(request_events(signups, renames, resets, deletes), "history-events")
    timeline = materialize(login_timeline(accounts, events, start, end, width), "history-timeline")
    steps = arrival_steps(timeline).drop("hash")

    own = F.struct("first_name", "last_name", "role", "password_hash").alias("own")
    held = accounts.select(F.lit("accounts").alias("source"), F.col("user_id").alias("account_id"), F.col("login").alias("k"), F.lit(start).cast("long").alias("t"), own)
    # With both offsets 0, the id of a new account is that of its request.
    added = new_accounts(signups, 0, 0, dt.datetime(1970, 1, 1)).select(
        F.lit("signups").alias("source"), F.col("user_id").alias("account_id"), F.col("login").alias("k"), (2 * F.col("user_id") + 1).alias("t"), own
    )
    starts = held.unionByName(added)
    # Of an account's own values only the role outlasts a rename here, so the others stay out of the rounds.
    later = later_stays(starts.select(*ACCOUNT, "k", "t", "own.role"), steps)
    unset = F.lit(None).cast("string")
    later = later.withColumn("own", F.struct(unset.alias("first_name"), unset.alias("last_name"), "role", unset.alias("password_hash"))).drop("role")
    stays = starts.unionByName(later).join(steps.drop("next_k", "next_t"), ["k", "t"], "left")
    first = F.col("names").isNull()  # only renames bring names
    state = [F.when(first, F.col(f"own.{c}")).otherwise(F.col(f"names.{c}")).alias(c) for c in ("first_name", "last_name")]
    state += [F.col("own.role").alias("role"), F.col("k").alias("login")]
    stays = materialize(stays.select(*ACCOUNT, "t", "until", "deleted", *state, F.when(first, F.col("own.password_hash")).alias("password_hash")), "history-visits")

    given = timeline.where("kind = 'R'").select(F.col("k").alias("login"), F.col("next_move.mt").alias("until"), F.col("t").alias("reset_at"), F.col("hash").alias("password_hash"))
    reset = stays.drop("password_hash").join(given, ["login", "until"]).where("reset_at > t").withColumn("t", F.col("reset_at"))
    removed = stays.where("deleted").withColumn("t", F.col("until")).withColumn("password_hash", F.lit(None).cast("string"))
    values = ["first_name", "last_name", "role", "login", "password_hash"]
    rows = [part.select(*ACCOUNT, "t", *values, F.lit(gone).alias("gone")) for part, gone in ((stays, False), (reset, False), (removed, True))]
    changes = materialize(rows[0].unionByName(rows[1]).unionByName(rows[2]), "history-changes")

    busy = busy_keys(changes, ACCOUNT)
    changes = last_before(changes, ACCOUNT, "t", F.col("password_hash"), "earlier_hash", width, busy)
    changes = materialize(changes.withColumn("password_hash", F.coalesce("password_hash", "earlier_hash")).drop("earlier_hash"), "history-changes")
    now = F.struct(*values, "gone")
    changes = last_before(changes, ACCOUNT, "t", now, "before", width, busy)
    changes = materialize(changes.where(~now.eqNullSafe(F.col("before"))).drop("before"), "history-changes")
    versions = first_after(changes, ACCOUNT, "t", F.col("t"), "next_t", width, busy).where("not gone")
    return versions.select(
        *ACCOUNT,
        F.when(F.col("t") != start, F.shiftright("t", 1)).alias("from_request_id"),
        F.shiftright("next_t", 1).alias("to_request_id"),
        *values,
    )
