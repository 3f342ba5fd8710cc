"""Replay account requests one at a time, in request order, as a distributed job.

The account store applied each request as its own statement, so a later
request sees the logins earlier renames made. Replaying that literally is a
loop over every request. Instead, this job uses the structure of the rules:

* every request names accounts only by their current login, and all accounts
  holding a login are changed together;
* so an account's history is a path through *arrivals*: it arrives at a login
  at some moment (the snapshot, its signup, or a rename that moved it there),
  stays until the next rename or delete of that login, and picks up the last
  valid reset of that login in between.

Each arrival's next move and the last reset before that move are as-of
lookups within the login (``asof``: two-level prefix scans that split hot
logins into blocks). A rename's move leads to a new arrival at the renamed
login. Following every path to its end is pointer jumping: each round, every
arrival jumps to its successor's successor, merging the names and digest met
on the way, so paths of length n finish in about log2(n) rounds; each round is
one N:1 join, written out to cut the lineage. Finally each account takes the
end of its path: the final login and names, the last digest, or removal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.accounts import (
    derive_login,
    password_digest,
    password_ok,
    request_login_key,
    signup_valid,
)
from breachlake.operators.accounts import new_accounts, next_user_id
from breachlake.operators.asof import busy_keys, first_after, last_before
from breachlake.schema import ACCOUNT_COLUMNS
from breachlake.session import materialize

_NAMES = "struct<first_name:string,last_name:string>"


def request_events(signups: DataFrame, renames: DataFrame, resets: DataFrame, deletes: DataFrame) -> DataFrame:
    """All requests that can change anything, once per request_id, keyed by the login they act on.

    Columns: ``k`` (login), ``t`` (twice the request id, one more for an arrival), ``kind`` ('A' arrival, 'M'
    rename, 'D' delete, 'R' reset), ``target`` (login a rename moves to),
    ``names`` (names a rename sets), ``hash`` (digest a reset sets).
    Repeated deliveries are equal in every column, so one ``distinct`` over
    all events (a single shuffle, partial per task) keeps one of each.
    """
    none_s = F.lit(None).cast("string")
    none_n = F.lit(None).cast(_NAMES)
    renames_ok = renames.where(
        F.col("login").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    )
    moves = renames_ok.select(
        request_login_key().alias("k"),
        F.col("request_id").alias("t"),
        F.lit("M").alias("kind"),
        derive_login().alias("target"),
        F.struct("first_name", "last_name").cast(_NAMES).alias("names"),
        none_s.alias("hash"),
    )
    # the arrival a rename creates at its target login
    rename_arrivals = renames_ok.select(
        derive_login().alias("k"),
        F.col("request_id").alias("t"),
        F.lit("A").alias("kind"),
        none_s.alias("target"),
        F.struct("first_name", "last_name").cast(_NAMES).alias("names"),
        none_s.alias("hash"),
    )
    signup_arrivals = signups.where(signup_valid()).select(
        derive_login().alias("k"),
        F.col("request_id").alias("t"),
        F.lit("A").alias("kind"),
        none_s.alias("target"),
        none_n.alias("names"),
        none_s.alias("hash"),
    )
    removals = deletes.where(F.col("login").isNotNull()).select(
        request_login_key().alias("k"),
        F.col("request_id").alias("t"),
        F.lit("D").alias("kind"),
        none_s.alias("target"),
        none_n.alias("names"),
        none_s.alias("hash"),
    )
    new_digests = resets.where(F.col("login").isNotNull() & password_ok("password")).select(
        request_login_key().alias("k"),
        F.col("request_id").alias("t"),
        F.lit("R").alias("kind"),
        none_s.alias("target"),
        none_n.alias("names"),
        password_digest("password").alias("hash"),
    )
    events = (
        moves.unionByName(rename_arrivals)
        .unionByName(signup_arrivals)
        .unionByName(removals)
        .unionByName(new_digests)
        .distinct()
    )
    # A rename that keeps the login both leaves and arrives there; the arrival comes second.
    return events.withColumn("t", 2 * F.col("t") + (F.col("kind") == "A").cast("long"))


def login_timeline(accounts: DataFrame, events: DataFrame, start: int, end: int, width: int) -> DataFrame:
    """All events of every login, each with ``next_move``: what next empties the login, and the last valid reset before that.

    ``start`` is an id before every request (the snapshot's arrivals) and
    ``end`` one after every request (the end of every login's history).
    """
    none_s = F.lit(None).cast("string")
    none_n = F.lit(None).cast(_NAMES)
    snapshot_arrivals = accounts.select(F.col("login").alias("k")).distinct().select(
        "k", F.lit(start).cast("long").alias("t"), F.lit("A").alias("kind"), none_s.alias("target"),
        none_n.alias("names"), none_s.alias("hash"),
    )
    arrivals = events.where(F.col("kind") == "A").unionByName(snapshot_arrivals)
    ends = arrivals.select("k").distinct().select(
        "k", F.lit(end).cast("long").alias("t"), F.lit("E").alias("kind"), none_s.alias("target"),
        none_n.alias("names"), none_s.alias("hash"),
    )
    timeline = arrivals.unionByName(events.where(F.col("kind") != "A")).unionByName(ends)
    busy = busy_keys(timeline, ["k"])
    is_move = F.col("kind").isin("M", "D", "E")
    # the last valid reset before each move (or the end)
    with_reset = last_before(
        timeline, ["k"], "t",
        F.when(F.col("kind") == "R", F.struct(F.col("t").alias("rt"), F.col("hash").alias("rh"))),
        "reset_before", width, busy,
    )
    # the first move after each arrival, with the reset that precedes it
    move = F.when(
        is_move,
        F.struct(
            F.col("t").alias("mt"),
            F.col("kind").alias("mkind"),
            F.col("target").alias("mtarget"),
            F.col("reset_before").alias("mreset"),
        ),
    )
    return first_after(with_reset, ["k"], "t", move, "next_move", width, busy)


def arrival_steps(timeline: DataFrame) -> DataFrame:
    """One row per arrival: where its accounts go next and the digest they pick up on the way.

    Columns: ``k``, ``t`` (the arrival), ``until`` (the next move), ``names`` (set by the arrival, or
    NULL), ``hash`` (last valid reset before the next move, or NULL),
    ``next_k``/``next_t`` (the arrival the next rename leads to, or NULL),
    ``deleted`` (the next move is a delete).
    """
    steps = timeline.where(F.col("kind") == "A")
    reset = F.col("next_move.mreset")
    return steps.select(
        "k",
        "t",
        F.col("next_move.mt").alias("until"),
        "names",
        F.when(reset.isNotNull() & (reset.rt > F.col("t")), reset.rh).alias("hash"),
        F.when(F.col("next_move.mkind") == "M", F.col("next_move.mtarget")).alias("next_k"),
        F.when(F.col("next_move.mkind") == "M", F.col("next_move.mt") + 1).alias("next_t"),
        (F.col("next_move.mkind") == "D").alias("deleted"),
    )


def follow_paths(steps: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per arrival: the end of its path, the last names and digest met, and whether it ends deleted.

    Pointer jumping: every round each arrival takes its pointer's pointer and
    merges what lies between (later values win), until no pointer is left.
    """
    state = steps.select(
        "k", "t",
        F.col("next_k").alias("pk"), F.col("next_t").alias("pt"),
        "names", "hash",
        F.when(F.col("next_k").isNull(), F.col("k")).alias("final_k"),
        F.when(F.col("next_k").isNull(), F.col("deleted")).alias("final_deleted"),
    )
    if checkpoint:
        state = materialize(state, "replay-paths")
    while state.where(F.col("pk").isNotNull()).limit(1).count() > 0:
        ahead = state.select(
            F.col("k").alias("pk"), F.col("t").alias("pt"),
            F.col("pk").alias("_pk"), F.col("pt").alias("_pt"),
            F.col("names").alias("_names"), F.col("hash").alias("_hash"),
            F.col("final_k").alias("_final_k"), F.col("final_deleted").alias("_final_deleted"),
        )
        # Only unfinished paths are joined; finished ones have no pointer to follow.
        jumped = state.where(F.col("pk").isNotNull()).join(ahead, ["pk", "pt"], "left").select(
            "k", "t", F.col("_pk").alias("pk"), F.col("_pt").alias("pt"),
            F.coalesce("_names", "names").alias("names"), F.coalesce("_hash", "hash").alias("hash"),
            F.col("_final_k").alias("final_k"), F.col("_final_deleted").alias("final_deleted"),
        )
        state = jumped.unionByName(state.where(F.col("pk").isNull()).select(*jumped.columns))
        if checkpoint:
            state = materialize(state, "replay-paths")
    return state.select("k", "t", "names", "hash", "final_k", "final_deleted")


def request_bounds(*requests: DataFrame) -> tuple[int, int] | None:
    """The lowest and highest ``request_id`` of several tables; None without requests."""
    ids = reduce(DataFrame.unionByName, [r.select("request_id") for r in requests])
    low, high = ids.agg(F.min("request_id"), F.max("request_id")).first()
    return None if low is None else (int(low), int(high))


def request_replay_sequential(
    accounts: DataFrame,
    signups: DataFrame,
    renames: DataFrame,
    resets: DataFrame,
    deletes: DataFrame,
    created_at: dt.datetime | None = None,
    blocks: int = 4096,
) -> DataFrame:
    """The snapshot after applying every request one by one in ``request_id`` order."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start_accounts = accounts.select(*ACCOUNT_COLUMNS)
    bounds = request_bounds(signups, renames, resets, deletes)
    if bounds is None:
        return start_accounts
    low, high = bounds
    start, end = 2 * low - 1, 2 * high + 2
    width = max(1, (end - start) // blocks + 1)
    events = materialize(request_events(signups, renames, resets, deletes), "replay-events")
    paths = follow_paths(arrival_steps(login_timeline(start_accounts, events, start, end, width)))

    added = new_accounts(signups, next_user_id(accounts), low, created_at, keep_request_id="t")
    added = added.withColumn("t", 2 * F.col("t") + 1)
    existing = start_accounts.withColumn("t", F.lit(start).cast("long"))
    members = existing.unionByName(added)
    landed = members.join(paths, (members["login"] == paths["k"]) & (members["t"] == paths["t"]), "left")
    kept = landed.where(~F.coalesce(F.col("final_deleted"), F.lit(False)))
    return kept.select(
        "user_id",
        F.coalesce(F.col("names.first_name"), members["first_name"]).alias("first_name"),
        F.coalesce(F.col("names.last_name"), members["last_name"]).alias("last_name"),
        "role",
        F.coalesce(F.col("final_k"), members["login"]).alias("login"),
        F.coalesce(F.col("hash"), members["password_hash"]).alias("password_hash"),
        "created_at",
    )
