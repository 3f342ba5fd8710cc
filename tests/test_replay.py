import datetime as dt

import pytest
from one_at_a_time import replay
from pyspark.sql import functions as F

from breachlake.operators import asof
from breachlake.operators.replay import request_replay_sequential

T0 = dt.datetime(2026, 1, 1)
ACCOUNT_SCHEMA = (
    "user_id bigint, first_name string, last_name string, role string, login string, "
    "password_hash string, created_at timestamp"
)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _compare(spark, accounts, signups, renames, resets, deletes):
    got = request_replay_sequential(accounts, signups, renames, resets, deletes).collect()
    want = replay(_rows(accounts), _rows(signups), _rows(renames), _rows(resets), _rows(deletes))
    old_ids = {r.user_id for r in accounts.select("user_id").collect()}
    fields = ["first_name", "last_name", "role", "login", "password_hash"]
    got_old = {r.user_id: tuple(r[f] for f in fields) for r in got if r.user_id in old_ids}
    want_old = {k[1]: tuple(v[f] for f in fields) for k, v in want.items() if k[0] == "old"}
    assert got_old == want_old
    got_new = sorted(tuple(r[f] for f in fields) for r in got if r.user_id not in old_ids)
    want_new = sorted(tuple(v[f] for f in fields) for k, v in want.items() if k[0] == "new")
    assert got_new == want_new
    ids = [r.user_id for r in got]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_replay_matches_one_at_a_time(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    def read(name):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")

    _compare(spark, read("accounts"), read("signups"), read("renames"), read("resets"), read("deletes"))


def test_replay_chains_renames(spark):
    # Names and passwords are made up for the test.
    accounts = spark.createDataFrame(
        [
            (1, "Maria", "Santos", "Admin", "sanmar", "h1", T0),
            (2, "Marco", "Sanchez", "User", "sanmar", "h2", T0),
            (3, "Sam", "Lee", "User", "leesam", "h3", T0),
        ],
        ACCOUNT_SCHEMA,
    )
    signups = spark.createDataFrame(
        [(15, "Marta", "Santana", "User", "password9", T0), (15, "Marta", "Santana", "User", "password9", T0)],
        "request_id bigint, first_name string, last_name string, role string, password string, requested_at timestamp",
    )
    renames = spark.createDataFrame(
        [(10, "SANMAR", "Jo", "Wu", T0), (20, "wujo", "Kim", "Lee", T0), (30, "leekim", "Ann", "Ng", T0),
         (40, "nobody", "Xan", "Yun", T0)],
        "request_id bigint, login string, first_name string, last_name string, requested_at timestamp",
    )
    resets = spark.createDataFrame(
        [(25, "leekim", "longenough", T0), (26, "leesam", "short", T0), (35, "ngann", "password1", T0)],
        "request_id bigint, login string, password string, requested_at timestamp",
    )
    deletes = spark.createDataFrame(
        [(50, "sanmar", T0), (51, None, T0)], "request_id bigint, login string, requested_at timestamp"
    )
    _compare(spark, accounts, signups, renames, resets, deletes)
    out = {r.user_id: r for r in request_replay_sequential(accounts, signups, renames, resets, deletes).collect()}
    # accounts 1 and 2 moved sanmar -> wujo -> leekim -> ngann; account 3 stayed
    assert out[1].login == "ngann" and out[2].login == "ngann" and out[3].login == "leesam"
    assert out[1].password_hash == "b14d501a594442a01c6859541bcb3e8164d183d32937b851835442f69d5c94e"
    assert out[3].password_hash == "h3"
    assert len(out) == 3  # the signup landed on sanmar at 15 and was deleted at 50


@pytest.mark.parametrize("busy_rows,summaries", [(3, 20), (10_000, 0)])
def test_only_busy_keys_are_cut_into_blocks(spark, monkeypatch, busy_rows, summaries):
    monkeypatch.setattr(asof, "BUSY_ROWS", busy_rows)
    rows = [("busy", t, t if t % 7 == 0 else None) for t in range(200)] + [("calm", 5, 1), ("calm", 150, None)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    found = asof.last_before(df, ["k"], "t", F.col("v"), "before", 10)
    want = {("busy", t): (t - 1) // 7 * 7 if t else None for t in range(200)} | {("calm", 5): None, ("calm", 150): 1}
    assert {(r.k, r.t): r.before for r in found.collect()} == want
    cut = df.join(asof.busy_keys(df, ["k"]), "k").select(F.floor(F.col("t") / 10)).distinct().count()
    assert cut == summaries
