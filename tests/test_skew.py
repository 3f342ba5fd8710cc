"""Results stay exact when one key holds a third of the rows and Spark splits it."""

import datetime as dt

import pytest
from one_at_a_time import replay
from oracle import assert_same

from breachlake.operators import asof, logins
from breachlake.operators.replay import request_replay_sequential

T0 = dt.datetime(2026, 1, 1)
ACCOUNT_SCHEMA = (
    "user_id bigint, first_name string, last_name string, role string, login string, "
    "password_hash string, created_at timestamp"
)


@pytest.fixture()
def forced_skew_join(spark):
    """Sort-merge joins only, and every partition over 1 KB counts as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_login_audit_with_one_login_under_attack(spark, tmp_path, forced_skew_join):
    # Made-up accounts and attempts: a third of all attempts hit one admin login.
    accounts = [(i, f"First{i}", f"Last{i}", "Admin" if i == 0 else "User", f"log{i}", f"h{i}", T0) for i in range(60)]
    attempts = []
    rid = 0
    for i in range(1200):
        rid += 1
        if i % 3 == 0:
            attempts.append((rid, " LOG0\t", f"guess{i % 7}", T0 + dt.timedelta(minutes=i)))
        else:
            attempts.append((rid, f"log{i % 60}", f"pw{i % 5}", T0 + dt.timedelta(minutes=i)))
    folder = str(tmp_path)
    spark.createDataFrame(accounts, ACCOUNT_SCHEMA).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame(attempts, "request_id bigint, login string, password string, attempted_at timestamp").write.parquet(
        f"{folder}/attempts.parquet"
    )
    acc = spark.read.parquet(f"{folder}/accounts.parquet")
    att = spark.read.parquet(f"{folder}/attempts.parquet").repartition(6)
    assert_same(logins.login_role_audit(acc, att), folder, logins.LOGIN_ROLE_AUDIT_SQL)
    assert_same(logins.failed_login_counts(acc, att), folder, logins.FAILED_LOGIN_COUNTS_SQL)
    assert_same(logins.failed_login_hourly(acc, att), folder, logins.FAILED_LOGIN_HOURLY_SQL)


@pytest.mark.parametrize("blocks", [1, 3, 50, 4096])
def test_replay_with_a_hot_login(spark, monkeypatch, blocks):
    monkeypatch.setattr(asof, "BUSY_ROWS", 10)
    # Made-up accounts and requests: most requests name one login, spread over many id blocks.
    accounts = [(i, "Hotfirst", "Hotlast", "User", "hothot", f"h{i}", T0) for i in range(20)]
    accounts += [(100 + i, f"Na{i}x", f"Sur{i}y", "User", f"sur{i}na{i}"[:6], f"g{i}", T0) for i in range(10)]
    signups, renames, resets, deletes = [], [], [], []
    rid = 1000
    for step in range(240):
        rid += 7
        kind = step % 8
        if kind in (0, 1, 2):
            resets.append((rid, "HOTHOT" if step % 2 else "hothot", f"password{step}", T0))
        elif kind == 3:
            renames.append((rid, "hothot", "Hotfirst", "Hotlast", T0))
        elif kind == 4:
            signups.append((rid, "Hotfirst", "Hotlast", "User", f"secret{step:04d}", T0))
        elif kind == 5 and step % 40 == 5:
            deletes.append((rid, "hothot", T0))
        elif kind == 6:
            renames.append((rid, f"sur{step % 10}na{step % 10}"[:6], "Hotfirst", "Hotlast", T0))
        else:
            resets.append((rid, "nobody", "password0", T0))
    acc = spark.createDataFrame(accounts, ACCOUNT_SCHEMA)
    su = spark.createDataFrame(signups, "request_id bigint, first_name string, last_name string, role string, password string, requested_at timestamp")
    rn = spark.createDataFrame(renames, "request_id bigint, login string, first_name string, last_name string, requested_at timestamp")
    rs = spark.createDataFrame(resets, "request_id bigint, login string, password string, requested_at timestamp")
    de = spark.createDataFrame(deletes, "request_id bigint, login string, requested_at timestamp")
    got = request_replay_sequential(acc, su, rn, rs, de, blocks=blocks).collect()

    def rows(df):
        return [r.asDict() for r in df.collect()]

    want = replay(rows(acc), rows(su), rows(rn), rows(rs), rows(de))
    fields = ["first_name", "last_name", "role", "login", "password_hash"]
    old_ids = {a[0] for a in accounts}
    assert {r.user_id: tuple(r[f] for f in fields) for r in got if r.user_id in old_ids} == {
        k[1]: tuple(v[f] for f in fields) for k, v in want.items() if k[0] == "old"
    }
    assert sorted(tuple(r[f] for f in fields) for r in got if r.user_id not in old_ids) == sorted(
        tuple(v[f] for f in fields) for k, v in want.items() if k[0] == "new"
    )
