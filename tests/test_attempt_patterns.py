"""Typing slips, raised refusal levels, and sessions of client addresses."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from breachlake.functions.accounts import password_digest
from breachlake.operators import change_points, logins, sessions, typing_slips
from breachlake.plans import account_jobs, stream_jobs
from breachlake.streaming import accounts as streams


def one_slip(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        differ = [k for k in range(len(a)) if a[k] != b[k]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def slipped(text: str, rng: random.Random) -> str:
    k = rng.randrange(len(text))
    return rng.choice([text[:k] + text[k + 1 :], text[:k] + "é" + text[k:], text[:k] + "x" + text[k + 1 :], text[:k] + text[k : k + 2][::-1] + text[k + 2 :]])


def test_slips_meet_by_their_halves(spark):
    """Made-up passwords, some of one character, some with letters outside ASCII, one very long."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé😀", k=rng.randrange(1, 9))) for _ in range(300)] + ["long" * 5000]
    pairs = [(w, slipped(w, rng)) for w in words] + [(w, slipped(slipped(w, rng) or "a", rng)) for w in words] + [(w, rng.choice(words)) for w in words] + [("ab", "ba"), ("a", ""), ("abcd", "badc")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", typing_slips.is_one_slip(F.col("a"), F.col("b")).alias("slip"), F.arrays_overlap(typing_slips._halves(F.col("a")), typing_slips._halves(F.col("b"))).alias("meet")
    )
    for r in rows.collect():
        assert r.slip == one_slip(r.a, r.b), (r.a[:20], r.b[:20])
        assert r.meet or not r.slip, (r.a[:20], r.b[:20])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mistyped_passwords_by_comparing_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(logins.NORMALISED_ATTEMPTS_SQL + r"""
        SELECT DISTINCT request_id, j.login, role IS NOT NULL, regexp_replace(password, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FROM judged j JOIN attempts USING (request_id) WHERE password IS NOT NULL AND j.login IN (SELECT login FROM accounts)""").fetchall()
    right = defaultdict(set)
    for _, login, admitted, password in rows:
        if admitted:
            right[login].add(password)
    expected = {(i, login, any(one_slip(password, r) for r in right[login]) if right[login] else None) for i, login, admitted, password in rows if not admitted}
    found = [tuple(r) for r in account_jobs.mistyped_passwords(spark, data_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected and {True, False} <= {m for *_, m in expected}


def test_login_without_an_admitted_attempt(spark):
    """Accounts and passwords are made up."""
    accounts = spark.createDataFrame([("ab", "User", "x"), ("cd", "User", "x")], "login string, role string, password_hash string")
    attempts = spark.createDataFrame([(1, "AB ", "guess", None), (1, "AB ", "guess", None), (2, "cd", None, None), (3, "nobody", "guess", None)], "request_id long, login string, password string, attempted_at timestamp")
    assert [tuple(r) for r in typing_slips.mistyped_passwords(accounts, attempts).collect()] == [(1, "ab", None)]


def test_repeated_ids_of_mistyped_passwords(spark):
    """Accounts and passwords are made up. Copies count once; other passwords under the same id are attempts of their own."""
    digest = spark.range(1).select(password_digest(F.lit("secret"))).first()[0]
    accounts = spark.createDataFrame([("ab", "User", digest), ("ab", "Guest", "x"), ("cd", "Guest", digest)], "login string, role string, password_hash string")
    tried = [(1, "ab", "secret"), (2, "ab", "secrte"), (2, "AB", " secrte "), (2, "ab", "secre"), (2, "ab", "other"), (3, "ab", ""), (4, "cd", "secret"), (5, None, "secret"), (6, "ef", "secret")]
    attempts = spark.createDataFrame(tried * 2, "request_id long, login string, password string")
    found = typing_slips.mistyped_passwords(accounts, attempts)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(2, "ab", True), (2, "ab", True), (2, "ab", False), (3, "ab", False), (4, "cd", None)]))


def test_attempts_meet_their_verdicts_as_they_were_read(spark, sf001):
    """Only passwords are looked up among the accounts, so attempts are not sent there and back first."""
    found = account_jobs.mistyped_passwords(spark, sf001)
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_refusals_at_random_times_raise_few_alarms(spark, sf01):
    daily = change_points.refused_per_day(account_jobs.table(spark, sf01, "accounts"), account_jobs.table(spark, sf01, "attempts")).toPandas()
    rng = np.random.default_rng(5)
    one_by_one = daily.loc[daily.index.repeat(daily.refused), ["login", "day"]]
    logins_held = account_jobs.table(spark, sf01, "accounts").select("login").distinct().count()
    for _ in range(2):
        shuffled = one_by_one.assign(day=rng.permutation(one_by_one.day.to_numpy())).groupby(["login", "day"]).size().reset_index(name="refused")
        assert change_points.change_points(spark.createDataFrame(shuffled)).select("login").distinct().count() <= 0.005 * logins_held


def test_a_slow_attack_is_found(spark, sf01):
    """Refusals are made up for some logins, evenly over seven days: 30, or twice what the login has in any seven days."""
    daily = change_points.refused_per_day(account_jobs.table(spark, sf01, "accounts"), account_jobs.table(spark, sf01, "attempts")).toPandas()
    days = np.array(sorted(daily.day.unique()))
    totals = daily.groupby("login").refused.sum().sort_values(ascending=False)
    for login in [*totals.index[:3], *totals.index[[50, 500, -1]]]:
        own = daily[daily.login == login].set_index("day").refused.reindex(days, fill_value=0)
        extra = max(30, 2 * int(own.rolling(7).sum().max()))
        for start in (40, len(days) - 60):
            added = own.copy()
            added.iloc[start : start + 7] += [extra // 7 + (k < extra % 7) for k in range(7)]
            everyone = daily.groupby("day").refused.sum().reindex(days).to_numpy(float) - own.to_numpy() + added.to_numpy()
            held = np.flatnonzero(added.to_numpy())
            periods = change_points.raised_periods(held, added.to_numpy()[held], everyone)
            assert any(min(last, start + 6) - max(first, start) + 1 >= 5 for first, last, *_ in periods), (login, start, periods)
            assert all(a[1] < b[0] for a, b in zip(periods, periods[1:]))
            assert all(refused == added.iloc[first : last + 1].sum() and refused > usual for first, last, refused, usual in periods)


def test_refusals_without_accounts(spark):
    assert change_points.change_points(spark.createDataFrame([], "login string, day date, refused long")).collect() == []


def test_sessions_join_as_late_attempts_arrive(spark, sf001, tmp_path):
    """Rows of both streams come in several runs, out of order and partly twice; every run resumes from saved progress."""
    data, state = tmp_path / "data", str(tmp_path / "state")
    accounts, attempts, clients = (account_jobs.table(spark, sf001, name) for name in ("accounts", "attempts", "attempt_clients"))
    accounts.write.parquet(f"{data}/accounts.parquet")
    for turn, (tried, logged) in enumerate([(2, 0), (0, 2), (1, 1), (2, None)]):
        attempts.where(f"request_id % 3 = {tried}").write.mode("append").parquet(f"{data}/attempts.parquet")
        clients.where("false" if logged is None else f"request_id % 3 = {logged}").write.mode("append").parquet(f"{data}/attempt_clients.parquet")
        found = stream_jobs.attack_sessions_stream(spark, str(data), state)
        if turn == 0:
            assert found.count() == 0
    assert_same(found, sf001, logins.NORMALISED_ATTEMPTS_SQL + sessions.CLIENT_SESSIONS_SQL)


def test_sessions_hold_no_arrived_rows_in_memory(spark, sf001, tmp_path):
    """What waits for its other half lies in stored tables, so memory doesn't grow with all that ever arrived."""
    attempts, clients = (stream_jobs.table_stream(spark, sf001, name) for name in ("attempts", "attempt_clients"))
    roles = streams.frozen_roles(account_jobs.table(spark, sf001, "accounts"))
    query = streams.attack_sessions_stream(attempts, clients, roles, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and list(query.lastProgress["stateOperators"]) == []
    assert_same(streams.latest_sessions(spark, str(tmp_path / "out")), sf001, logins.NORMALISED_ATTEMPTS_SQL + sessions.CLIENT_SESSIONS_SQL)


def test_what_arrives_together_is_kept_once(spark, sf001, tmp_path):
    """Attempts whose log row came with them need no second table, and no log row is left of them."""
    attempts, clients = (stream_jobs.table_stream(spark, sf001, name) for name in ("attempts", "attempt_clients"))
    roles = streams.frozen_roles(account_jobs.table(spark, sf001, "accounts"))
    streams.attack_sessions_stream(attempts, clients, roles, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    kept = spark.read.parquet(str(tmp_path / "out-arrived"))
    assert kept.where("attempted_at is null").join(kept.where("attempted_at is not null"), "request_id").isEmpty()
    assert not (tmp_path / "out-attempts").exists()


def test_attempts_beside_their_address(spark):
    """Made-up rows: repeated ids, an id with two addresses, rows without an id, and rows whose other half is missing."""
    schema = "request_id long, login string, attempted_at timestamp, refused boolean, client_address string"
    noon, later = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 1, 13)
    tried = [(1, "ab", noon, True, None), (1, "ab", noon, True, None), (2, None, noon, False, None), (2, "cd", later, True, None), (3, "ef", noon, True, None), (None, "gh", noon, True, None)]
    logged = [(i, None, None, None, address) for i, address in [(1, "x"), (2, "x"), (2, "y"), (4, ""), (None, "z")]]
    found = {tuple(r) for r in streams.beside_their_address(spark.createDataFrame(tried + logged, schema)).collect()}
    assert found == {(1, "ab", noon, True, "x"), (3, "ef", noon, True, None), (4, None, None, None, ""), *((2, *rest, a) for rest in ((None, noon, False), ("cd", later, True)) for a in "xy")}
