import datetime as dt

import pytest
from oracle import assert_same

from breachlake.operators import accounts as acct
from breachlake.operators import logins
from breachlake.plans import account_jobs

CASES = [
    ("accounts_validate", acct.ACCOUNTS_VALIDATE_SQL),
    ("accounts_derive_logins", acct.ACCOUNTS_DERIVE_LOGINS_SQL),
    ("accounts_hash_passwords", acct.ACCOUNTS_HASH_PASSWORDS_SQL),
    ("account_rename_batch", acct.ACCOUNT_RENAME_BATCH_SQL),
    ("password_reset_batch", acct.PASSWORD_RESET_BATCH_SQL),
    ("account_delete_batch", acct.ACCOUNT_DELETE_BATCH_SQL),
    ("account_login_mismatches", acct.ACCOUNT_LOGIN_MISMATCHES_SQL),
    ("login_collisions", acct.LOGIN_COLLISIONS_SQL),
    ("signup_login_conflicts", acct.SIGNUP_LOGIN_CONFLICTS_SQL),
    ("unknown_login_requests", acct.UNKNOWN_LOGIN_REQUESTS_SQL),
    ("admin_role_escalations", acct.ADMIN_ROLE_ESCALATIONS_SQL),
    ("shared_password_digests", acct.SHARED_PASSWORD_DIGESTS_SQL),
    ("accounts_match_credentials", logins.ACCOUNTS_MATCH_CREDENTIALS_SQL),
    ("login_role_audit", logins.LOGIN_ROLE_AUDIT_SQL),
    ("failed_login_counts", logins.FAILED_LOGIN_COUNTS_SQL),
    ("failed_login_hourly", logins.FAILED_LOGIN_HOURLY_SQL),
    ("refused_attempt_bursts", logins.REFUSED_ATTEMPT_BURSTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_account_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(account_jobs, name)(spark, data_dir), data_dir, sql)


# Names, roles and passwords below are made up for the test.
SIGNUP_SCHEMA = "request_id bigint, first_name string, last_name string, role string, password string, requested_at timestamp"
ACCOUNT_SCHEMA = (
    "user_id bigint, first_name string, last_name string, role string, login string, "
    "password_hash string, created_at timestamp"
)
T0 = dt.datetime(2026, 1, 1)


def _signups(spark):
    rows = [
        (1, "Maria", "Santos", "Admin", "password1", T0),
        (2, "Marco", "Sanchez", "User", "password1", T0),
        (3, "Sam", "Lee", "User", "12345678", T0),
        (4, "Al", "Turner", "User", "longenough", T0),
        (5, "Nora", "Li", "admin", "1234567", T0),
        (6, None, "Okafor", "User", "longenough", None),
        (6, None, "Okafor", "User", "longenough", None),
        (3, "Sam", "Lee", "User", "12345678", T0),
    ]
    return spark.createDataFrame(rows, SIGNUP_SCHEMA)


def test_validation_edge_rows(spark):
    got = {r.request_id: r.errors for r in acct.accounts_validate(_signups(spark)).collect()}
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] == ["first_name"]
    assert got[5] == ["last_name", "role", "password"]
    assert got[6] == ["first_name"]


def test_login_and_digest_edge_rows(spark):
    rows = acct.accounts_hash_passwords(acct.accounts_derive_logins(_signups(spark))).collect()
    by_id = {r.request_id: r for r in rows}
    assert by_id[1].login == "sanmar" and by_id[2].login == "sanmar"
    assert by_id[3].login == "leesam"
    assert by_id[1].password_hash == "b14d501a594442a01c6859541bcb3e8164d183d32937b851835442f69d5c94e"
    assert len(by_id[1].password_hash) == 63
    abc = spark.createDataFrame([(9, "abc")], "request_id bigint, password string")
    assert acct.accounts_hash_passwords(abc).first().password_hash == (
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    )


def test_signup_batch_adds_each_valid_request_once(spark):
    base = spark.createDataFrame([(10, "Ann", "Berg", "User", "berann", "x", T0)], ACCOUNT_SCHEMA)
    out = acct.account_signup_batch(base, _signups(spark)).collect()
    assert len(out) == 1 + 3
    ids = [r.user_id for r in out]
    assert len(set(ids)) == len(ids) and min(ids) == 10
    assert all(r.created_at is not None for r in out)
    assert sorted(r.login for r in out if r.user_id != 10) == ["leesam", "sanmar", "sanmar"]


def test_batches_by_login(spark):
    base = spark.createDataFrame(
        [
            (1, "Maria", "Santos", "Admin", "sanmar", "h1", T0),
            (2, "Marco", "Sanchez", "User", "sanmar", "h1", T0),
            (3, "Sam", "Lee", "User", "leesam", "h3", T0),
        ],
        ACCOUNT_SCHEMA,
    )
    renames = spark.createDataFrame(
        [(20, "SANMAR", "Jo", "Wu", T0), (21, "sanmar", "Joan", "Wu", T0), (22, "nobody", "Xan", "Yun", T0),
         (23, "leesam", None, "Lee", T0)],
        "request_id bigint, login string, first_name string, last_name string, requested_at timestamp",
    )
    out = {r.user_id: r for r in acct.account_rename_batch(base, renames).collect()}
    assert out[1].first_name == "Joan" and out[1].login == "wujoa" and out[2].login == "wujoa"
    assert out[3].login == "leesam" and out[3].first_name == "Sam"

    resets = spark.createDataFrame(
        [(30, "leesam", "short", T0), (31, " leesam", "longenough", T0), (29, "LEESAM", "password1", T0)],
        "request_id bigint, login string, password string, requested_at timestamp",
    )
    out = {r.user_id: r for r in acct.password_reset_batch(base, resets).collect()}
    assert out[3].password_hash == "b14d501a594442a01c6859541bcb3e8164d183d32937b851835442f69d5c94e"
    assert out[1].password_hash == "h1"

    deletes = spark.createDataFrame(
        [(40, "SanMar", T0), (41, None, T0), (42, "ghost", T0)], "request_id bigint, login string, requested_at timestamp"
    )
    out = acct.account_delete_batch(base, deletes).collect()
    assert [r.user_id for r in out] == [3]


def test_login_verdicts(spark):
    base = spark.createDataFrame(
        [
            (1, "Maria", "Santos", "Admin", "sanmar", "b14d501a594442a01c6859541bcb3e8164d183d32937b851835442f69d5c94e", T0),
            (2, "Marco", "Sanchez", "User", "sanmar", "b14d501a594442a01c6859541bcb3e8164d183d32937b851835442f69d5c94e", T0),
            (3, "Sam", "Lee", "User", "leesam", "ef797c8118f02dfb649607dd5d3f8c7623048c9c063d532cc95c5ed7a898a64f", T0),
        ],
        ACCOUNT_SCHEMA,
    )
    attempts = spark.createDataFrame(
        [
            (1, "\tSANMAR ", "password1\t", T0),
            (2, "leesam", "12345678", T0),
            (3, "leesam", "wrong", T0),
            (3, "leesam", "wrong", T0),
            (4, None, "12345678", T0),
            (5, "ghost", "password1", None),
        ],
        "request_id bigint, login string, password string, attempted_at timestamp",
    )
    verdicts = {r.request_id: r.role for r in logins.login_role_audit(base, attempts).collect()}
    assert verdicts == {1: "Admin", 2: "User", 3: None, 4: None, 5: None}
    matched = sorted(r.user_id for r in logins.accounts_match_credentials(base, attempts).collect())
    assert matched == [1, 2, 3]
    counts = {r.login: (r.attempts, r.admitted, r.refused) for r in logins.failed_login_counts(base, attempts).collect()}
    assert counts["leesam"] == (2, 1, 1) and counts[None] == (1, 0, 1)
    hourly = logins.failed_login_hourly(base, attempts).collect()
    assert {(r.login, r.refused) for r in hourly} == {("leesam", 1), (None, 1)}


def test_empty_inputs(spark):
    base = spark.createDataFrame([], ACCOUNT_SCHEMA)
    signups = spark.createDataFrame([], SIGNUP_SCHEMA)
    assert acct.account_signup_batch(base, signups).count() == 0
    assert acct.login_collisions(base).count() == 0


def test_role_escalation_and_shared_digests(spark):
    base = spark.createDataFrame(
        [
            (1, "Maria", "Santos", "Admin", "sanmar", "b14d", T0),
            (2, "Marco", "Sanchez", "User", "sanmar", "b14d", T0),
            (3, "Sam", "Lee", "User", "leesam", "b14d", T0),
        ],
        ACCOUNT_SCHEMA,
    )
    esc = acct.admin_role_escalations(base).collect()
    assert [(r.user_id, r.admins) for r in esc] == [(2, 1)]
    shared = acct.shared_password_digests(base).first()
    assert (shared.accounts, shared.logins, shared.admins) == (3, 2, 1)


def test_refused_attempt_bursts_against_brute_force(spark, odd_dir):
    import datetime as _dt

    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    attempts = spark.read.parquet(f"{odd_dir}/attempts.parquet")
    got = {(r.login, r.window_start): r.refused for r in logins.refused_attempt_bursts(accounts, attempts, threshold=3).collect()}
    judged = logins.judge_attempts(accounts, logins.normalised_attempts(attempts)).collect()
    slide, width = 600, 3600
    counts = {}
    for r in judged:
        if r.role is not None or r.attempted_at is None:
            continue
        epoch = int(r.attempted_at.replace(tzinfo=_dt.timezone.utc).timestamp())
        first = (epoch // slide) * slide - width + slide
        for start in range(first, epoch + 1, slide):
            if start <= epoch < start + width:
                key = (r.login, _dt.datetime.fromtimestamp(start, _dt.timezone.utc).replace(tzinfo=None))
                counts[key] = counts.get(key, 0) + 1
    want = {k: v for k, v in counts.items() if v >= 3}
    assert got == want
