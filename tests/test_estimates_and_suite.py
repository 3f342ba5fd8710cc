"""Estimates within their allowed error, the report suite, and the single-batch merge."""

import datetime as dt
import json

import pytest
from oracle import rows_of_sql

from breachlake.operators import accounts as acct
from breachlake.operators import logins, reports, sketches
from breachlake.plans import account_jobs, incident_jobs


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_organisations_per_year_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.year: r.organisations for r in sketches.organisations_per_year_approx(incident_jobs.incidents(spark, data_dir)).collect()}
    want = dict(rows_of_sql(data_dir, reports.PARSED_INCIDENTS_SQL + "SELECT year, count(DISTINCT organisation) FROM parsed GROUP BY year"))
    assert set(got) == set(want)
    for year, exact in want.items():
        assert abs(got[year] - exact) <= 0.05 * exact, (year, got[year], exact)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_distinct_logins_per_day_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    attempts = spark.read.parquet(f"{data_dir}/attempts.parquet")
    got = {r.day: r.logins for r in logins.distinct_logins_attempted_approx(attempts).collect()}
    want = dict(rows_of_sql(data_dir, logins.DISTINCT_LOGINS_ATTEMPTED_SQL))
    assert set(got) == set(want)
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact, (day, got[day], exact)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = incident_jobs.incidents(spark, data_dir)
    got = {r.attack_type: r for r in sketches.users_affected_quantiles(rows).collect()}
    values = {}
    for r in rows.select("attack_type", "number_of_users_affected").collect():
        values.setdefault(r.attack_type, [])
        if r.number_of_users_affected is not None:
            values[r.attack_type].append(r.number_of_users_affected)
    assert set(got) == set(values)
    for key, counts in values.items():
        n = len(counts)
        assert got[key].known_counts == n
        if n == 0:
            assert got[key].p50 is None and got[key].p90 is None
            continue
        for q, estimate in ((0.5, got[key].p50), (0.9, got[key].p90)):
            smaller = sum(1 for c in counts if c < estimate)
            not_larger = sum(1 for c in counts if c <= estimate)
            assert estimate in counts
            assert smaller <= (q + 0.01) * n and not_larger >= (q - 0.01) * n, (key, q, estimate)


def test_report_suite_holds_every_report(spark, sf01):
    suite = incident_jobs.breach_report_suite(spark, sf01).collect()
    rows = incident_jobs.incidents(spark, sf01)
    for name, report in reports.report_suite(rows).items():
        part = [r for r in suite if r.report == name]
        expected = report.collect()
        assert len(part) == len(expected), name
        decoded = [json.loads(r.row) for r in part]
        if part[0].position is not None:
            decoded = [d for _, d in sorted(zip([r.position for r in part], decoded))]
            assert [list(d.values()) for d in decoded] == [list(r) for r in expected], name
        else:
            assert sorted(map(str, (list(d.values()) for d in decoded))) == sorted(map(str, (list(r) for r in expected)))


def _batch_merge_by_hand(accounts, signups, renames, resets, deletes):
    """Single-batch semantics spelled out in Python: deletes, then winning renames and resets."""
    from one_at_a_time import derive, digest

    def winners(rows, ok):
        best = {}
        for r in rows:
            if ok(r):
                key = r["login"].lower()
                if key not in best or r["request_id"] > best[key]["request_id"]:
                    best[key] = r
        return best

    deleted = {r["login"].lower() for r in deletes if r["login"] is not None}
    ren = winners(renames, lambda r: r["login"] is not None and r["first_name"] is not None and r["last_name"] is not None)
    res = winners(resets, lambda r: r["login"] is not None and r["password"] is not None and len(r["password"]) >= 8)
    out = {}
    for a in accounts:
        if a["login"] in deleted:
            continue
        row = dict(a)
        if a["login"] in ren:
            w = ren[a["login"]]
            row.update(first_name=w["first_name"], last_name=w["last_name"], login=derive(w["first_name"], w["last_name"]))
        if a["login"] in res:
            row["password_hash"] = digest(res[a["login"]]["password"])
        out[a["user_id"]] = row
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_changes_merge_matches_batch_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def read(name):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")

    def rows(name):
        return [r.asDict() for r in read(name).collect()]

    got = acct.account_changes_merge(
        read("accounts"), read("signups"), read("renames"), read("resets"), read("deletes"), created_at=dt.datetime(2026, 1, 1)
    ).collect()
    want = _batch_merge_by_hand(rows("accounts"), rows("signups"), rows("renames"), rows("resets"), rows("deletes"))
    fields = ["first_name", "last_name", "role", "login", "password_hash"]
    old = {r.user_id: tuple(r[f] for f in fields) for r in got if r.user_id in want}
    assert old == {k: tuple(v[f] for f in fields) for k, v in want.items()}
    new_rows = [r for r in got if r.user_id not in want]
    valid_signups = acct.accounts_validate(read("signups")).where("size(errors) = 0").select("request_id").distinct().count()
    assert len(new_rows) == valid_signups
    assert account_jobs.account_changes_merge(spark, data_dir).count() == len(got)
