import uuid
from collections import Counter

import pytest

from breachlake.__main__ import jobs, main
from breachlake.operators.accounts import account_delete_batch
from breachlake.plans import account_jobs, incident_jobs


def test_every_plan_job_is_listed(capsys):
    names = jobs()
    assert "most_targeted_sectors" in names and "request_replay_sequential" in names
    assert "incidents" not in names and "table" not in names
    assert main(["--list"]) == 0
    assert "login_role_audit" in capsys.readouterr().out.split()


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "sectors")
    assert main(["most_targeted_sectors", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_reports_read_a_table_loaded_before(spark, sf001, tmp_path):
    name, out = f"incidents_{uuid.uuid4().hex[:8]}", str(tmp_path / "years")
    for _ in range(2):  # a second load replaces the first
        assert main(["incident_table_load", sf001, "--table", name, "--show", "0"]) == 0
    assert main(["incidents_by_year", f"table:{name}", "--out", out]) == 0
    assert Counter(spark.read.parquet(out).collect()) == Counter(incident_jobs.incidents_by_year(spark, sf001).collect())
    assert spark.table(name).count() == incident_jobs.incidents(spark, sf001).count()
    spark.sql(f"DROP TABLE {name}")


def test_one_account_batch_follows_another(spark, sf001, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "accounts")
    assert main(["account_signup_batch", sf001, "--state", state, "--show", "0"]) == 0
    assert main(["account_delete_batch", sf001, "--state", state, "--out", out]) == 0
    signed_up = account_jobs.account_signup_batch(spark, sf001)
    expected = account_delete_batch(signed_up, account_jobs.table(spark, sf001, "deletes"))
    assert sorted(r.user_id for r in spark.read.parquet(out).collect()) == sorted(r.user_id for r in expected.collect())


def test_a_job_refuses_options_it_does_not_know(sf001):
    with pytest.raises(SystemExit):
        main(["incidents_by_year", sf001, "--state", "unused"])
