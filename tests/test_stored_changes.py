"""Account history, account batches in turn, merged incident files, and the reports added with them."""

from collections import Counter

import pytest
from one_at_a_time import history
from oracle import assert_same

from breachlake.operators import accounts as acct
from breachlake.operators import incident_files, logins, summaries
from breachlake.operators.history import account_history
from breachlake.plans import account_jobs, incident_jobs
from breachlake.schema import INCIDENT_COLUMNS

REQUESTS = ("signups", "renames", "resets", "deletes")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_matches_one_at_a_time(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = [account_jobs.table(spark, data_dir, name) for name in ("accounts", *REQUESTS)]
    expected = history(*([r.asDict() for r in t.collect()] for t in tables))
    assert Counter(tuple(r) for r in account_jobs.account_history(spark, data_dir).collect()) == Counter(expected)


def test_history_of_chained_renames_and_requests_without_effect(spark):
    # Names and passwords are made up for the test.
    accounts = spark.sql("select 1L user_id, 'Maria' first_name, 'Santos' last_name, 'User' role, 'sanmar' login, 'h1' password_hash, timestamp'2026-01-01' created_at")
    signups = spark.createDataFrame([(15, "Marta", "Santana", "User", "password9", None)] * 2, "request_id long, first_name string, last_name string, role string, password string, requested_at timestamp")
    renames = spark.createDataFrame(
        [(10, "sanmar", "Maria", "Santos"), (20, "SANMAR", "Jo", "Wu"), (30, "wujo", "Kim", "Lee"), (40, "leekim", "Ann", "Ng"), (50, "ngann", "Maria", "Santos")],
        "request_id long, login string, first_name string, last_name string",
    )
    resets = spark.createDataFrame([(25, "wujo", "longenough"), (26, "wujo", "longenough"), (27, "wujo", "short"), (5, "sanmar", "password1")], "request_id long, login string, password string")
    deletes = spark.createDataFrame([(60, "sanmar")], "request_id long, login string")
    tables = [accounts, signups, renames, resets, deletes]
    expected = history(*([r.asDict() for r in t.collect()] for t in tables))
    assert len(expected) == 13
    assert Counter(tuple(r) for r in account_history(*tables).collect()) == Counter(expected)
    untouched = account_history(accounts, *(t.limit(0) for t in tables[1:])).collect()
    assert [tuple(r)[:4] for r in untouched] == [("accounts", 1, None, None)]


def test_batches_in_turn_build_on_each_other_and_resume(spark, sf001, tmp_path):
    tables = {name: account_jobs.table(spark, sf001, name) for name in ("accounts", *REQUESTS)}
    expected = acct.account_signup_batch(tables["accounts"], tables["signups"])
    expected = acct.account_rename_batch(expected, tables["renames"])
    expected = acct.password_reset_batch(expected, tables["resets"])
    expected = Counter(acct.account_delete_batch(expected, tables["deletes"]).drop("created_at").collect())
    assert Counter(account_jobs.account_batches_in_turn(spark, sf001).drop("created_at").collect()) == expected

    state = str(tmp_path)
    account_jobs.account_signup_batch(spark, sf001, state)
    account_jobs.account_rename_batch(spark, sf001, state)  # stopped here
    assert Counter(account_jobs.account_batches_in_turn(spark, sf001, state).drop("created_at").collect()) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_new_reports_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(incident_jobs.breach_condition_patterns(spark, data_dir), data_dir, summaries.BREACH_CONDITION_PATTERNS_SQL)
    assert_same(account_jobs.credential_stuffing_takeovers(spark, data_dir), data_dir, logins.CREDENTIAL_STUFFING_TAKEOVERS_SQL)
    assert_same(incident_jobs.incident_files_merge(spark, data_dir), data_dir, incident_files.INCIDENT_FILES_MERGE_SQL)
    assert_same(incident_jobs.sector_counts_from_changes(spark, data_dir), data_dir, incident_files.SECTOR_COUNTS_FROM_CHANGES_SQL)
    assert_same(incident_jobs.incident_knowledge_as_of(spark, data_dir), data_dir, incident_files.INCIDENT_KNOWLEDGE_AS_OF_SQL)


def test_files_may_arrive_in_any_order_and_twice(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/incident_files.parquet")
    for part in ("file_number % 3 = 2", "file_number % 3 = 0", "file_number % 3 = 2", "file_number % 3 = 1"):
        arrived = str(tmp_path / f"arrived-{len(list(tmp_path.iterdir()))}")
        files.where(part).write.parquet(f"{arrived}/incident_files.parquet")
        merged = incident_jobs.incident_files_merge(spark, arrived, str(tmp_path / "state"), "merged_incidents")
    assert_same(merged, sf001, incident_files.INCIDENT_FILES_MERGE_SQL)
    years = incident_jobs.sector_year_counts(spark, "table:merged_incidents")
    assert years.agg({"incidents": "sum"}).first()[0] == merged.count() > 0
    spark.sql("DROP VIEW merged_incidents")


def test_sector_counts_follow_the_files(spark, sf001, tmp_path):
    """Files come in another order than they were sent, one part twice, and each run sees only what is new."""
    files = spark.read.parquet(f"{sf001}/incident_files.parquet")
    for k, part in enumerate(("file_number % 3 = 2", "file_number % 3 = 0", "file_number % 3 = 2", "file_number % 3 = 1")):
        files.where(part).write.parquet(f"{tmp_path}/arrived-{k}/incident_files.parquet")
        counts = incident_jobs.sector_counts_from_changes(spark, f"{tmp_path}/arrived-{k}", str(tmp_path / "state"), "live_counts")
    assert_same(counts, sf001, incident_files.SECTOR_COUNTS_FROM_CHANGES_SQL)
    assert_same(spark.table("live_counts"), sf001, incident_files.SECTOR_COUNTS_FROM_CHANGES_SQL)
    again = spark.read.parquet(f"{tmp_path}/state/incident-marks").where("epoch = 2")
    assert again.count() == 0  # the part that came twice changed nothing
    spark.sql("DROP VIEW live_counts")


def test_knowledge_grows_with_the_arrivals(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/incident_files.parquet")
    ids = sorted(r.arrival_id for r in files.select("arrival_id").collect())
    cuts = [ids[len(ids) * k // 4] for k in range(4)] + [ids[-1] + 1]
    arrivals = [(cuts[0], cuts[1]), (cuts[1], cuts[2]), (cuts[0], cuts[2]), (cuts[2], cuts[4])]
    for k, (first, end) in enumerate(arrivals):
        files.where(f"arrival_id >= {first} and arrival_id < {end}").write.parquet(f"{tmp_path}/arrived-{k}/incident_files.parquet")
        versions = incident_jobs.incident_knowledge_as_of(spark, f"{tmp_path}/arrived-{k}", str(tmp_path / "state"), "known_incidents")
    assert_same(versions, sf001, incident_files.INCIDENT_KNOWLEDGE_AS_OF_SQL)
    # The table as known at any arrival is the merge of what had arrived.
    shown = ["incident_id", "file_number", *INCIDENT_COLUMNS]
    for moment in cuts[1:4]:
        then = spark.table("known_incidents").where(f"from_arrival_id <= {moment} and (to_arrival_id is null or to_arrival_id > {moment})").select(shown)
        merged = incident_files.newest_rows(incident_files.conform_files(files.where(f"arrival_id <= {moment}"))).where("withdrawn is not true").select(shown)
        assert Counter(then.collect()) == Counter(merged.collect())
    spark.sql("DROP VIEW known_incidents")
