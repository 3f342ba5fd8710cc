"""Registered streaming jobs over tables stored as folders, with progress that is kept between runs."""

import pytest
from oracle import assert_same

from breachlake.operators import logins, reports
from breachlake.plans import stream_jobs
from breachlake.session import fresh_path

JOBS = {
    "most_targeted_sectors_stream": ("incidents", reports.MOST_TARGETED_SECTORS_SQL),
    "attack_vector_year_counts_stream": ("incidents", reports.ATTACK_VECTOR_YEAR_COUNTS_SQL),
    "login_role_audit_stream": ("attempts", logins.LOGIN_ROLE_AUDIT_SQL),
    "failed_login_hourly_stream": ("attempts", logins.FAILED_LOGIN_HOURLY_SQL),
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS)
def test_a_stream_reads_part_files_and_resumes(spark, odd_dir, job):
    table, sql = JOBS[job]
    folder, run = fresh_path(spark, "part-files"), getattr(stream_jobs, job)
    spark.read.parquet(f"{odd_dir}/accounts.parquet").write.parquet(f"{folder}/accounts.parquet")
    first, second = spark.read.parquet(f"{odd_dir}/{table}.parquet").randomSplit([0.5, 0.5], seed=5)
    first.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    run(spark, folder, state_dir=f"{folder}/state")
    second.repartition(2).write.mode("append").parquet(f"{folder}/{table}.parquet")
    assert_same(run(spark, folder, state_dir=f"{folder}/state"), odd_dir, sql)


@pytest.mark.parametrize("job,tables", [("signup_stream_apply", ["signups"]), ("account_requests_stream_merge", ["renames", "resets", "deletes"])])
def test_account_streams_read_part_files(spark, sf001, job, tables):
    folder = fresh_path(spark, "part-files")
    for table in ["accounts", *tables]:
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    run, columns = getattr(stream_jobs, job), ["user_id", "login", "password_hash"]
    assert _rows(run(spark, folder).select(columns)) == _rows(run(spark, sf001).select(columns))


def test_deleting_every_account_leaves_none(spark):
    folder = fresh_path(spark, "all-deleted")
    account = "user_id long, first_name string, last_name string, role string, login string, password_hash string, created_at timestamp"
    spark.createDataFrame([(1, "Maria", "Santos", "User", "sanmar", "ab", None)], account).write.parquet(f"{folder}/accounts.parquet")
    requests = {
        "renames": ([], "request_id long, login string, first_name string, last_name string, requested_at timestamp"),
        "resets": ([], "request_id long, login string, password string, requested_at timestamp"),
        "deletes": ([(5, "sanmar", None)], "request_id long, login string, requested_at timestamp"),
    }
    for name, (rows, schema) in requests.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    for _ in range(2):
        assert stream_jobs.account_requests_stream_merge(spark, folder, state_dir=f"{folder}/state").collect() == []
