"""Streaming jobs over the tables of a data folder, run until caught up.

Each job reads its table as a stream (the Parquet files of ``data_dir``
matching the table's name, stored as one file or as a folder of part files), keeps its result current in a sink under the
session's shared work root, checkpoints its progress there, and runs with an
``availableNow`` trigger: it processes everything present and stops. Given a
``state_dir``, a job keeps its result and progress there, and the next run with the
same folder resumes where the last one stopped; without one, every run starts afresh.
The returned DataFrame is the sink's current content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.operators.accounts import next_user_id
from breachlake.operators.logins import account_roles
from breachlake.schema import ACCOUNT_COLUMNS, RAW_INCIDENT_SCHEMA
from breachlake.session import fresh_path
from breachlake.streaming import accounts as account_streams
from breachlake.streaming import incidents as incident_streams
from breachlake.streaming.sinks import read_latest_epoch, read_latest_per_key, run_until_caught_up


def table_stream(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` read as a stream of arriving files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schema or spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(f"{path}*")


def _folders(spark: SparkSession, label: str, state_dir: str | None) -> tuple[str, str]:
    base = f"{state_dir.rstrip('/')}/{label}" if state_dir else fresh_path(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _kept(df: DataFrame, out: str, name: str) -> DataFrame:
    """Rows as they were when the stream first started, kept beside its result."""
    path = f"{out}-{name}"
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def most_targeted_sectors_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "most-targeted-sectors-stream", state_dir)
    raw = table_stream(spark, data_dir, "incidents", RAW_INCIDENT_SCHEMA)
    run_until_caught_up(incident_streams.most_targeted_sectors_stream(raw, out, checkpoint))
    return read_latest_epoch(spark, out).orderBy(F.col("incidents").desc(), F.col("sector").asc_nulls_last())


def attack_vector_year_counts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "attack-vector-year-counts-stream", state_dir)
    raw = table_stream(spark, data_dir, "incidents", RAW_INCIDENT_SCHEMA)
    run_until_caught_up(incident_streams.attack_vector_year_counts_stream(raw, out, checkpoint))
    counts = read_latest_per_key(spark, out, ["year", "attack_vector"], ["incidents"])
    return incident_streams.order_vector_year_counts(counts)


def login_role_audit_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "login-role-audit-stream", state_dir)
    roles = _kept(account_roles(spark.read.parquet(f"{data_dir.rstrip('/')}/accounts.parquet")), out, "roles")
    attempts = table_stream(spark, data_dir, "attempts")
    run_until_caught_up(account_streams.login_role_audit_stream(attempts, roles, out, checkpoint))
    return spark.read.parquet(out)


def failed_login_hourly_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "failed-login-hourly-stream", state_dir)
    roles = _kept(account_roles(spark.read.parquet(f"{data_dir.rstrip('/')}/accounts.parquet")), out, "roles")
    attempts = table_stream(spark, data_dir, "attempts")
    run_until_caught_up(account_streams.failed_login_hourly_stream(attempts, roles, out, checkpoint))
    return read_latest_per_key(spark, out, ["login", "hour_start"], ["refused"])


def attack_sessions_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One row per burst of login attempts from one client address."""
    out, checkpoint = _folders(spark, "client-sessions-stream", state_dir)
    roles = _kept(account_roles(spark.read.parquet(f"{data_dir.rstrip('/')}/accounts.parquet")), out, "roles")
    streams = (table_stream(spark, data_dir, name) for name in ("attempts", "attempt_clients"))
    run_until_caught_up(account_streams.attack_sessions_stream(*streams, roles, out, checkpoint))
    return account_streams.latest_sessions(spark, out)


def signup_stream_apply(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "signup-stream", state_dir)
    base = spark.read.parquet(f"{data_dir.rstrip('/')}/accounts.parquet").select(*ACCOUNT_COLUMNS)
    base = _kept(base, out, "accounts")
    signups = table_stream(spark, data_dir, "signups")
    run_until_caught_up(account_streams.signup_stream_apply(signups, out, checkpoint, next_user_id(base)))
    return base.unionByName(spark.read.parquet(out).select(*ACCOUNT_COLUMNS))


def account_requests_stream_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "account-requests-stream", state_dir)
    base = spark.read.parquet(f"{data_dir.rstrip('/')}/accounts.parquet")
    base = _kept(base, out, "accounts")
    requests = account_streams.change_requests(
        table_stream(spark, data_dir, "renames"),
        table_stream(spark, data_dir, "resets"),
        table_stream(spark, data_dir, "deletes"),
    )
    run_until_caught_up(account_streams.account_requests_stream_merge(requests, base, out, checkpoint))
    return account_streams.latest_snapshot(spark, out, base)
