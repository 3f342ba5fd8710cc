"""Streaming jobs: arriving files, stops and restarts, repeated deliveries, late rows."""

import datetime as dt

from oracle import assert_same
from pyspark.sql import functions as F

from breachlake.functions.accounts import password_digest
from breachlake.operators import accounts as acct
from breachlake.operators import logins, reports
from breachlake.plans.incident_jobs import raw_feed
from breachlake.schema import ACCOUNT_COLUMNS, RAW_INCIDENT_SCHEMA
from breachlake.session import fresh_path
from breachlake.streaming import accounts as account_streams
from breachlake.streaming import incidents as incident_streams
from breachlake.streaming.sinks import read_latest_epoch, read_latest_per_key, run_until_caught_up, write_epoch


def _deliver(df, folder, parts):
    """Write a whole table as ``parts`` Parquet deliveries, one after another, into ``folder``."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=23)):
        part.write.mode("append").parquet(f"{folder}/delivery-{i}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_feed_ingest_resumes_without_loss_or_repeats(spark, odd_dir):
    raw = raw_feed(spark, odd_dir)
    base = fresh_path(spark, "ingest-test")
    arrivals, table, checkpoint = f"{base}/in", f"{base}/table", f"{base}/cp"
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    for half in halves:
        half.write.mode("append").parquet(arrivals)
        stream = incident_streams.read_feed_stream(spark, arrivals, file_format="parquet")
        run_until_caught_up(incident_streams.ingest_feed(stream, table, checkpoint))
    # a restart with nothing new adds nothing
    stream = incident_streams.read_feed_stream(spark, arrivals, file_format="parquet")
    run_until_caught_up(incident_streams.ingest_feed(stream, table, checkpoint))
    assert_same(spark.read.parquet(table), odd_dir, reports.PARSED_INCIDENTS_SQL + "SELECT * FROM parsed")


def test_report_streams_match_batch_after_restarts(spark, odd_dir):
    raw = raw_feed(spark, odd_dir)
    base = fresh_path(spark, "report-streams-test")
    arrivals = f"{base}/in"
    for i, part in enumerate(raw.randomSplit([0.3, 0.3, 0.4], seed=3)):
        part.write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(RAW_INCIDENT_SCHEMA).parquet(arrivals)
        run_until_caught_up(incident_streams.most_targeted_sectors_stream(stream, f"{base}/sectors", f"{base}/cp1"))
        stream = spark.readStream.schema(RAW_INCIDENT_SCHEMA).parquet(arrivals)
        run_until_caught_up(incident_streams.attack_vector_year_counts_stream(stream, f"{base}/vectors", f"{base}/cp2"))
    sectors = read_latest_epoch(spark, f"{base}/sectors").orderBy(F.col("incidents").desc(), F.col("sector").asc_nulls_last())
    assert_same(sectors, odd_dir, reports.MOST_TARGETED_SECTORS_SQL, ordered=True)
    vectors = read_latest_per_key(spark, f"{base}/vectors", ["year", "attack_vector"], ["incidents"])
    assert_same(vectors, odd_dir, reports.ATTACK_VECTOR_YEAR_COUNTS_SQL)


def test_attempt_streams_drop_repeats_and_count_late_rows(spark, odd_dir):
    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    attempts = spark.read.parquet(f"{odd_dir}/attempts.parquet")
    base = fresh_path(spark, "attempt-streams-test")
    folder = f"{base}/in"
    roles = account_streams.frozen_roles(accounts)
    _deliver(attempts, folder, 3)
    # the same deliveries again, as a late re-send of everything
    _deliver(attempts, f"{folder}/resent", 1)
    for _ in range(2):
        stream = _stream(spark, folder, attempts.schema)
        run_until_caught_up(account_streams.login_role_audit_stream(stream, roles, f"{base}/audit", f"{base}/cp1"))
        stream = _stream(spark, folder, attempts.schema)
        run_until_caught_up(account_streams.failed_login_hourly_stream(stream, roles, f"{base}/hourly", f"{base}/cp2"))
    assert_same(spark.read.parquet(f"{base}/audit"), odd_dir, logins.LOGIN_ROLE_AUDIT_SQL)
    hourly = read_latest_per_key(spark, f"{base}/hourly", ["login", "hour_start"], ["refused"])
    assert_same(hourly, odd_dir, logins.FAILED_LOGIN_HOURLY_SQL)


def test_signup_stream_adds_each_request_once(spark, odd_dir):
    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet").select(*ACCOUNT_COLUMNS)
    signups = spark.read.parquet(f"{odd_dir}/signups.parquet")
    base = fresh_path(spark, "signup-stream-test")
    _deliver(signups, f"{base}/in", 2)
    _deliver(signups, f"{base}/in/resent", 1)
    first_id = acct.next_user_id(accounts)
    for _ in range(2):
        stream = _stream(spark, f"{base}/in", signups.schema)
        run_until_caught_up(account_streams.signup_stream_apply(stream, f"{base}/added", f"{base}/cp", first_id))
    streamed = accounts.unionByName(spark.read.parquet(f"{base}/added").select(*ACCOUNT_COLUMNS))
    batch = acct.account_signup_batch(accounts, signups, created_at=dt.datetime(2026, 1, 1))
    cols = ["first_name", "last_name", "role", "login", "password_hash"]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, batch.select(*cols).collect()), key=repr
    )
    ids = [r.user_id for r in streamed.select("user_id").collect()]
    assert len(ids) == len(set(ids))


def test_request_merge_stream_equals_batch_when_one_batch(spark, odd_dir):
    def read(name):
        return spark.read.parquet(f"{odd_dir}/{name}.parquet")

    base = fresh_path(spark, "merge-stream-test")
    requests = account_streams.change_requests(read("renames"), read("resets"), read("deletes"))
    requests.write.parquet(f"{base}/in")
    stream = spark.readStream.schema(requests.schema).parquet(f"{base}/in")
    run_until_caught_up(account_streams.account_requests_stream_merge(stream, read("accounts"), f"{base}/snap", f"{base}/cp"))
    got = account_streams.latest_snapshot(spark, f"{base}/snap", read("accounts"))
    want = acct.account_changes_merge(read("accounts"), None, read("renames"), read("resets"), read("deletes"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_sequential_request_stream_equals_replay(spark, sf001):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    from breachlake.operators.replay import request_replay_sequential

    base = fresh_path(spark, "sequential-stream-test")
    requests = account_streams.change_requests(read("renames"), read("resets"), read("deletes"))
    requests.write.parquet(f"{base}/in")
    stream = spark.readStream.schema(requests.schema).parquet(f"{base}/in")
    query = account_streams.account_requests_stream_merge(
        stream, read("accounts"), f"{base}/snap", f"{base}/cp", sequential=True
    )
    run_until_caught_up(query)
    got = account_streams.latest_snapshot(spark, f"{base}/snap", read("accounts"))
    from breachlake.schema import SIGNUP_SCHEMA

    empty = spark.createDataFrame([], SIGNUP_SCHEMA)
    want = request_replay_sequential(read("accounts"), empty, read("renames"), read("resets"), read("deletes"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_request_merge_stream_skips_batches_of_repeats(spark, sf001):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    base = fresh_path(spark, "merge-repeats-test")
    requests = account_streams.change_requests(read("renames"), read("resets"), read("deletes"))
    requests.write.parquet(f"{base}/in/first")
    for _ in range(2):
        stream = spark.readStream.schema(requests.schema).option("recursiveFileLookup", "true").parquet(f"{base}/in")
        run_until_caught_up(account_streams.account_requests_stream_merge(stream, read("accounts"), f"{base}/snap", f"{base}/cp"))
        # the same requests delivered again arrive as a batch of repeats only
        requests.write.mode("append").parquet(f"{base}/in/again")
    got = account_streams.latest_snapshot(spark, f"{base}/snap", read("accounts"))
    want = acct.account_changes_merge(read("accounts"), None, read("renames"), read("resets"), read("deletes"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_digests_match_as_their_texts_do(spark):
    """Passwords and stored digests are made up; some stored texts are no digest that a password can have."""
    digest = spark.range(1).select(password_digest(F.lit("guess"))).first()[0]
    zeros = spark.range(3000).select(F.col("id").cast("string").alias("password"), password_digest(F.col("id").cast("string")).alias("d")).where("length(d) < 63").first()
    stored = [digest, digest.upper(), "0" + digest, digest + "\n", digest[:-1], digest + "a", "x", "", zeros.d, "0" + zeros.d, None]
    roles = spark.createDataFrame([("ab", h, "User") for h in stored], "_login string, _hash string, role string")
    attempts = spark.createDataFrame([(1, "ab", digest), (2, "ab", zeros.d), (3, "cd", digest), (4, None, digest), (5, "ab", None)], "request_id long, login string, _digest string")
    found = logins.with_role(attempts, roles)
    assert sorted(tuple(r) for r in found.collect()) == sorted([(1, "ab", "User"), (2, "ab", "User"), (3, "cd", None), (4, None, None), (5, "ab", None)])


def test_latest_counts_are_merged_only_after_a_second_epoch(spark, tmp_path):
    out = str(tmp_path)
    write_epoch(spark.createDataFrame([("ab", 1), (None, 2)], "login string, refused long"), out, 0)
    first = read_latest_per_key(spark, out, ["login"], ["refused"])
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in first.collect()} == {("ab", 1), (None, 2)}
    write_epoch(spark.createDataFrame([("ab", 5)], "login string, refused long"), out, 1)
    assert {tuple(r) for r in read_latest_per_key(spark, out, ["login"], ["refused"]).collect()} == {("ab", 5), (None, 2)}
