"""Streaming account jobs: judge attempts, count refusals, apply signups and changes.

Repeated deliveries of a request are dropped with Spark's streaming
``dropDuplicates`` on ``request_id``; the ids seen so far live in the state
store inside the checkpoint, so a copy arriving after a restart is still
recognised. No watermark limits that state: copies may arrive any time later,
and dropping a row for lateness would lose input. For very long-running jobs
the state store should be the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from breachlake.functions.accounts import attempt_digest, attempt_login
from breachlake.functions.text import hour_start_utc
from breachlake.operators import accounts as acct
from breachlake.operators.logins import account_roles, with_role
from breachlake.operators.replay import request_replay_sequential
from breachlake.operators.sessions import SESSION_COLUMNS, client_sessions
from breachlake.schema import ACCOUNT_COLUMNS, SIGNUP_SCHEMA
from breachlake.session import materialize
from breachlake.sources import snapshots
from breachlake.sources.snapshots import newest_version, read_version, write_version
from breachlake.streaming.sinks import epoch_writer, read_epochs, write_epoch


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def frozen_roles(accounts: DataFrame) -> DataFrame:
    """The best role per (login, digest) of the snapshot as it stands now.

    The roles are written to the shared work folder and read back, so every
    micro-batch joins the same frozen table, however the account table changes
    while the stream runs.
    """
    return materialize(account_roles(accounts), "frozen-roles")


def _judged(attempts_stream: DataFrame, roles: DataFrame) -> DataFrame:
    once = attempts_stream.dropDuplicates(["request_id"])
    normalised = once.select(
        "request_id",
        attempt_login("login").alias("login"),
        attempt_digest("password").alias("_digest"),
        "attempted_at",
    )
    return with_role(normalised, roles).select("request_id", "login", "attempted_at", "role")


def login_role_audit_stream(
    attempts_stream: DataFrame, roles: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one verdict per distinct attempt to the Parquet table at ``out_path``."""
    verdicts = _judged(attempts_stream, roles).select("request_id", "login", "role")
    writer = (
        verdicts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def failed_login_hourly_stream(
    attempts_stream: DataFrame, roles: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep refused-attempt counts per (login, UTC hour) current.

    No watermark: a late attempt, however late, is counted in the hour of its
    own ``attempted_at``. Update mode writes the changed counts per epoch; the
    current table is the newest count per key.
    """
    counts = (
        _judged(attempts_stream, roles)
        .where(F.col("role").isNull() & F.col("attempted_at").isNotNull())
        .groupBy("login", hour_start_utc("attempted_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("refused"))
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        epoch_writer(out_path)
    )
    return _start(writer, available_now)


def signup_stream_apply(
    signups_stream: DataFrame,
    added_path: str,
    checkpoint: str,
    first_user_id: int,
    created_at: dt.datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a new account per distinct valid signup to the Parquet folder ``added_path``.

    New ids are ``first_user_id + request_id``: unique because request ids are,
    and above every id of the snapshot when ``first_user_id`` is one more than
    its largest id.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    valid = signups_stream.where(acct.signup_valid()).dropDuplicates(["request_id"])
    added = acct.new_accounts(valid, first_user_id, 0, created_at, dedupe=False)
    writer = (
        added.writeStream.format("parquet")
        .option("path", added_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def change_requests(renames: DataFrame, resets: DataFrame, deletes: DataFrame) -> DataFrame:
    """Rename, reset and delete requests as one stream (or table) of a common shape."""
    common = ["request_table", "request_id", "login", "first_name", "last_name", "password"]
    typed = [
        renames.select(F.lit("renames").alias("request_table"), "request_id", "login", "first_name", "last_name",
                       F.lit(None).cast("string").alias("password")),
        resets.select(F.lit("resets").alias("request_table"), "request_id", "login",
                      F.lit(None).cast("string").alias("first_name"), F.lit(None).cast("string").alias("last_name"),
                      "password"),
        deletes.select(F.lit("deletes").alias("request_table"), "request_id", "login",
                       F.lit(None).cast("string").alias("first_name"), F.lit(None).cast("string").alias("last_name"),
                       F.lit(None).cast("string").alias("password")),
    ]
    out = typed[0]
    for part in typed[1:]:
        out = out.unionByName(part)
    return out.select(*common)


def apply_change_batch(accounts: DataFrame, batch: DataFrame, sequential: bool = False) -> DataFrame:
    """Apply one batch of change requests (common shape) to a snapshot.

    By default the batch is one merge: every request looks at the snapshot the
    batch started from. With ``sequential=True`` the requests apply one at a
    time in ``request_id`` order, so renames chain within the batch too.
    """
    kind = F.col("request_table")
    renames = batch.where(kind == "renames").select("request_id", "login", "first_name", "last_name")
    resets = batch.where(kind == "resets").select("request_id", "login", "password")
    deletes = batch.where(kind == "deletes").select("request_id", "login")
    if sequential:
        no_signups = accounts.sparkSession.createDataFrame([], SIGNUP_SCHEMA)
        return request_replay_sequential(accounts, no_signups, renames, resets, deletes)
    return acct.account_changes_merge(accounts, None, renames, resets, deletes)


def account_requests_stream_merge(
    requests_stream: DataFrame,
    base: DataFrame,
    snapshots_path: str,
    checkpoint: str,
    available_now: bool = True,
    sequential: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch of change requests into the account table.

    Every micro-batch reads the snapshot the previous one wrote (or ``base``),
    applies its requests as one batch merge, writes the result as the next snapshot, and
    then records it as the current one, even if no account is left. A few snapshots take
    turns in the same places, so old ones do not pile up; a damaged one is an error. Requests within a micro-batch apply to the
    same starting snapshot (or, with ``sequential=True``, one at a time in
    request order); later micro-batches see earlier ones' changes. A replayed
    micro-batch rebuilds the same version from the same predecessor.
    Each version is a full rewrite of the table, so triggers should be sized to
    make micro-batches large relative to the account table.
    """
    spark = requests_stream.sparkSession
    base = base.select(*ACCOUNT_COLUMNS)
    once = requests_stream.dropDuplicates(["request_id"])

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            # nothing new (for example only repeated deliveries): keep the current version
            batch.unpersist()
            return
        previous = newest_version(spark, snapshots_path, before=epoch_id)
        merged = apply_change_batch(read_version(spark, snapshots_path, previous, base), batch, sequential)
        write_version(merged, snapshots_path, previous, epoch_id)
        batch.unpersist()

    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def latest_snapshot(spark: SparkSession, snapshots_path: str, base: DataFrame) -> DataFrame:
    """The newest snapshot version a merge stream wrote, or ``base`` before its first batch."""
    return snapshots.latest_snapshot(spark, snapshots_path, base.select(*ACCOUNT_COLUMNS))


def beside_their_address(arrived: DataFrame) -> DataFrame:
    """Attempts and log rows that arrived together: each attempt with the address logged for it, and log rows without an attempt.

    All rows of a ``request_id`` meet in one shuffle, so the micro-batch is read once. An attempt without a log row has no address yet.
    """
    same_id = Window.partitionBy("request_id")
    met = arrived.where("request_id is not null").withColumns({
        "_logged": F.collect_set("client_address").over(same_id), "_tried": F.count("attempted_at").over(same_id)
    })
    attempts = met.where("attempted_at is not null or _tried = 0")
    address = F.explode_outer(F.when(F.col("attempted_at").isNotNull(), F.col("_logged")).otherwise(F.array("client_address")))
    return attempts.withColumn("client_address", address).select(arrived.columns)


def attack_sessions_stream(
    attempts_stream: DataFrame, clients_stream: DataFrame, roles: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the sessions of each client address current while attempts and the gateway's log arrive.

    Every micro-batch keeps the rows that arrived, attempts beside their address where both came together, and joins
    them to those kept before, so an attempt and its log row meet whichever comes first. It also keeps the attempts it placed by such
    a join, and writes anew the sessions of all addresses it has attempts of, so
    a late attempt may extend a session that was shown or join two. ``latest_sessions`` reads the result.
    """
    normalised = attempts_stream.where("attempted_at is not null").select(
        "request_id", attempt_login("login").alias("login"), attempt_digest("password").alias("_digest"), "attempted_at"
    )
    judged = with_role(normalised, roles).select("request_id", "login", "attempted_at", F.col("role").isNull().alias("refused"))
    logged = clients_stream.where("client_address is not null").select("request_id", "client_address")

    def keep(rows: DataFrame, path: str, epoch_id: int) -> tuple[DataFrame, DataFrame | None]:
        """Write a micro-batch's rows; return them and those of earlier micro-batches, if there are any."""
        write_epoch(rows, path, epoch_id)
        kept = read_epochs(rows.sparkSession, path, T.StructType([*rows.schema, T.StructField("epoch", T.LongType())]))
        new, earlier = (kept.where(which).drop("epoch") for which in (F.col("epoch") == epoch_id, F.col("epoch") < epoch_id))
        return new, None if earlier.isEmpty() else earlier

    def place(attempts: DataFrame, log: DataFrame) -> DataFrame:
        known = log.where("client_address is not null").select("request_id", "client_address").repartition("request_id").distinct()
        return attempts.where("attempted_at is not null").drop("client_address").join(known, "request_id").select(attempts.columns)

    def write(batch: DataFrame, epoch_id: int) -> None:
        placed = "attempted_at is not null and client_address is not null"
        new, earlier = keep(beside_their_address(batch), f"{out_path}-arrived", epoch_id)
        touched = new.where(placed)
        if earlier is not None:
            late, earlier_late = keep(place(new, earlier).union(place(earlier, new)), f"{out_path}-attempts", epoch_id)
            touched, shown = touched.union(late), earlier.where(placed)
            shown = shown if earlier_late is None else shown.union(earlier_late)
            touched = touched.union(shown.join(touched.select("client_address").distinct(), "client_address", "left_semi").select(touched.columns))
        write_epoch(client_sessions(touched), out_path, epoch_id)

    arrived = judged.unionByName(logged, allowMissingColumns=True)
    return _start(arrived.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def latest_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The sessions of each address as the last micro-batch that had attempts of it left them."""
    epochs = read_epochs(spark, out_path)
    if epochs.where("epoch > 0").isEmpty():
        return epochs.select(SESSION_COLUMNS)
    newest = epochs.groupBy("client_address").agg(F.max("epoch").alias("epoch"))
    return epochs.join(newest, ["client_address", "epoch"]).select(SESSION_COLUMNS)
