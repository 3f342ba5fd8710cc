"""Where jobs keep the files they write: tables, exports, streaming progress.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``, so that every executor of a cluster sees it and a lost
executor never takes written state with it. Each run takes fresh sub-folders, so
one run never reads or removes what another wrote.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: The folders that ``materialize`` wrote since ``materialize_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/breachlake/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    """A new catalog table name, so a job that appends starts from an empty table."""
    return f"{re.sub(r'[^a-z0-9_]', '_', label.lower())}_{uuid.uuid4().hex[:12]}"


def job_database(spark: SparkSession, name: str = "breachlake") -> str:
    """A catalog database whose managed tables live under the shared work root.

    A catalog that lasts keeps the database and its folder from run to run. One that ends with the
    session gets a new folder each time, so tables that nobody knows any more are not in the way.
    """
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{fresh_path(spark, name + '.db')}'")
    return name


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """A setting of the session for as long as the block runs."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to a fresh folder under the work root and read them back.

    This cuts the lineage like a reliable ``checkpoint()``, in a single job
    (an eager checkpoint computes its rows twice: once to count, once to
    write), and the written Parquet survives the loss of any executor. The job's
    shuffle files are removed as soon as the rows are written, so that a chain of
    such jobs needs no more local disk than the largest of them.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    with session_conf(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.parquet(path)


def materialize_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """``materialize`` what ``build`` returns, and remove the tables that were written on the way to it.

    Nothing but the result may be used afterwards.
    """
    token = _written.set(written := [])
    try:
        result = materialize(build(), label)
    finally:
        _written.reset(token)
    spark = result.sparkSession
    for path in written[:-1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return result
