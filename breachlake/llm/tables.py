"""Reading the tables of a data folder, and telling their rows apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.session import materialize, materialize_alone


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, stored as one Parquet file or as a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Columns that name one stored row: its file, as a hash of the path, and its place in it.
ROW_FILE, ROW_INDEX = "_row_file", "_row_index"


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` itself if it picks rows and columns of a table in Parquet, else a copy of it in the shared work folder.

    Rows of unions, joins, exploded arrays, made-up rows and the like have no file and
    position of their own, or share one, and may come in another order when they are
    computed again.
    """
    plan = df._jdf.queryExecution().analyzed()
    repeatable = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if repeatable and plan.children().isEmpty():
        try:
            df.select("_metadata.row_index")
            return df
        except AnalysisException:
            pass
    return materialize(df, "rows")


def with_row_key(df: DataFrame) -> DataFrame:
    """Add columns that tell even equal rows apart: the file and position at which ``stored_rows`` has them.

    Two calls give the same keys only for rows that are stored already. To join on keys
    that another function returns, take ``stored_rows`` once and use it for both.
    """
    return stored_rows(df).select("*", F.xxhash64("_metadata.file_path").alias(ROW_FILE), F.col("_metadata.row_index").alias(ROW_INDEX))


#: Bits that tell which rows may be left out; a million words of 64 bits at most are sent to every executor.
MARKS = 1 << 26


def marked(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``_marked`` to rows ``with_row_key``: true for all whose keys are among ``rows``, and for a few others by chance."""
    place = F.pmod(F.xxhash64(ROW_FILE, ROW_INDEX), F.lit(MARKS))
    word, bit = F.floor(place / 64).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bits = rows.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = keyed.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.withColumn("_marked", F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0).drop("_word", "_bits")


def without_rows(docs: DataFrame, find: Callable[[], DataFrame]) -> DataFrame:
    """The ``stored_rows`` whose keys are not among the rows that ``find`` returns; tables it stores are removed.

    Only the few rows that may be among them are sent through a shuffle; the others stay where they are read.
    """
    rows = materialize_alone(lambda: find().select(ROW_FILE, ROW_INDEX), "left-out")
    keyed = marked(with_row_key(docs), rows)
    doubtful = keyed.where("_marked").join(rows.hint("merge"), [ROW_FILE, ROW_INDEX], "left_anti")
    return keyed.where("not _marked").select(docs.columns).union(doubtful.select(docs.columns))
