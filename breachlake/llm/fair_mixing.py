"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, again and again as often as it may
repeat them. A document's virtual finish time is the number of words its source has
queued up to it, divided by the source's target. All queues are served in the order of that
time, which keeps the sources in the wanted proportion at every point of the mix, and the mix
ends where the total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import ROW_FILE, ROW_INDEX, read_table, stored_rows, with_row_key
from breachlake.session import materialize

SOURCE = ["no_source", "source"]
#: Parts into which every doubling of the time is cut to add up what was served before a document.
TIME_PARTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1,), budget: float = 1.0, repeats: int = 1) -> DataFrame:
    """Share out ``budget`` times all words over the sources of ``sizes(no_source, source, size)``.

    Sources in code point order, a missing one last, take the ``weights`` in turn. No
    target exceeds ``repeats`` times the source's size; what it would have had beyond
    that goes to the others by weight. Returns ``source_size`` and ``target`` per source.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be above 0; leave out the documents of unwanted sources")
    sources = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(*SOURCE)
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    # Sources fill up in the order of most / weight. If the first k are full, the others share
    # the rest at one level (words per weight); the true level is the highest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), *SOURCE)
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget - full) / sharing
    return sources.withColumn("level", level).select(
        *SOURCE, "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def service_order(documents: DataFrame, weights: Sequence[float] = (1,), budget: float = 1.0, repeats: int = 1) -> DataFrame:
    """Queue every document ``repeats`` times and tell when it is served and whether the mix takes it.

    ``documents`` needs ``doc_id``, ``text`` and ``source``. Returns a row per document and
    round: the document's key (see ``with_row_key``), ``doc_id``, ``size`` (words between
    white space; 0 for a null text), ``source_size``, ``target``, ``round``,
    ``finish_time`` and ``taken``. Documents are taken in the order of their finish times until
    the next one would exceed the budget, which is the sum of all targets. The shuffled order depends on ids
    and texts alone, so reruns agree. Documents without a source form one of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    shuffled = F.xxhash64("doc_id", "text")
    sizes = with_row_key(documents.select("doc_id", "text", "source")).select(
        ROW_FILE, ROW_INDEX, "doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
        size.alias("size"), shuffled.alias("place"), F.shiftright(shuffled, 52).alias("part"),
    )
    sizes = materialize(sizes, "sizes")
    # What stands before a document: first the earlier parts of its source, then the rest of its own part.
    earlier_parts = Window.partitionBy(*SOURCE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy(*SOURCE, "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select(*SOURCE, "part", F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("earlier"))
    targets = source_targets(sizes, weights, budget, repeats)
    parts = parts.join(targets, SOURCE)
    same_part = Window.partitionBy(*SOURCE, "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queue = sizes.join(parts, [*SOURCE, "part"]).withColumn("ahead", F.col("earlier") + F.coalesce(F.sum("size").over(same_part), F.lit(0)))
    rounds = queue.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    finish = F.try_divide(F.col("round") * F.col("source_size") + F.col("ahead") + F.col("size"), "target")
    # Sources without words have no target; their documents cost nothing and are spread evenly.
    part_of_time = F.coalesce(F.floor(F.log2(finish + 1) * TIME_PARTS), -1 - F.pmod("place", F.lit(TIME_PARTS)))
    served = rounds.select(
        ROW_FILE, ROW_INDEX, "doc_id", "size", "source_size", "target", "round", "place",
        F.coalesce(finish, F.lit(0.0)).alias("finish_time"), part_of_time.alias("time_part"),
    )
    served = materialize(served, "served")
    # The same for the whole mix: first the earlier parts of the time, of which there is a fixed number at most.
    earlier_times = Window.orderBy("time_part").rowsBetween(Window.unboundedPreceding, -1)
    times = served.groupBy("time_part").agg(F.sum("size").alias("served"))
    times = times.select("time_part", F.coalesce(F.sum("served").over(earlier_times), F.lit(0)).alias("served_earlier"))
    same_time = Window.partitionBy("time_part").orderBy("finish_time", "place", "doc_id", "round", "size").rowsBetween(Window.unboundedPreceding, 0)
    total = (targets.agg(F.sum("target")).first()[0] or 0.0) * (1 + 1e-12)
    served = served.join(times, "time_part").withColumn("taken", F.col("served_earlier") + F.sum("size").over(same_time) <= total)
    return served.drop("time_part", "place", "served_earlier")


def mix(documents: DataFrame, weights: Sequence[float] = (1,), budget: float = 1.0, repeats: int = 1) -> DataFrame:
    """The mixed corpus: the rows of ``documents`` that are taken, in the order in which they are served.

    All columns are kept and ``finish_time`` is added; a repeated document has a row per
    round. See ``service_order`` for the order and the odd cases.
    """
    documents = stored_rows(documents)
    served = service_order(documents, weights, budget, repeats).where("taken").select(ROW_FILE, ROW_INDEX, "finish_time")
    mixed = with_row_key(documents.drop("finish_time")).join(served, [ROW_FILE, ROW_INDEX]).drop(ROW_FILE, ROW_INDEX)
    return mixed.orderBy("finish_time", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 1.5 times all words takes each of ``documents``, with source weights 3, 1, 2 in turn."""
    rounds = service_order(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), budget=1.5, repeats=2)
    document = rounds.groupBy(ROW_FILE, ROW_INDEX).agg(
        *(F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")), F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    )
    return document.drop(ROW_FILE, ROW_INDEX)
