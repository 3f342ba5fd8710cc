"""Approximate summaries of the incident table, cheap at any scale.

Both use mergeable fixed-size sketches computed by Spark's own aggregates:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
percentiles. Each group's sketch has a bounded size however many rows it holds,
and partial sketches are merged after the shuffle, so a hot year or attack type
costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def organisations_per_year_approx(incidents: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct organisations (exact spelling) per parsed year; NULL year a group."""
    return incidents.groupBy("year").agg(
        F.approx_count_distinct("organisation", rsd=relative_error).alias("organisations")
    )


def users_affected_quantiles(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count of known user counts and approximate median and 90th percentile per attack type.

    ``percentile_approx`` answers within a rank error of ``1 / accuracy`` of the
    group's size; the default keeps it at 0.01%, far inside a 1% allowance.
    """
    users = F.col("number_of_users_affected")
    quantiles = F.percentile_approx(users, [0.5, 0.9], accuracy)
    return (
        incidents.groupBy("attack_type")
        .agg(F.count(users).alias("known_counts"), quantiles.alias("_q"))
        .select(
            "attack_type",
            "known_counts",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
