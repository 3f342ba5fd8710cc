"""A public form of the incident table in which no incident stands out.

The columns by which somebody could recognise an incident (year, place, sector, size of
the organisation, users affected) are blurred until at least ``k`` rows share every
combination. The table starts as one cell. Each step cuts all cells by one column, from
coarse to fine: a part with ``k`` rows or more becomes a cell of its own, and the smaller
parts of a cell stay together. What the rows of a final cell have in common is published.

The number of steps is fixed, whatever the size of the table. Each works on distinct
combinations with their row counts, so frequent ones cost no more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.schema import INCIDENT_COLUMNS
from breachlake.session import materialize

NAMES = ["sector", "country", "organisation_size"]
NUMBERS = {"year": "year", "users": "number_of_users_affected"}
BLURRED = [*NAMES, *NUMBERS.values()]
#: Columns that name the victim and are never published.
WITHHELD = ["organisation", "summary"]
RELEASED = ["year_from", "year_to", *NAMES, "users_from", "users_to", *(c for c in INCIDENT_COLUMNS if c not in BLURRED + WITHHELD)]


def _cuts() -> list[Column]:
    """What the cells are cut by, in turn. Columns with few values come first, as they leave the least behind."""
    year, users = F.col("year"), F.col("number_of_users_affected")
    digits = F.length(users.cast("string"))
    magnitude = F.when(users > 0, digits).when(users < 0, -digits).when(users == 0, 0)
    pair_of_digits = F.when(users > 0, F.ceil(digits / 2)).otherwise(magnitude)
    return [F.col("organisation_size"), F.col("country"), F.col("sector"), F.floor(year / 10), pair_of_digits, F.floor(year / 5), magnitude, year]


def cut_cells(rows: DataFrame, by: Column, k: int, step: int = 0) -> DataFrame:
    """Cut every cell of ``rows(cell, n, ...)`` by a column's values; no cell ends up with fewer than ``k`` rows.

    Values with fewer than ``k`` rows stay together in the old cell. If they are still too
    few, the smallest part that could stand alone stays with them. NULL is a value of its own.
    """
    rows = rows.withColumn("part", F.xxhash64("cell", F.lit(step), by.isNull(), by))
    parts = rows.groupBy("cell", "part").agg(F.sum("n").alias("part_rows"))
    stands = F.col("part_rows") >= k
    cells = parts.groupBy("cell").agg(
        F.sum(F.when(stands, 0).otherwise(F.col("part_rows"))).alias("left_over"),
        F.min(F.when(stands, F.struct("part_rows", "part"))).alias("smallest"),
    )
    enough = (F.col("left_over") == 0) | (F.col("left_over") >= k)
    own = parts.where(stands).join(cells, "cell").where(enough | (F.col("part") != F.col("smallest.part"))).select("part", F.lit(True).alias("own"))
    return rows.join(own, "part", "left").withColumn("cell", F.when(F.col("own"), F.col("part")).otherwise(F.col("cell"))).drop("part", "own")


def _common(column: str) -> Column:
    """The value that all rows of a cell have, NULL included; ``*`` if they differ."""
    known = F.count(column)
    return F.when(known == 0, F.lit(None)).when((known == F.count("*")) & (F.min(column) == F.max(column)), F.min(column)).otherwise("*")


def blur_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Conformed incident rows with the blurred columns beside the given ones.

    Adds the struct ``public`` with ``year_from``, ``year_to``, ``users_from``, ``users_to``
    (ends included; NULL where a value is NULL or had to be hidden among such), ``sector``,
    ``country`` and ``organisation_size`` (as given, or ``*``). Every combination has ``k``
    rows or more; a table with fewer rows than that gives none.
    """
    rows = incidents.groupBy(*BLURRED).agg(F.count("*").alias("n")).withColumn("cell", F.lit(0).cast("long"))
    for step, by in enumerate(_cuts()):
        rows = materialize(cut_cells(rows, by, k, step), "release-cells")
    ranges = [F.when(F.count(c) == F.count("*"), end(c)).alias(f"{name}_{side}") for name, c in NUMBERS.items() for side, end in (("from", F.min), ("to", F.max))]
    cells = rows.groupBy("cell").agg(F.sum("n").alias("cell_rows"), *ranges, *(_common(c).alias(c) for c in NAMES)).where(F.col("cell_rows") >= k)
    public = F.struct(*(F.col(f"cells.{c}") for c in RELEASED[:7])).alias("public")
    known = rows.alias("rows").join(cells.alias("cells"), F.col("rows.cell") == F.col("cells.cell")).select(*(F.col(f"rows.{c}").alias(f"_{c}") for c in BLURRED), public)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BLURRED]
    return incidents.join(known, same).select(*incidents.columns, "public")


def released(blurred: DataFrame) -> DataFrame:
    """The columns to publish."""
    return blurred.select("public.*", *RELEASED[7:])


def detail_lost(blurred: DataFrame) -> DataFrame:
    """How much detail each blurred column lost: ``column``, ``known`` (rows with a value), ``hidden`` and ``lost``.

    ``hidden`` counts values of which nothing is left. ``lost`` is 0 if all are published as
    given and 1 if all are hidden; a range counts by its width as a share of the whole
    column's, for users by orders of magnitude.
    """
    public = F.col("public")
    scales = {"year": lambda c: c.cast("double"), "users": lambda c: F.signum(c) * F.log10(1 + F.abs(c.cast("double")))}
    measures = []
    for c in NAMES:
        hidden = F.count_if(F.col(c).isNotNull() & (public[c] == "*") & (F.col(c) != "*"))
        measures.append(F.struct(F.lit(c).alias("column"), F.count(c).alias("known"), hidden.alias("hidden"), F.try_divide(hidden, F.count(c)).alias("lost")))
    for name, c in NUMBERS.items():
        scale, start, end = scales[name], public[f"{name}_from"], public[f"{name}_to"]
        hidden = F.count_if(F.col(c).isNotNull() & start.isNull())
        widths = F.coalesce(F.try_divide(F.sum(scale(end) - scale(start)), F.max(scale(F.col(c))) - F.min(scale(F.col(c)))), F.lit(0.0))
        measures.append(F.struct(F.lit(c).alias("column"), F.count(c).alias("known"), hidden.alias("hidden"), F.try_divide(hidden + widths, F.count(c)).alias("lost")))
    return blurred.agg(F.array(*measures).alias("measures")).select(F.inline("measures"))
