"""Export a report as a headerless CSV folder that replaces any earlier export.

Values are written as they are (no trimming of outer spaces); NULL becomes an
empty field and the empty string a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _exact(header: bool) -> dict[str, str]:
    return {
        "header": str(header).lower(),
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def export_csv(report: DataFrame, path: str, header: bool = False) -> None:
    """Write a report as CSV part files; NULL becomes an empty field.

    A report is a top-k of at most a few dozen rows, so it is written from one
    task to keep its order in a single part file. Larger listings keep their
    partitions (use ``export_csv_ordered``).
    """
    report.coalesce(1).write.mode("overwrite").options(**_exact(header)).csv(path)


def export_csv_ordered(report: DataFrame, path: str, header: bool = False) -> None:
    """Write a sorted listing of any size; part files follow the sort's range order."""
    report.write.mode("overwrite").options(**_exact(header)).csv(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headerless export back with the report's schema."""
    return spark.read.schema(schema).options(**_exact(False)).option("multiLine", "true").csv(path)
