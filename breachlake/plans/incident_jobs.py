"""Incident jobs: each reads the feed from a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the feed as
``incidents.parquet`` (22 text columns). Jobs that write (tables, exports, text
folders) write under the session's shared work root and return what they read
back, so the result is what a later reader of the written data sees.

``incident_table_load`` fills a table with a name of the caller's choice. Every job that
reads conformed incidents also takes ``table:<name>`` in place of the folder and then
reads that table, so the feed is parsed once for all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.operators import incident_files, linkage, quality, release, reports, sketches, summaries
from breachlake.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from breachlake.session import fresh_path, fresh_table_name, job_database, materialize, work_root
from breachlake.sources import delimited, export, tables
from breachlake.sources.feed import conform_incidents, read_raw_incidents
from breachlake.sources.snapshots import newest_version, next_snapshot, place_path, read_version, write_version
from breachlake.streaming.sinks import epoch_path, read_epochs, write_epoch

LOADED = "table:"


def feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/incidents.parquet"


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as 22 text columns, named by position."""
    return read_raw_incidents(spark, feed_path(data_dir))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed incident rows of the feed in ``data_dir``, or of the loaded table in ``table:<name>``."""
    if data_dir.startswith(LOADED):
        return tables.read_table(spark, data_dir.removeprefix(LOADED))
    return conform_incidents(spark.read.parquet(feed_path(data_dir)))


def incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the numbered incident files in ``data_dir``, as they arrived."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/incident_files.parquet")


# Reports --------------------------------------------------------------------


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incidents_by_year(incidents(spark, data_dir))


def largest_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.largest_breaches(incidents(spark, data_dir))


def distinct_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_attack_types(incidents(spark, data_dir))


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_type_counts(incidents(spark, data_dir))


def unencrypted_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unencrypted_breaches(incidents(spark, data_dir))


def most_targeted_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_targeted_sectors(incidents(spark, data_dir))


def fraud_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_sector(incidents(spark, data_dir))


def attack_vector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_vector_counts(incidents(spark, data_dir))


def attack_vectors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_vectors_by_year(incidents(spark, data_dir))


def attack_vectors_by_year_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_vectors_by_year(incidents(spark, data_dir), limit=None)


def attack_vector_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_vector_year_counts(incidents(spark, data_dir))


# Summaries ------------------------------------------------------------------


def sector_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sector_year_counts(incidents(spark, data_dir))


def country_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_incident_counts(incidents(spark, data_dir))


def attack_type_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.attack_type_year_counts(incidents(spark, data_dir))


def organisation_breach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.organisation_breach_history(incidents(spark, data_dir))


def repeated_incident_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.repeated_incident_pairs(raw_feed(spark, data_dir))


def exposure_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.exposure_flag_counts(incidents(spark, data_dir))


def users_affected_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.users_affected_by_attack_type(incidents(spark, data_dir))


def top_vector_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_vector_per_year(incidents(spark, data_dir))


def incidents_running_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.incidents_running_total_by_year(incidents(spark, data_dir))


def unencrypted_breaches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.unencrypted_breaches_by_country(incidents(spark, data_dir))


def fraud_share_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.fraud_share_by_sector(incidents(spark, data_dir))


def breach_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.breach_condition_patterns(incidents(spark, data_dir))


def organisations_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.organisations_per_year_approx(incidents(spark, data_dir))


def users_affected_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.users_affected_quantiles(incidents(spark, data_dir))


# Feed checks ----------------------------------------------------------------


def incident_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incident_quality_profile(raw_feed(spark, data_dir))


def incident_conform_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed row into the incident table and write the quarantined rows apart.

    Returns the quarantined rows as read back from their own table.
    """
    raw = raw_feed(spark, data_dir)
    db = job_database(spark)
    loaded = f"{db}.{fresh_table_name('incidents')}"
    held = f"{db}.{fresh_table_name('incidents_quarantine')}"
    tables.table_load(conform_incidents(raw), loaded)
    quality.quarantine_rows(raw).write.mode("overwrite").format("parquet").saveAsTable(held)
    return spark.table(held)


# Tables and files -------------------------------------------------------------


def incident_table_load(spark: SparkSession, data_dir: str, table: str = "incidents") -> DataFrame:
    """Load the feed into the managed table ``table``, in place of its earlier rows."""
    tables.table_load(incidents(spark, data_dir), table)
    return tables.read_table(spark, table)


def incident_files_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None, table: str = "current_incidents") -> DataFrame:
    """Merge the newly arrived files in ``data_dir`` into the stored incidents, one current row for each.

    With a ``state_dir``, earlier files need not be read again: the incidents stored there are
    the start. The view ``table`` always shows the current ones, and reports read it as
    ``table:current_incidents``.
    """
    path = f"{state_dir.rstrip('/')}/incidents" if state_dir else fresh_path(spark, "incident-files")
    arrived = incident_files.conform_files(incident_rows(spark, data_dir))
    next_snapshot(spark, path, arrived.limit(0), lambda stored: incident_files.newest_rows(stored.unionByName(arrived)))
    stored = place_path(path, newest_version(spark, path))
    shown = ", ".join(["incident_id", "file_number", *INCIDENT_COLUMNS])
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {shown} FROM parquet.`{stored}` WHERE withdrawn IS NOT TRUE")
    return spark.table(table)


def earlier_epochs(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What earlier runs wrote to ``path``, with the number of the run as ``epoch``; no rows before the first run."""
    with_epoch = T.StructType([*schema, T.StructField("epoch", T.IntegerType())])
    rows = read_epochs(spark, path, with_epoch)
    rows = spark.createDataFrame([], with_epoch) if rows is None else rows
    return rows if before is None else rows.where(F.col("epoch") < before)


def sector_counts_from_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None, table: str = "sector_counts") -> DataFrame:
    """Keep the counts behind both sector reports current from the newly arrived files in ``data_dir``.

    With a ``state_dir``, only the new files are counted: what they change is taken from and
    added to the counts stored there. The view ``table`` always shows the current counts.
    """
    path = state_dir.rstrip("/") if state_dir else fresh_path(spark, "sector-counts")
    arrived = incident_files.sector_marks(incident_files.conform_files(incident_rows(spark, data_dir)))
    previous = newest_version(spark, f"{path}/sector-counts")
    number = previous[0] + 1 if previous else 0
    log_schema = arrived.withColumn("before", F.col("counts")).schema
    # Changes of a run that stopped before its counts were recorded are not read, but written anew.
    stored = earlier_epochs(spark, f"{path}/incident-marks", log_schema, number).select(arrived.columns)
    write_epoch(incident_files.changed_marks(stored, arrived), f"{path}/incident-marks", number)
    changed = spark.read.schema(log_schema).parquet(epoch_path(f"{path}/incident-marks", number))
    no_counts = changed.where("false").select("counts.*")
    counts = read_version(spark, f"{path}/sector-counts", previous, no_counts)
    write_version(incident_files.moved_counts(counts, changed), f"{path}/sector-counts", previous, number)
    current = place_path(f"{path}/sector-counts", newest_version(spark, f"{path}/sector-counts"))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{current}`")
    return spark.table(table)


def incident_knowledge_as_of(spark: SparkSession, data_dir: str, state_dir: str | None = None, table: str = "incident_versions") -> DataFrame:
    """Add the newly arrived files in ``data_dir`` to the record of every state the incident table was in.

    With a ``state_dir``, earlier files need not be read again, and only what changed is
    written. The view ``table`` shows all versions: those with ``from_arrival_id`` up to an
    arrival whose ``to_arrival_id`` is later or NULL are the table as it was known then.
    """
    path = f"{state_dir.rstrip('/') if state_dir else fresh_path(spark, 'incident-knowledge')}/incident-changes"
    arrived = incident_files.conform_files(incident_rows(spark, data_dir), "arrived_at")
    number = earlier_epochs(spark, path, arrived.schema).agg(F.coalesce(F.max("epoch"), F.lit(-1)) + 1).first()[0]
    stored = earlier_epochs(spark, path, arrived.schema, number).drop("epoch")
    write_epoch(incident_files.new_changes(stored, arrived), path, number)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {incident_files.VERSIONS_SQL.format(changes=f'parquet.`{path}`')}")
    return spark.table(table)


def breach_notice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organisation of the incident feed that each regulator notice concerns."""
    return linkage.breach_notice_links(spark.read.parquet(feed_path(data_dir)), spark.read.parquet(f"{data_dir.rstrip('/')}/breach_notices.parquet"))


def incident_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a new country-partitioned table and read it back in schema order."""
    table = f"{job_database(spark)}.{fresh_table_name('incidents_by_country')}"
    tables.partitioned_load(incidents(spark, data_dir), table, by="country")
    return tables.read_table(spark, table)


def incident_year_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a new table partitioned by parsed year and read it back."""
    table = f"{job_database(spark)}.{fresh_table_name('incidents_by_year')}"
    tables.partitioned_load(incidents(spark, data_dir), table, by="year")
    return tables.read_table(spark, table)


def incident_bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a country-partitioned table with 3 buckets on attacker and read it back."""
    table = f"{job_database(spark)}.{fresh_table_name('incidents_bucketed')}"
    tables.bucketed_load(incidents(spark, data_dir), table)
    return tables.read_table(spark, table)


def incident_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed rows as legacy delimited text and read them back with the fixed schema.

    Rows that the format cannot carry (a value holds U+0001 or a line break, or equals
    ``\\N``) are kept whole as Parquet in the folder ``set-apart`` beside the text.
    """
    path = out_dir.rstrip("/") if out_dir else fresh_path(spark, "incidents-text")
    delimited.write_delimited(incidents(spark, data_dir), f"{path}/text", set_apart=f"{path}/set-apart")
    return delimited.read_delimited(spark, f"{path}/text", INCIDENT_SCHEMA)


_UNWRITABLE_SQL = " OR ".join(f"coalesce(regexp_matches({c}::VARCHAR, '[\\x01\\n\\r]') OR {c}::VARCHAR = '\\N', false)" for c in INCIDENT_COLUMNS)
INCIDENT_TEXT_ROUNDTRIP_SQL = reports.PARSED_INCIDENTS_SQL + f"SELECT * FROM parsed WHERE NOT ({_UNWRITABLE_SQL})"


def _export(spark: SparkSession, report: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Materialise a report once, export it in place of the last export of that name, and return the same rows."""
    fixed = materialize(report, name + "-rows")
    export.export_csv(fixed, f"{out_dir.rstrip('/') if out_dir else work_root(spark) + '/breachlake/exports'}/{name}")
    return fixed


def unencrypted_breaches_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the report to ``unencrypted-breaches`` in ``out_dir``, or in the shared exports folder."""
    return _export(spark, reports.unencrypted_breaches(incidents(spark, data_dir)), "unencrypted-breaches", out_dir)


def most_targeted_sectors_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the report to ``most-targeted-sectors`` in ``out_dir``, or in the shared exports folder."""
    return _export(spark, reports.most_targeted_sectors(incidents(spark, data_dir)), "most-targeted-sectors", out_dir)


def incident_public_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The incident feed in a form fit for publication: at least 10 rows share every blurred combination.

    Rows that are repeated whole count once. How much detail each column lost is exported to
    ``public-release-detail`` in ``out_dir``, or in the shared exports folder.
    """
    blurred = materialize(release.blur_incidents(conform_incidents(raw_feed(spark, data_dir).distinct())), "public-release")
    _export(spark, release.detail_lost(blurred), "public-release-detail", out_dir)
    return release.released(blurred)


def breach_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the incident table once and run the fixed reports over it.

    Returns one long table: ``report`` (its name), ``position`` (1-based order
    within an ordered report, NULL for the unordered ones) and ``row`` (the
    report row as JSON). Every report reads the same loaded table.
    """
    table = f"{job_database(spark)}.{fresh_table_name('incidents')}"
    tables.table_load(incidents(spark, data_dir), table)
    loaded = tables.read_table(spark, table)
    unordered = {"distinct_attack_types", "attack_type_counts"}
    parts = []
    for name, report in reports.report_suite(loaded).items():
        row = F.to_json(F.struct(*[F.col(c) for c in report.columns]), {"ignoreNullFields": "false"})
        if name in unordered:
            part = report.select(F.lit(name).alias("report"), F.lit(None).cast("int").alias("position"), row.alias("row"))
        else:
            # Reports here are top-k cuts of at most 50 rows, so numbering them
            # in one window touches only those rows.
            ordered = report.withColumn("_seq", F.monotonically_increasing_id())
            part = ordered.select(
                F.lit(name).alias("report"),
                F.row_number().over(Window.orderBy("_seq")).cast("int").alias("position"),
                row.alias("row"),
            )
        parts.append(part)
    suite = parts[0]
    for part in parts[1:]:
        suite = suite.unionByName(part)
    return suite

