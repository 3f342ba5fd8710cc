"""The physical plans keep filters and column selection at the scan and avoid full sorts."""

import contextlib
import io

from breachlake.operators import reports
from breachlake.plans import incident_jobs
from breachlake.session import fresh_table_name, job_database
from breachlake.sources import tables


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_top_k_without_global_sort(spark, sf01):
    plan = plan_text(incident_jobs.largest_breaches(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = plan_text(incident_jobs.most_targeted_sectors(spark, sf01))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "sector" in read_schema and "year" in read_schema and "summary" not in read_schema


def test_text_filters_reach_the_scan(spark, sf01):
    plan = plan_text(incident_jobs.attack_vector_counts(spark, sf01))
    assert "PushedFilters: [IsNotNull(attack_vector), Not(EqualTo(attack_vector,NA))]" in plan


def test_partial_aggregation_before_shuffle(spark, sf01):
    plan = plan_text(incident_jobs.sector_year_counts(spark, sf01))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_year_partitioned_table_prunes_partitions(spark, sf001):
    rows = incident_jobs.incidents(spark, sf001)
    table = f"{job_database(spark)}.{fresh_table_name('year_prune_test')}"
    tables.partitioned_load(rows, table, by="year")
    plan = plan_text(reports.most_targeted_sectors(tables.read_table(spark, table)))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_bucketed_table_groups_without_shuffle(spark, sf001):
    rows = incident_jobs.incidents(spark, sf001)
    table = f"{job_database(spark)}.{fresh_table_name('bucket_plan_test')}"
    tables.bucketed_load(rows, table, by="country", bucket_by="organisation", buckets=4)
    grouped = spark.table(table).groupBy("organisation").count()
    assert "Exchange hashpartitioning" not in plan_text(grouped)
