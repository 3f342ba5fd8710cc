import contextlib
import io
import os
from collections import Counter

import pytest
from oracle import assert_same

from breachlake.operators import quality, reports
from breachlake.plans import incident_jobs
from breachlake.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA, RAW_INCIDENT_SCHEMA
from breachlake.session import fresh_path, fresh_table_name, job_database
from breachlake.sources import delimited, export, tables
from breachlake.sources.feed import FeedShapeError, conform_incidents, name_by_position, read_feed_csv

ALL_PARSED = reports.PARSED_INCIDENTS_SQL + "SELECT * FROM parsed"


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA)


def _row(**values):
    base = {c: "x" for c in INCIDENT_COLUMNS}
    base.update(values)
    return tuple(base[c] for c in INCIDENT_COLUMNS)


def test_parsing_of_year_and_user_count(spark):
    texts = ["NA", "12.7", "1,000", "1e6", "", " 12 ", "3000000000", "+7", "-3", "2O17", None, "\t2017\n",
             "99999999999999999999"]
    rows = [_row(year=t, number_of_users_affected=t) for t in texts]
    got = [(r.year, r.number_of_users_affected) for r in conform_incidents(_raw(spark, rows)).collect()]
    assert got == [
        (None, None), (None, None), (None, None), (None, None), (None, None), (12, 12),
        (None, 3000000000), (7, 7), (-3, -3), (None, None), (None, None), (2017, 2017), (None, None),
    ]


def test_other_columns_are_copied_exactly(spark):
    row = _row(organisation=' Acme, "Inc" \\ ', sector="health ", country="USA/Canada", attack_type="NA")
    out = conform_incidents(_raw(spark, [row])).first()
    assert out.organisation == ' Acme, "Inc" \\ ' and out.sector == "health " and out.attack_type == "NA"


def test_wrong_width_is_refused(spark):
    narrow = spark.createDataFrame([tuple("x" * 21)], [f"c{i}" for i in range(21)])
    wide = spark.createDataFrame([tuple("x" * 23)], [f"c{i}" for i in range(23)])
    for df in (narrow, wide):
        with pytest.raises(FeedShapeError):
            name_by_position(df)


def test_csv_feed_by_position_and_rerun(spark, tmp_path):
    # Made-up feed rows with commas, quotes, a line break and an empty field.
    rows = [
        _row(organisation='Acme, "Inc"', summary="line\nbreak", year=" 2016"),
        _row(organisation="", summary=None, year="NA"),
    ]
    src = str(tmp_path / "feed")
    header = ",".join(f"Col{i}" for i in range(22))
    with open(os.path.join(src + ".csv"), "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            fields = []
            for v in r:
                fields.append("\\N" if v is None else '"' + v.replace('"', '""') + '"')
            fh.write(",".join(fields) + "\n")
    feed = read_feed_csv(spark, src + ".csv", null_value="\\N")
    table = f"{job_database(spark)}.{fresh_table_name('incidents_test')}"
    tables.table_load(conform_incidents(feed), table)
    tables.table_load(conform_incidents(feed), table)
    out = tables.read_table(spark, table).collect()
    assert len(out) == 2
    by_year = {r.year: r for r in out}
    assert by_year[2016].organisation == 'Acme, "Inc"' and by_year[2016].summary == "line\nbreak"
    assert by_year[None].organisation == "" and by_year[None].summary is None


def test_csv_feed_with_wrong_width_is_refused(spark, tmp_path):
    path = str(tmp_path / "narrow.csv")
    with open(path, "w") as fh:
        fh.write(",".join(f"c{i}" for i in range(21)) + "\n" + ",".join("x" * 21) + "\n")
    with pytest.raises(FeedShapeError):
        read_feed_csv(spark, path)


@pytest.mark.parametrize(
    "job", ["incident_partitioned_load", "incident_year_partitioned_load", "incident_bucketed_load"]
)
def test_table_layouts_read_back_every_row(spark, sf01, job):
    df = getattr(incident_jobs, job)(spark, sf01)
    assert df.columns == INCIDENT_COLUMNS
    assert_same(df, sf01, ALL_PARSED)


def test_partitioned_append_doubles_and_prunes(spark, odd_dir):
    rows = incident_jobs.incidents(spark, odd_dir)
    table = f"{job_database(spark)}.{fresh_table_name('by_country_test')}"
    tables.partitioned_load(rows, table)
    tables.partitioned_load(rows, table)
    assert spark.table(table).count() == 2 * rows.count()
    plan = plan_text(spark.table(table).where("country = 'USA'"))
    assert "PartitionFilters: [isnotnull(country" in plan
    assert spark.table(table).where("country = 'USA/Canada'").count() == 2 * rows.where("country = 'USA/Canada'").count()
    assert spark.table(table).where("country IS NULL").count() == 2 * rows.where("country IS NULL").count()


def test_partition_overwrite_replaces_only_batch_countries(spark, odd_dir):
    rows = incident_jobs.incidents(spark, odd_dir)
    table = f"{job_database(spark)}.{fresh_table_name('overwrite_test')}"
    tables.partitioned_load(rows, table)
    batch = rows.where("attacker = 'Internal'")
    tables.partition_overwrite(batch, table)
    after = tables.read_table(spark, table)
    batch_countries = {r.country for r in batch.select("country").distinct().collect()}
    for r in rows.select("country").distinct().collect():
        c = r.country
        cond = "country IS NULL" if c is None else f"country = '{c}'"
        expected = (batch if c in batch_countries else rows).where(cond).count()
        assert after.where(cond).count() == expected
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "static"


def test_bucket_spec_recorded(spark, sf001):
    rows = incident_jobs.incidents(spark, sf001)
    table = f"{job_database(spark)}.{fresh_table_name('bucketed_test')}"
    tables.bucketed_load(rows, table)
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert detail.get("Num Buckets") == "3"
    assert "attacker" in detail.get("Bucket Columns", "")


def test_delimited_round_trip_keeps_values(spark):
    # Made-up rows: empty string against NULL, outer spaces, quotes, commas, backslashes.
    rows = [_row(organisation="", summary=None, year="2016"), _row(organisation=' a,"b"\\ ', year="NA")]
    parsed = conform_incidents(_raw(spark, rows))
    path = fresh_path(spark, "delimited-test")
    delimited.write_delimited(parsed, path)
    back = delimited.read_delimited(spark, path, INCIDENT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, parsed.collect()), key=repr)


@pytest.mark.parametrize("bad", ["a\u0001b", "line\nbreak", "cr\rhere", "\\N"])
def test_delimited_refuses_values_it_cannot_carry(spark, bad):
    parsed = conform_incidents(_raw(spark, [_row(summary=bad)]))
    path = fresh_path(spark, "delimited-bad")
    with pytest.raises(delimited.UnwritableValueError):
        delimited.write_delimited(parsed, path)


def test_text_roundtrip_job(spark, sf01):
    assert_same(incident_jobs.incident_text_roundtrip(spark, sf01), sf01, ALL_PARSED)


def test_exports_replace_earlier_files(spark, sf01):
    report = reports.most_targeted_sectors(incident_jobs.incidents(spark, sf01))
    path = fresh_path(spark, "export-test")
    export.export_csv(report, path)
    export.export_csv(report, path)
    back = export.read_export(spark, path, "sector string, incidents bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    first = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert not first.startswith("sector")


def test_quality_profile_and_quarantine(spark, odd_dir):
    assert_same(incident_jobs.incident_quality_profile(spark, odd_dir), odd_dir, quality.INCIDENT_QUALITY_PROFILE_SQL)
    assert_same(
        quality.quarantine_rows(incident_jobs.raw_feed(spark, odd_dir)), odd_dir, quality.INCIDENT_CONFORM_QUARANTINE_SQL
    )
    held = incident_jobs.incident_conform_quarantine(spark, odd_dir)
    assert held.columns[-1] == "bad_columns"


def test_report_invariants(spark, odd_dir):
    rows = incident_jobs.incidents(spark, odd_dir)
    types = {r.attack_type for r in reports.distinct_attack_types(rows).collect()}
    counts = {r.attack_type: r.incidents for r in reports.attack_type_counts(rows).collect()}
    assert types == set(counts)
    per_vector = {r.attack_vector: r.incidents for r in reports.attack_vector_counts(rows, limit=None).collect()}
    summed = {}
    for r in reports.attack_vector_year_counts(rows).collect():
        summed[r.attack_vector] = summed.get(r.attack_vector, 0) + r.incidents
    assert summed == per_vector
    assert reports.attack_vectors_by_year(rows, limit=None).count() == sum(per_vector.values())
    assert sorted(map(tuple, reports.most_targeted_sectors(rows.repartition(7)).collect())) == sorted(
        map(tuple, reports.most_targeted_sectors(rows).collect())
    )


def test_empty_feed(spark):
    empty = conform_incidents(spark.createDataFrame([], RAW_INCIDENT_SCHEMA))
    for name, report in reports.report_suite(empty).items():
        assert report.count() == 0, name


def test_csv_ingest_infers_types_and_names_a_view(spark, tmp_path):
    from breachlake.sources.feed import csv_ingest

    path = str(tmp_path / "small.csv")
    with open(path, "w") as fh:
        fh.write("Year,Organisation\n2015,Alder\n2016,Birch\n")
    df = csv_ingest(spark, path, infer_schema=True, view="small_feed")
    assert dict(df.dtypes)["Year"] == "int"
    assert spark.sql("SELECT count(*) FROM small_feed").first()[0] == 2


def test_text_roundtrip_sets_apart_what_the_format_cannot_carry(spark, data_root, tmp_path):
    """At this size the feed holds line breaks and the literal ``\\N`` in summaries."""
    feed = incident_jobs.incidents(spark, f"{data_root}/sf0.1")
    back = Counter(incident_jobs.incident_text_roundtrip(spark, f"{data_root}/sf0.1", str(tmp_path)).collect())
    apart = Counter(spark.read.parquet(f"{tmp_path}/set-apart").select(INCIDENT_COLUMNS).collect())
    assert apart and all(any(v == "\\N" or set(str(v)) & set("\1\n\r") for v in row) for row in apart)
    assert not any(v == "\\N" or set(str(v)) & set("\1\n\r") for row in back for v in row)
    assert back + apart == Counter(feed.collect())


def test_loads_and_exports_replace_what_the_last_run_left(spark, data_root, tmp_path):
    table = f"{job_database(spark)}.incidents_replaced"
    for folder in ("sf0.01", "sf0.001"):
        incident_jobs.incident_table_load(spark, f"{data_root}/{folder}", table)
        exported = [job(spark, f"{data_root}/{folder}", str(tmp_path)) for job in (incident_jobs.unencrypted_breaches_export, incident_jobs.most_targeted_sectors_export)]
    assert spark.table(table).count() == incident_jobs.incidents(spark, f"{data_root}/sf0.001").count()
    assert incident_jobs.most_targeted_sectors(spark, f"table:{table}").collect() == exported[1].collect()
    for rows, name in zip(exported, ("unencrypted-breaches", "most-targeted-sectors")):
        assert export.read_export(spark, f"{tmp_path}/{name}", rows.schema).collect() == rows.collect()


def test_partition_column_name_ignores_case(spark, sf001):
    rows = incident_jobs.incidents(spark, sf001)
    table = f"{job_database(spark)}.{fresh_table_name('by_year_upper')}"
    tables.partitioned_load(rows, table, by="Year")
    back = tables.read_table(spark, table)
    assert back.columns == INCIDENT_COLUMNS and back.count() == rows.count()
    assert back.where("year IS NULL").count() == rows.where("year IS NULL").count()
