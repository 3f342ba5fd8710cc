import duckdb
import pytest

from breachlake.operators import release
from breachlake.plans import incident_jobs
from breachlake.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA

GROUP = release.RELEASED[:7]


def groups(found):
    counts = {}
    for r in found:
        key = tuple(r[c] for c in GROUP)
        counts[key] = counts.get(key, 0) + 1
    return counts


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_no_incident_stands_out(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    found = incident_jobs.incident_public_release(spark, data, str(tmp_path)).collect()
    assert found and list(found[0].asDict()) == release.RELEASED
    assert len(found) == duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{data}/incidents.parquet')").fetchall()[0][0]
    assert min(groups(found).values()) >= 10
    detail = spark.read.csv(f"{tmp_path}/public-release-detail", "column string, known long, hidden long, lost double").collect()
    detail = {r["column"]: r for r in detail}
    assert set(detail) == set(release.BLURRED) and all(0 <= (r.lost or 0) <= 1 for r in detail.values())
    if len(found) >= 1000:
        assert all(sum(r[c] != "*" for r in found) >= len(found) / 2 for c in release.NAMES)
    if len(found) >= 10000:
        assert sum(r.year_from is not None and r.year_to < r.year_from + 10 for r in found) >= len(found) / 2
        assert sum(r.users_from is not None and r.users_to <= 100 * r.users_from for r in found) >= detail["number_of_users_affected"].known / 4


def incident(**values):
    return tuple(values.get(c) for c in INCIDENT_COLUMNS)


def test_ranges_hold_the_values_and_names_stay_or_become_stars(spark):
    """Invented incidents, with rare and missing values and extreme user counts."""
    users = [None, 0, -5, 7, 10**6, -(2**63), 2**63 - 1]
    rows = [
        incident(organisation=str(i), year=None if i % 50 == 0 else 1990 + i % 37, number_of_users_affected=users[i % 7], sector=["a", "b", None, "rare" if i < 9 else "*"][i % 4], country="X" if i % 3 else f"c{i}", organisation_size="Large")
        for i in range(600)
    ]
    found = release.blur_incidents(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()
    assert len(found) == 600 and min(groups(r.public for r in found).values()) >= 10
    for r in found:
        for name, column in release.NUMBERS.items():
            start, end = r.public[f"{name}_from"], r.public[f"{name}_to"]
            assert (start is None) == (end is None) and (start is None or start <= r[column] <= end)
        assert all(r.public[c] in (r[c], "*") for c in release.NAMES) and r.public.organisation_size == "Large"
    detail = {r["column"]: r for r in release.detail_lost(spark.createDataFrame(found, release.blur_incidents(spark.createDataFrame(rows, INCIDENT_SCHEMA)).schema)).collect()}
    assert detail["organisation_size"].lost == 0 and detail["country"].hidden == 200


@pytest.mark.parametrize("count", [0, 9, 10])
def test_small_tables(spark, count):
    rows = [incident(organisation=str(i), year=2000 + i, sector=str(i)) for i in range(count)]
    found = release.blur_incidents(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()
    assert {tuple(r.public) for r in found} == ({(2000, 2009, "*", None, None, None, None)} if count == 10 else set())
