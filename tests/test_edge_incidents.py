"""The reports over six hand-made incidents covering NA against NULL, ties, the 2015 boundary and 64-bit counts."""

import pytest

from breachlake.operators import reports
from breachlake.schema import INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA
from breachlake.sources.feed import conform_incidents

# Made-up incidents. Columns: organisation, year, sector, country, unencrypted,
# users, attack_type, attack_vector, fraud.
EDGE = [
    ("Alder", "2015", "Health", "USA", "Yes", "100", "Malware", "Phishing", "Yes"),
    ("Birch", "2016", "Health", "USA", "Yes", "100", "Malware", "Phishing", "No"),
    ("Cedar", "2016", "Retail", "USA/Canada", "Yes", None, "NA", "Phishing", "Yes"),
    ("Dogwood", "2017", "Retail", "Global", "NA", "3000000000", "Theft", "NA", "NA"),
    ("Elm", "2017", "Finance", None, "YES", "500", None, None, "Yes"),
    ("Fir", None, "Health", "UK", "No", "0", "Theft", "Device", "Yes"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for org, year, sector, country, unenc, users, atype, vector, fraud in EDGE:
        values = {c: "x" for c in INCIDENT_COLUMNS}
        values.update(
            organisation=org, year=year, sector=sector, country=country, absence_of_encryption=unenc,
            number_of_users_affected=users, attack_type=atype, attack_vector=vector,
            subsequent_fraudulent_use_of_data=fraud,
        )
        rows.append(tuple(values[c] for c in INCIDENT_COLUMNS))
    return conform_incidents(spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA)).cache()


def test_incidents_by_year(edge):
    got = [r.organisation for r in reports.incidents_by_year(edge).collect()]
    assert got == ["Fir", "Alder", "Birch", "Cedar", "Dogwood", "Elm"]


def test_largest_breaches(edge):
    got = [r.organisation for r in reports.largest_breaches(edge).collect()]
    assert got == ["Dogwood", "Elm", "Alder", "Birch", "Fir", "Cedar"]
    assert reports.largest_breaches(edge).first().number_of_users_affected == 3_000_000_000


def test_attack_types(edge):
    assert sorted(r.attack_type for r in reports.distinct_attack_types(edge).collect()) == ["Malware", "Theft"]
    assert sorted(map(tuple, reports.attack_type_counts(edge).collect())) == [("Malware", 2), ("Theft", 2)]


def test_unencrypted(edge):
    assert [r.organisation for r in reports.unencrypted_breaches(edge).collect()] == ["Alder", "Birch", "Cedar"]


def test_sectors(edge):
    assert list(map(tuple, reports.most_targeted_sectors(edge).collect())) == [
        ("Retail", 2), ("Finance", 1), ("Health", 1)
    ]
    assert list(map(tuple, reports.fraud_by_sector(edge).collect())) == [
        ("Health", 2), ("Finance", 1), ("Retail", 1)
    ]


def test_vectors(edge):
    assert list(map(tuple, reports.attack_vector_counts(edge).collect())) == [("Phishing", 3), ("Device", 1)]
    assert list(map(tuple, reports.attack_vectors_by_year(edge).collect())) == [
        (2016, "Phishing"), (2016, "Phishing"), (2015, "Phishing"), (None, "Device")
    ]
    assert list(map(tuple, reports.attack_vector_year_counts(edge).collect())) == [
        (2016, "Phishing", 2), (2015, "Phishing", 1), (None, "Device", 1)
    ]
