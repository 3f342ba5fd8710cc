"""Separators at the end of values, empty partitions, huge counts, renames that keep a login, names in any script."""

import pytest
from pyspark.sql import functions as F

from breachlake.functions.text import is_padded, parse_year, strip_outer_control
from breachlake.operators.clusters import organisation_name_clusters
from breachlake.operators.replay import request_replay_sequential
from breachlake.operators.summaries import country_incident_counts
from breachlake.schema import INCIDENT_COLUMNS, SIGNUP_SCHEMA
from breachlake.session import fresh_table_name, job_database
from breachlake.sources import tables


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_line_separators_are_no_white_space(spark, end):
    row = spark.createDataFrame([(f"2017{end}", f"\x00 pw {end}", f" 2017{end}")], "year string, password string, padded string")
    got = row.select(parse_year("year"), strip_outer_control("password"), is_padded("year"), is_padded("padded")).first()
    assert tuple(got) == (None, f"pw {end}", False, True)


def _incidents(spark, countries):
    rows = spark.createDataFrame([(c,) for c in countries], "country string")
    return rows.select(*(c if c == "country" else F.lit(1).cast("long").alias(c) if c == "number_of_users_affected" else F.lit("x").alias(c) for c in INCIDENT_COLUMNS))


@pytest.mark.parametrize("load", [tables.partitioned_load, tables.bucketed_load])
def test_empty_countries_stay_apart_from_missing_ones(spark, load):
    table = f"{job_database(spark)}.{fresh_table_name('empty_countries')}"
    load(_incidents(spark, ["", None, "USA", "\u2205", "a/b"]), table)
    assert {r.country for r in tables.read_table(spark, table).collect()} == {"", None, "USA", "\u2205", "a/b"}
    if load is tables.partitioned_load:
        tables.partition_overwrite(_incidents(spark, ["", ""]), table)
        countries = [r.country for r in tables.read_table(spark, table).collect()]
        assert sorted(countries, key=str) == ["", "", None, "USA", "a/b", "\u2205"]


def test_a_total_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([("A", 2**63 - 1), ("A", 5), ("B", 7)], "country string, number_of_users_affected long")
    assert {r.country: r.users_affected for r in country_incident_counts(rows).collect()} == {"A": None, "B": 7}


@pytest.mark.parametrize("partitions", [1, 3])
def test_a_rename_may_keep_the_login(spark, partitions):
    account = "user_id long, first_name string, last_name string, role string, login string, password_hash string, created_at timestamp"
    accounts = spark.createDataFrame([(1, "Maria", "Santos", "User", "sanmar", "ab", None)], account)
    renames = spark.createDataFrame([(8, "sanmar", "Mario", "Santos", None), (9, "sanmar", "Marta", "Santos", None)][::-1], "request_id long, login string, first_name string, last_name string, requested_at timestamp")
    none = spark.createDataFrame([], "request_id long, login string, password string, requested_at timestamp")
    replayed = request_replay_sequential(accounts, spark.createDataFrame([], SIGNUP_SCHEMA), renames.repartition(partitions), none, none.drop("password"))
    assert [(r.first_name, r.login) for r in replayed.collect()] == [("Marta", "sanmar")]


def test_organisations_in_any_script_and_with_numbers(spark):
    names = ["東京 ABC", "大阪 ABC", "Банк Москва", "БАНК МОСКВА", "Springfield School 12", "Springfield School 13", "Springfeld School 12"]
    found = organisation_name_clusters(spark.createDataFrame([(n,) for n in names], "organisation string")).collect()
    cluster = {r.organisation: r.cluster_id for r in found}
    assert len(set(cluster.values())) == 5
    assert cluster[names[2]] == cluster[names[3]] and cluster[names[4]] == cluster[names[6]]
