import pytest
from oracle import assert_same

from breachlake.operators import reports, summaries
from breachlake.plans import incident_jobs

ORDERED = [
    ("incidents_by_year", reports.INCIDENTS_BY_YEAR_SQL),
    ("largest_breaches", reports.LARGEST_BREACHES_SQL),
    ("unencrypted_breaches", reports.UNENCRYPTED_BREACHES_SQL),
    ("most_targeted_sectors", reports.MOST_TARGETED_SECTORS_SQL),
    ("fraud_by_sector", reports.FRAUD_BY_SECTOR_SQL),
    ("attack_vector_counts", reports.ATTACK_VECTOR_COUNTS_SQL),
    ("attack_vectors_by_year", reports.ATTACK_VECTORS_BY_YEAR_SQL),
    ("attack_vectors_by_year_all", reports.ATTACK_VECTORS_BY_YEAR_ALL_SQL),
    ("attack_vector_year_counts", reports.ATTACK_VECTOR_YEAR_COUNTS_SQL),
]

UNORDERED = [
    ("distinct_attack_types", reports.DISTINCT_ATTACK_TYPES_SQL),
    ("attack_type_counts", reports.ATTACK_TYPE_COUNTS_SQL),
    ("sector_year_counts", summaries.SECTOR_YEAR_COUNTS_SQL),
    ("country_incident_counts", summaries.COUNTRY_INCIDENT_COUNTS_SQL),
    ("attack_type_year_counts", summaries.ATTACK_TYPE_YEAR_COUNTS_SQL),
    ("organisation_breach_history", summaries.ORGANISATION_BREACH_HISTORY_SQL),
    ("repeated_incident_pairs", summaries.REPEATED_INCIDENT_PAIRS_SQL),
    ("exposure_flag_counts", summaries.EXPOSURE_FLAG_COUNTS_SQL),
    ("users_affected_by_attack_type", summaries.USERS_AFFECTED_BY_ATTACK_TYPE_SQL),
    ("top_vector_per_year", summaries.TOP_VECTOR_PER_YEAR_SQL),
    ("incidents_running_total_by_year", summaries.INCIDENTS_RUNNING_TOTAL_BY_YEAR_SQL),
    ("unencrypted_breaches_by_country", summaries.UNENCRYPTED_BREACHES_BY_COUNTRY_SQL),
    ("fraud_share_by_sector", summaries.FRAUD_SHARE_BY_SECTOR_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_ordered_report_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(incident_jobs, name)(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_summary_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(incident_jobs, name)(spark, data_dir), data_dir, sql)
