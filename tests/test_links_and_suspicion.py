"""Notices linked to organisations, and suspicion spread over shared clients."""

import numpy as np
import pytest
from oracle import duck
from pyspark.sql import functions as F

from breachlake.operators import linkage, logins, suspicion
from breachlake.plans import account_jobs, incident_jobs


def links_of(spark, organisations, names):
    incidents = spark.createDataFrame([(n,) for n in organisations], "organisation string")
    notices = spark.createDataFrame(list(enumerate(names)), "notice_id long, organisation string")
    return {r.notice_id: r for r in linkage.breach_notice_links(incidents, notices).collect()}


def test_notices_agree_with_register_numbers(spark, data_root):
    """The numbers are no input of the links; they only tell whether these are right."""
    data_dir = f"{data_root}/sf0.1"
    links = incident_jobs.breach_notice_links(spark, data_dir)
    notices = spark.read.parquet(f"{data_dir}/breach_notices.parquet").select("notice_id", "register_number", F.col("organisation").alias("spelling"))
    joined = links.join(notices, "notice_id").toPandas()
    assert len(joined) == notices.count() == joined.notice_id.nunique()
    assert (joined.organisation.isna() == joined.match_probability.isna()).all() and joined.match_probability.dropna().between(0, 1).all()
    assert joined[joined.spelling.isna()].organisation.isna().all()
    known = {r.organisation for r in spark.read.parquet(f"{data_dir}/incidents.parquet").select("organisation").distinct().collect()}
    assert set(joined.organisation.dropna()) <= known
    key = spark.createDataFrame([(x,) for x in {*joined.spelling.dropna(), *known} - {None}], "name string")
    keys = {r.name: r.key for r in key.select("name", linkage.match_key(linkage.name_words("name")).alias("key")).collect()}
    joined["exact"] = [keys.get(s, 0) == keys.get(o, 1) for s, o in zip(joined.spelling, joined.organisation)]
    numbers = joined[joined.exact & joined.register_number.notna()].groupby("organisation").register_number.agg(lambda n: n.mode()[0])
    joined["number"] = joined.organisation.map(numbers)
    both = joined.dropna(subset=["number", "register_number"])
    assert len(both) > 1000 and (both.number == both.register_number).mean() > 0.97
    to_find = joined[joined.register_number.isin(numbers)]
    assert (to_find.number == to_find.register_number).mean() > 0.95
    assert not joined[joined.spelling.map(keys).isin({keys[o] for o in known if o}) & joined.organisation.isna() & joined.spelling.notna()].size


def test_names_that_match_by_rule(spark):
    organisations = ["Ärzte & Söhne GmbH", "arzte sohne", "O'Neil Bank, Inc.", "Inc", "Co Co", "***", "株式会社", None]
    found = links_of(spark, organisations, ["ARZTE-SOHNE CORP.", "oneil bank", "INC.", "co", "?", "株式会社 Ltd", None, "", "Nobody Knows"])
    assert [found[k].organisation for k in range(9)] == ["arzte sohne", "O'Neil Bank, Inc.", "Inc", "Co Co", "***", "株式会社", None, "***", None]
    assert all((found[k].match_probability is None) == (found[k].organisation is None) for k in found)


def test_slips_and_shortened_words(spark):
    """Names are invented; each organisation also has notices that spell it right, from which the odds are learned."""
    first = ["Brindal", "Quorvex", "Tamelso", "Yustrim", "Halvorne", "Zephilo", "Murkand", "Ostriva"]
    second = ["University Group", "Health Department", "Motors", "Media"]
    organisations = [f"{a} {b}" for a in first for b in second]
    typed = ["Brnidal Motors", "Quorvx University Group", "Tamelso Univ. Grp.", "Yustrim Health Dept.", "Halvvorne Media Ltd", "Zephilo Minerals", "Motors"]
    found = links_of(spark, organisations, organisations * 3 + typed)
    got = [found[len(organisations) * 3 + k].organisation for k in range(len(typed))]
    assert got == ["Brindal Motors", "Quorvex University Group", "Tamelso University Group", "Yustrim Health Department", "Halvorne Media", None, None]


def test_no_names(spark):
    assert links_of(spark, [], ["A B", None])[0].organisation is None
    assert links_of(spark, ["A B"], []) == {}


def solved(links, starts):
    """The same equations, solved as one dense system."""
    logins_, clients = (sorted({link[k] for link in links}) for k in (0, 1))
    weight = np.zeros((len(logins_), len(clients)))
    for login, client, w in links:
        weight[logins_.index(login), clients.index(client)] = w
    both = np.block([[np.zeros((len(logins_),) * 2), weight], [weight.T, np.zeros((len(clients),) * 2)]])
    start = np.array([0.0] * len(logins_) + [float(c in starts) for c in clients])
    risk = np.linalg.solve(np.eye(len(both)) - (both / both.sum(axis=0)) / 2, start / 2)
    assert abs(risk.sum() - len(starts & set(clients))) < 1e-9
    return dict(zip(logins_, risk))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_risk_solves_the_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    links = con.execute(logins.NORMALISED_ATTEMPTS_SQL + """, known AS (SELECT * FROM judged JOIN attempt_clients USING (request_id) WHERE role IS NOT NULL)
        SELECT login, 'a ' || client_address, count(*) FROM known WHERE client_address IS NOT NULL GROUP BY ALL
        UNION ALL SELECT login, 'd ' || device, count(*) FROM known WHERE device IS NOT NULL GROUP BY ALL""").fetchall()
    hostile = {"a " + r[0] for r in con.execute(logins.CREDENTIAL_STUFFING_TAKEOVERS_SQL).fetchall()}
    expected = solved(links, hostile)
    found = {r.login: r.risk for r in account_jobs.account_risk_ranking(spark, data_dir).collect()}
    assert found.keys() == {r[0] for r in con.execute("SELECT DISTINCT login FROM accounts").fetchall()}
    assert hostile and sum(r > 0 for r in found.values()) > 0
    for login, risk in found.items():
        assert abs(risk - expected.get(login, 0)) <= 1e-6


def test_walk_over_a_hub_and_an_unconnected_part(spark):
    links = [(f"login{i}", "hub", 1 + i % 3) for i in range(400)] + [("login1", "bad", 5), ("apart", "alone", 2)]
    table = spark.createDataFrame(links, "login string, client string, weight long")
    found = {r.login: r.risk for r in suspicion.walk(table, spark.createDataFrame([("bad",), ("nowhere",)], "client string")).collect()}
    expected = solved(links, {"bad"})
    assert all(abs(found.get(login, 0) - risk) <= 1e-6 for login, risk in expected.items()) and "apart" not in found
    assert suspicion.walk(table, spark.createDataFrame([], "client string")).collect() == []
