"""Spread suspicion from hostile addresses to the account logins they share clients with.

Logins on one side and client addresses and devices on the other form a graph, linked by
admitted attempts. Suspicion starts at the hostile addresses and walks along the links:
half of it stays with every start, the other half is passed on, so logins near to a hostile
address, or tied to it in several ways, gather most (personalised PageRank).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.operators.logins import hostile_addresses, judge_attempts, normalised_attempts
from breachlake.session import materialize

#: Suspicion that may be missing from a login when the walk is stopped.
LEFT_OVER = 5e-7
#: Steps of the walk from one stored state to the next.
STEPS_PER_JOB = 3


def client_links(accounts: DataFrame, attempts: DataFrame, clients: DataFrame) -> DataFrame:
    """``(login, client_address, device, refused, admitted)``: distinct attempts with a known client, counted."""
    judged = judge_attempts(accounts, normalised_attempts(attempts))
    known = clients.where("client_address is not null or device is not null").select("request_id", "client_address", "device")
    admitted = F.col("role").isNotNull()
    counts = F.count_if(~admitted).alias("refused"), F.count_if(admitted).alias("admitted")
    return judged.join(known, "request_id").groupBy("login", "client_address", "device").agg(*counts)


def walk(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The suspicion of each login, as ``(login, risk)``; logins that no start is connected to have no row.

    ``links(login, client, weight)`` has one row per login and client, and ``starts(client)``
    the clients where suspicion begins. A step goes from clients to logins and back, and
    leaves a quarter of what was still to be shared out. So the number of steps depends only on
    the number of starts. Each step is two joins and two sums that are partial before the
    shuffle; no task gathers the links of a busy client.
    """

    def numbered(of: str) -> DataFrame:
        """Short numbers for the names, which would make up most of what each step sends."""
        weights = links.groupBy(of).agg(F.sum("weight").alias(f"{of}_weight"))
        return materialize(weights.withColumn(f"{of}_number", F.monotonically_increasing_id()), f"{of}-numbers")

    logins, clients = numbered("login"), numbered("client")
    starts = starts.join(clients, "client").select(F.col("client_number").alias("client"))
    links = links.join(logins, "login").join(clients, "client")
    links = materialize(links.select(F.col("login_number").alias("login"), F.col("client_number").alias("client"), (F.col("weight") / F.col("login_weight")).alias("to_client"), (F.col("weight") / F.col("client_weight")).alias("to_login")), "client-links")
    starts = materialize(starts.select("client", F.lit(0.5).alias("suspicion")), "hostile-clients")
    count = starts.count()
    steps = max(1, math.ceil(math.log(max(1, count) / LEFT_OVER, 4)))

    def passed_on(state: DataFrame, source: str, target: str) -> DataFrame:
        passed: Column = F.sum(F.col("suspicion") * F.col(f"to_{target}") / 2)
        return links.join(state, source).groupBy(target).agg(passed.alias("suspicion"))

    state = starts
    for step in range(1, steps + 1):
        back = passed_on(passed_on(state, "client", "login"), "login", "client")
        state = back.union(starts).groupBy("client").agg(F.sum("suspicion").alias("suspicion"))
        if step % STEPS_PER_JOB == 0:
            state = materialize(state, "suspicion")
    risks = passed_on(state, "client", "login").toDF("login_number", "risk")
    return risks.join(logins, "login_number").select("login", "risk")


def account_risk_ranking(accounts: DataFrame, attempts: DataFrame, clients: DataFrame, threshold: int = 20) -> DataFrame:
    """``(login, risk)`` for each distinct login of ``accounts``.

    Hostile are the addresses that were refused on ``threshold`` or more logins. The risk is 0 for a
    login without admitted attempts or without a connection to a hostile address. Over all
    logins, addresses and devices, suspicion adds up to the number of hostile addresses with admitted attempts.
    """
    counts = materialize(client_links(accounts, attempts, clients), "attempts-by-client")
    per_login = counts.where("client_address is not null").groupBy("client_address", "login").agg(F.sum("refused").alias("refused"))
    # An address and a device are different clients even if they are written alike.
    client = F.explode(F.array(F.concat(F.lit("address "), "client_address"), F.concat(F.lit("device "), "device")))
    links = counts.where("admitted > 0").select("login", client.alias("client"), "admitted").where("client is not null")
    links = links.groupBy("login", "client").agg(F.sum("admitted").alias("weight"))
    starts = hostile_addresses(per_login, threshold).select(F.concat(F.lit("address "), "client_address").alias("client"))
    return accounts.select("login").distinct().join(walk(links, starts), "login", "left").fillna(0.0, ["risk"])
