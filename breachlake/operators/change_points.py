"""Find when a login's refused attempts left their usual level, and for how long.

Refusals are counted per login and day. For each login a scan looks at every run of days and
asks how much likelier its count is if the run has a level of its own than if the login's refusals
follow the days as those of all other logins do (a log-likelihood ratio). The run with the highest
ratio is a raised period if chance alone would hardly reach that ratio anywhere. What is left of the
login's days is then scanned again without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.text import day_utc
from breachlake.operators.logins import judge_attempts, normalised_attempts

#: Least log-likelihood ratio. Refusals at random times reach it for fewer than one login in a hundred.
LEAST_RATIO = 14.0
#: Days on which a login was refused that one raised period spans at most; a longer one is the usual level.
LONGEST = 120
#: Refusals that every day counts as having besides those of the other logins, so that quiet days aren't trusted too much.
EVEN = 20.0


def raised_periods(days: np.ndarray, counts: np.ndarray, all_counts: np.ndarray) -> list[tuple[int, int, int, float]]:
    """``(first day, last day, refused, usually refused)`` of each raised period of one login, days as places in ``all_counts``."""
    others = all_counts + EVEN
    others[days] -= counts
    shares = np.concatenate(([0.0], np.cumsum(others / others.sum())))
    sums = np.concatenate(([0], np.cumsum(counts)))
    found, open_parts, total, share_left = [], [(0, len(days))], counts.sum(), 1.0
    while open_parts:
        best = (LEAST_RATIO, 0, 0, 0)
        for place, (begin, end) in enumerate(open_parts):
            first = np.arange(begin, end)[:, None]
            last = first + np.arange(min(LONGEST, end - begin))
            refused = (sums[np.minimum(last, end - 1) + 1] - sums[first]).astype(float)
            share = (shares[days[np.minimum(last, end - 1)] + 1] - shares[days[first]]) / share_left
            rest = total - refused
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = refused * np.log(refused / total / share) + np.where(rest > 0, rest * np.log(rest / total / (1 - share)), 0)
            ratio = np.where((last < end) & (refused > total * share) & (share < 1), ratio, 0)
            top = int(ratio.argmax())
            if ratio.flat[top] >= best[0]:
                row, width = divmod(top, ratio.shape[1])
                best = (ratio.flat[top], place, begin + row, begin + row + width)
        ratio, place, first, last = best
        if ratio <= LEAST_RATIO:
            break
        refused, share = sums[last + 1] - sums[first], shares[days[last] + 1] - shares[days[first]]
        total, share_left = total - refused, share_left - share
        found.append((days[first], days[last], refused, share))
        begin, end = open_parts.pop(place)
        open_parts += [part for part in ((begin, first), (last + 1, end)) if part[0] < part[1]]
    return [(int(a), int(b), int(n), float(total / share_left * share)) for a, b, n, share in sorted(found)]


def refused_per_day(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """``(login, day, refused)`` for logins that some account holds, each attempt once; attempts without a time are left out."""
    judged = judge_attempts(accounts, normalised_attempts(attempts)).where("role is null and attempted_at is not null")
    held = accounts.select("login").distinct()
    return judged.groupBy("login", day_utc("attempted_at").alias("day")).agg(F.count("*").alias("refused")).join(held, "login", "left_semi")


def change_points(daily: DataFrame) -> DataFrame:
    """``(login, first_day, last_day, refused, usual_refused)`` from a row per ``login`` and ``day`` with its ``refused``.

    ``usual_refused`` is what the login's level outside of all its raised periods gives in as many
    days. A login's days are at most as many as the calendar has, and so are the totals that every task gets.
    """
    totals = daily.groupBy("day").agg(F.sum("refused").alias("refused")).orderBy("day").toPandas()
    calendar, all_counts = pd.to_datetime(totals["day"]), totals["refused"].to_numpy(float)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for login, own in zip(batch["login"], batch["own"]):
                places = calendar.searchsorted(pd.to_datetime([o["day"] for o in own]))
                rows += [(login, *period) for period in raised_periods(places, np.array([o["refused"] for o in own]), all_counts)]
            found = pd.DataFrame(rows, columns=["login", "first_day", "last_day", "refused", "usual_refused"])
            for c in ("first_day", "last_day"):
                found[c] = calendar.iloc[found[c].astype(int)].dt.date.to_numpy()
            yield found

    by_login = daily.groupBy("login").agg(F.array_sort(F.collect_list(F.struct("day", "refused"))).alias("own"))
    return by_login.mapInPandas(scan, "login string, first_day date, last_day date, refused long, usual_refused double")


def refused_login_change_points(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """The raised periods of every account login; see ``change_points``."""
    return change_points(refused_per_day(accounts, attempts))
