"""Tell typing slips from guesses: refused passwords that are one slip away from one that was admitted.

A slip adds, leaves out or replaces one character, or swaps two neighbours. It cannot touch both
the beginning and the end of a password, so two passwords a slip apart share their first or
their last half. Passwords meet by these halves, and only those that do are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.functions.accounts import attempt_login, password_digest
from breachlake.functions.text import strip_outer_control
from breachlake.operators.logins import account_roles, with_role
from breachlake.session import materialize


def is_one_slip(a: Column, b: Column) -> Column:
    """Whether one slip makes one text of the other; characters are code points."""
    edits = F.levenshtein(a, b, 2)
    letters, others = F.split(a, ""), F.split(b, "")
    differ = F.filter(F.sequence(F.lit(0), F.length(a) - 1), lambda k: F.get(letters, k) != F.get(others, k))
    x, y = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    swapped = (F.size(differ) == 2) & (y == x + 1) & (F.get(letters, x) == F.get(others, y)) & (F.get(letters, y) == F.get(others, x))
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & F.coalesce(swapped, F.lit(False)))


def _halves(text: Column) -> Column:
    """Keys of which two texts share one at least if they are a slip apart.

    The shorter of the two, of n characters, has (n - 1) / 2 of them, rounded down, that are the
    same at the beginning or at the end. A text does not know which it is, so it has keys for both cases.
    """
    sizes = F.array_distinct(F.array(*(F.greatest(F.lit(0), F.floor((F.length(text) - k) / 2)).cast("int") for k in (1, 2))))
    return F.flatten(F.transform(sizes, lambda n: F.array(
        F.struct(n.alias("size"), F.lit(True).alias("begins"), F.substring(text, F.lit(1), n).alias("half")),
        F.struct(n.alias("size"), F.lit(False).alias("begins"), F.substring(text, F.length(text) - n + 1, n).alias("half")),
    )))


def mistyped_passwords(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """``(request_id, login, mistyped)`` for each refused attempt with a password on a login that some account holds.

    ``mistyped`` is true if the password is one slip away from one that was admitted for that login, before or after,
    false if it is further from all of them, and null if there is none. Each distinct password of a login is
    compared once, and the passwords of a login under attack are spread over many tasks by their halves.
    """
    typed = attempts.where("login is not null and password is not null").select("request_id", attempt_login("login").alias("login"), strip_outer_control("password").alias("password"))
    tried = typed.select("login", "password").distinct().join(accounts.select("login").distinct(), "login", "left_semi")
    tried = with_role(tried.withColumn("_digest", password_digest("password")), account_roles(accounts))
    tried = materialize(tried.select("login", "password", F.col("role").isNotNull().alias("admitted")), "tried-passwords")

    right, wrong = (tried.where(c).select("login", F.col("password").alias(n)) for c, n in (("admitted", "right"), ("not admitted", "wrong")))
    # Halves meet by their hashes, which are shorter. Passwords that meet by chance fail the comparison.
    wrong_halves, right_halves = (p.withColumn("half", F.explode(_halves(F.col(n)))).withColumn("half", F.xxhash64("half")) for p, n in ((wrong, "wrong"), (right, "right")))
    pairs = wrong_halves.join(right_halves, ["login", "half"])
    slips = pairs.where(is_one_slip(F.col("wrong"), F.col("right"))).select("login", F.col("wrong").alias("password"), F.lit(True).alias("slip")).distinct()
    known = right.select("login", F.lit(False).alias("far")).distinct()
    verdicts = wrong.withColumnRenamed("wrong", "password").join(slips, ["login", "password"], "left").join(known, "login", "left")
    # Repeated deliveries are left out last, when only refused attempts are left; hashes tell other passwords under the same id from copies.
    refused = typed.join(verdicts, ["login", "password"])
    return refused.select("request_id", "login", F.xxhash64("password").alias("typed"), F.coalesce("slip", "far").alias("mistyped")).distinct().drop("typed")
