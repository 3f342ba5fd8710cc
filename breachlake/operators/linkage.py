"""Link names typed by hand to the organisations they mean, by probabilistic record linkage.

Names that are equal but for case, accents, punctuation, white space and a legal form at the
end are one organisation. Other names are compared with the organisations whose first word
is at most a slip away. How two names compare is one of a few patterns; expectation
maximisation learns from the counts of these patterns how often each way to differ occurs
among names that mean the same organisation and among names that don't. Only distinct
names are compared, and only the table of pattern counts, of fixed size, leaves the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.operators.clusters import _ACCENTED, _PLAIN
from breachlake.session import materialize

#: Legal forms that do not tell one organisation from another.
LEGAL_FORMS = ["inc", "ltd", "llc", "plc", "corp", "gmbh", "co"]

#: What is compared, and each result's first guess of its share among names that mean the same organisation and among others.
COMPARISONS = {
    "first_word": {"equal": (0.60, 0.30), "slip": (0.39, 0.30), "further": (0.01, 0.40)},
    "other_words": {"equal": (0.70, 0.10), "shortened": (0.29, 0.10), "different": (0.01, 0.80)},
}
#: A link is made if it is at least so likely to be right.
LEAST_PROBABILITY = 0.5


def name_words(name: str) -> Column:
    """The words of a name without case, accents and punctuation; none for a name of punctuation only."""
    folded = F.translate(F.lower(F.upper(F.regexp_replace(name, r"\p{M}", ""))), _ACCENTED, _PLAIN)
    return F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def match_key(words: Column) -> Column:
    """Equal for names that match: all letters and digits, without one legal form as last word."""
    last_is_form = (F.size(words) > 1) & F.coalesce(F.try_element_at(words, F.lit(-1)).isin(LEGAL_FORMS), F.lit(False))
    return F.array_join(F.when(last_is_form, F.slice(words, F.lit(1), F.size(words) - 1)).otherwise(words), "")


def _described(names: DataFrame) -> DataFrame:
    """Distinct names with what is compared: the first word and the others, without legal forms at the end."""
    words = F.col("words")
    # The place of the last word that is no legal form.
    last = F.greatest(F.lit(1), F.array_max(F.transform(words, lambda word, i: F.when(word.isin(LEGAL_FORMS), 0).otherwise(i + 1))))
    return names.select("*", F.coalesce(F.try_element_at(words, F.lit(1)), F.lit("")).alias("first"), F.slice(words, F.lit(2), last - 1).alias("others"))


def _blocks(first: Column, others: Column) -> Column:
    """Keys that two names share if their first words are at most a slip apart and the initials of the next and the last word agree."""
    without_one = F.transform(F.sequence(F.lit(1), F.length(first)), lambda i: F.concat(F.substring(first, F.lit(1), i - 1), F.substring(first, i + 1, F.length(first))))
    initials = F.concat(*(F.coalesce(F.substring(F.try_element_at(others, F.lit(i)), 1, 1), F.lit("")) for i in (1, -1)))
    variants = F.array_distinct(F.concat(F.array(first), without_one))
    return F.when(first != "", F.transform(variants, lambda variant: F.concat_ws(" ", variant, initials)))


def _is_short_for(short: Column, word: Column) -> Column:
    """Whether a word is another one with letters left out, such as 'dept' for 'department'."""
    return (F.length(short) < F.length(word)) & F.rlike(word, F.concat(F.lit("^"), F.regexp_replace(short, "(.)", "$1.*")))


def _compared(a: str, b: str) -> dict[str, Column]:
    """How two described names compare, as one result for each of ``COMPARISONS``; names that match by rule are equal in all."""
    matches = F.col(f"{a}.key") == F.col(f"{b}.key")
    first, other_first, others, other_others = (F.col(f"{x}.{c}") for c in ("first", "others") for x in (a, b))
    edits = F.levenshtein(first, other_first)
    letters = [F.array_sort(F.split(w, "")) for w in (first, other_first)]
    slip = (edits == 1) | ((edits == 2) & (letters[0] == letters[1]))
    close = F.zip_with(others, other_others, lambda x, y: F.coalesce((x == y) | _is_short_for(x, y) | _is_short_for(y, x), F.lit(False)))
    return {
        "first_word": F.when(matches | (edits == 0), "equal").when(slip, "slip").otherwise("further"),
        "other_words": F.when(matches | (others == other_others), "equal").when(F.forall(close, lambda x: x), "shortened").otherwise("different"),
    }


def learn_odds(patterns: Iterable[tuple[tuple[str, ...], bool, int]], rounds: int = 100) -> dict[tuple[str, ...], float]:
    """The odds that two names mean the same organisation, for each pattern of comparison results.

    ``patterns`` are results in the order of ``COMPARISONS``, whether the names match by
    rule, and the number of pairs. Pairs that match are known to be the same. Each round shares the
    others out between same and different organisations by the current odds, then takes
    the shares of each result anew. One made-up pair for each first guess keeps shares above 0.
    """
    patterns = list(patterns)
    shares = [dict(results) for results in COMPARISONS.values()]
    same = 0.5
    odds: dict[tuple[str, ...], float] = {}
    for _ in range(rounds):
        odds = {p: same / (1 - same) * math.prod(s[r][0] / s[r][1] for s, r in zip(shares, p)) for p, *_ in patterns}
        weights = [(p, n * chance, n * (1 - chance)) for p, matches, n in patterns for chance in [1.0 if matches else odds[p] / (1 + odds[p])]]
        totals = [sum(w[k] for w in weights) for k in (1, 2)]
        for place, guesses in enumerate(COMPARISONS.values()):
            shares[place] = {r: tuple((guess[k] + sum(w[k + 1] for w in weights if w[0][place] == r)) / (1 + totals[k]) for k in (0, 1)) for r, guess in guesses.items()}
        same = (totals[0] + 0.5) / (sum(totals) + 1)
    return odds


def breach_notice_links(incidents: DataFrame, notices: DataFrame) -> DataFrame:
    """``(notice_id, organisation, match_probability)`` for every notice.

    ``organisation`` is the organisation of ``incidents`` that the notice names, written as the first of
    its names there by code point. It is null, as is the probability, if none is likely enough or the notice has no name.
    """
    known = incidents.where("organisation is not null").select("organisation").distinct().withColumn("words", name_words("organisation"))
    known = known.withColumn("key", match_key(F.col("words"))).groupBy("key").agg(F.min_by(F.struct("organisation", "words"), "organisation").alias("name"))
    known = materialize(_described(known.select("key", "name.*")), "organisations")
    named = notices.where("organisation is not null").select(F.col("organisation").alias("spelling")).distinct().withColumn("words", name_words("spelling"))
    named = materialize(_described(named.withColumn("key", match_key(F.col("words")))), "notice-names")

    sides = [names.select(name, F.explode(_blocks(F.col("first"), F.col("others"))).alias("block")) for names, name in ((named, "spelling"), (known, "organisation"))]
    matching = named.join(known, "key").select("spelling", "organisation")
    pairs = sides[0].join(sides[1], "block").select("spelling", "organisation").union(matching).distinct()
    pairs = pairs.join(named.alias("a"), "spelling").join(known.alias("b"), "organisation")
    pairs = materialize(pairs.select("spelling", "organisation", (F.col("a.key") == F.col("b.key")).alias("matches"), F.struct(*(c.alias(n) for n, c in _compared("a", "b").items())).alias("pattern")), "name-pairs")

    odds = learn_odds([(tuple(r.pattern), r.matches, r["count"]) for r in pairs.groupBy("pattern", "matches").count().collect()])
    table = F.create_map(*(x for pattern, value in odds.items() for x in (F.lit(" ".join(pattern)), F.lit(value)))) if odds else F.create_map(F.lit(""), F.lit(0.0))
    # A name means one organisation at most, so each candidate's odds stand against those of all others.
    scored = pairs.select("spelling", "organisation", "matches", table[F.concat_ws(" ", "pattern.*")].alias("odds"))
    best = scored.groupBy("spelling").agg(F.sum("odds").alias("all_odds"), F.max_by(F.struct("organisation", "matches", "odds"), F.struct("matches", "odds")).alias("best"))
    probability = F.col("best.odds") / (1 + F.col("all_odds"))
    links = best.where(F.col("best.matches") | (probability >= LEAST_PROBABILITY)).select("spelling", "best.organisation", probability.alias("match_probability"))
    return notices.select("notice_id", F.col("organisation").alias("spelling")).join(links, "spelling", "left").select("notice_id", "organisation", "match_probability")
