"""Cluster spelling variants of one organisation by repeated similarity linking.

Spellings of one organisation differ in case, outer and inner spaces,
punctuation, accents and legal suffixes ('Inc.', 'GmbH', '& Co.'), and now and
then by a typing slip. Each distinct spelling gets two *link keys*:

* its **core**: case-folded, accents removed, punctuation and legal suffixes
  dropped, spaces removed;
* its **letters**: word by word the first letter, the set of letters between, and the
  last letter. Names in which a slip swapped or doubled letters, or left out one that the
  word has again, share it. Words with digits stay as they are, so numbered
  organisations never meet by it.

Both hold for names of every length. Spellings sharing a key are linked, and clusters
are the connected components of that graph, found by repeated min-label propagation over
the (spelling, key) edges: every key takes the smallest label of its spellings, every
spelling the smallest label of its keys, until no label changes. Each round is two
aggregations and two N:1 joins on distinct spellings, never a pairwise
comparison, and each round's labels are written out to cut the lineage.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlake.session import materialize

# Legal-form words dropped from the end of a name before comparing, in the
# case-folded, punctuation-free form the core uses.
LEGAL_SUFFIXES = [
    "inc", "incorporated", "llc", "ltd", "limited", "plc", "corp", "corporation",
    "co", "company", "gmbh", "ag", "sa", "nv", "bv", "pty", "srl", "spa", "lp", "llp",
]


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0 to U+024F) and their base letters, by Unicode decomposition."""
    source, target = [], []
    for code in range(0x00C0, 0x0250):
        char = chr(code)
        base = unicodedata.normalize("NFKD", char)[0]
        if base != char and base.isascii() and base.isalpha():
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


_ACCENTED, _PLAIN = _accent_table()


def organisation_words(c) -> F.Column:
    """The words of an organisation name in comparison form, without legal forms at the end."""
    folded = F.lower(F.translate(F.col(c) if isinstance(c, str) else c, _ACCENTED, _PLAIN))
    folded = F.translate(folded, "ßæœø", "saoo")
    words = F.trim(F.regexp_replace(F.regexp_replace(folded, "&", " and "), r"[^\p{L}\p{M}\p{N}]+", " "))
    suffixes = "|".join(LEGAL_SUFFIXES)
    # drop trailing legal forms, also several in a row ("and co inc")
    return F.regexp_replace(words, rf"(\s+(and\s+)?({suffixes}))+$", "")


def organisation_core(c) -> F.Column:
    """The comparison form of an organisation name; empty when nothing is left."""
    return F.regexp_replace(organisation_words(c), r"\s+", "")


def _letters(word: F.Column) -> F.Column:
    inner = F.array_sort(F.array_distinct(F.split(F.substring(word, F.lit(2), F.length(word) - 2), "")))
    ordered = F.concat(F.substring(word, 1, 1), F.array_join(inner, ""), F.substring(word, -1, 1))
    return F.when(word.rlike(r"\p{N}") | (F.length(word) < 2), word).otherwise(ordered)


def link_keys(spellings: DataFrame) -> DataFrame:
    """(organisation, key) edges: each spelling's core and its letters."""
    letters = F.array_join(F.transform(F.split(organisation_words("organisation"), " "), _letters), " ")
    keys = F.array(F.concat(F.lit("="), organisation_core("organisation")), F.concat(F.lit("~"), letters))
    return spellings.select("organisation", F.explode(keys).alias("key")).where(~F.col("key").isin("=", "~"))


def connected_labels(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per organisation, the smallest organisation text in its connected component.

    Labels start as the smallest spelling sharing the exact core (one grouped
    pass), so the rounds only have to spread labels across names with slips.
    """
    exact = edges.where(F.col("key").startswith("=")).groupBy("key").agg(F.min("organisation").alias("label"))
    labels = (
        edges.where(F.col("key").startswith("="))
        .join(exact, "key")
        .groupBy("organisation")
        .agg(F.min("label").alias("label"))
    )
    if checkpoint:
        labels = materialize(labels, "name-cluster-labels")
    while True:
        key_labels = edges.join(labels, "organisation").groupBy("key").agg(F.min("label").alias("label"))
        updated = (
            edges.join(key_labels, "key")
            .groupBy("organisation")
            .agg(F.min("label").alias("label"))
        )
        if checkpoint:
            updated = materialize(updated, "name-cluster-labels")
        changed = (
            updated.join(labels.withColumnRenamed("label", "_old"), "organisation")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def organisation_name_clusters(incidents: DataFrame) -> DataFrame:
    """One row per distinct organisation spelling with its cluster and cluster totals.

    Columns: ``organisation`` (spelling as given), ``incidents`` (rows with
    that spelling), ``cluster_id`` (smallest spelling in the cluster),
    ``cluster_name`` (the cluster's most frequent spelling, ties to the
    smallest), ``cluster_spellings`` and ``cluster_incidents``. Spellings whose
    core is empty (only punctuation or a bare legal form) form clusters of one.
    """
    spellings = (
        incidents.where(F.col("organisation").isNotNull())
        .groupBy("organisation")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    spellings = materialize(spellings, "name-spellings")  # the only pass over the feed
    edges = link_keys(spellings)
    labels = connected_labels(materialize(edges, "name-links"))
    clustered = spellings.join(labels, "organisation", "left").withColumn(
        "cluster_id", F.coalesce(F.col("label"), F.col("organisation"))
    )
    # Windows over one cluster's spellings: distinct spellings only, never incident rows.
    cluster = Window.partitionBy("cluster_id")
    most_used = cluster.orderBy(F.col("incidents").desc(), F.col("organisation").asc())
    return clustered.select(
        "organisation",
        "incidents",
        "cluster_id",
        F.first("organisation").over(most_used.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("cluster_name"),
        F.count(F.lit(1)).over(cluster).alias("cluster_spellings"),
        F.sum("incidents").over(cluster).alias("cluster_incidents"),
    ).select(
        "organisation", "incidents", "cluster_id", "cluster_name", "cluster_spellings", "cluster_incidents"
    )
