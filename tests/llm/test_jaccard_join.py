import random
import re

import pytest

from breachlake.llm import jaccard_join

SCHEMA = "doc_id long, text string, component string, node string"


def grams(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words, percent):
    sets = [grams(text, words) for _, text, *_ in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((r[0], len(s), least.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets))), key=str), len({root(i) for i in range(len(rows))})


def made_up_rows(seed):
    """Invented texts: some unlike any other, groups of edited copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (1, 2, 3, 5, 9, 11, 12, 14, 25, 40, 60, 150, 400, 1500):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy) + 1)
                copy[at : at + 1] = rng.choice(([], ["new"], [rng.choice(vocabulary), "and"]))
            texts.append(rng.choice((" ", "\n", "\t ")).join(copy))
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))  # many texts share it and are not alike
    texts += [passage + " " + " ".join(rng.choice(vocabulary) for _ in range(30)) for _ in range(40)]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rows += [(None, texts[0]), (None, "only null ids here twice a b c d e f"), (None, "only null ids here twice a b c d e f")]
    rows += [(5000, None), (5001, ""), (5002, " \n\t"), rows[7], rows[7], (rows[7][0], texts[30]), (5003, "É é É"), (5004, "é é é"), (5005, texts[40].upper())]
    return [(*r, "x", None) for r in rows]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 75)])
def test_groups_are_those_of_all_pairs(spark, stored, words, percent):
    rows = made_up_rows(words)
    data = stored(documents=(rows, SCHEMA))
    found = jaccard_join.similar_documents(spark.read.parquet(f"{data}/documents.parquet"), words, percent)
    got = [(r.doc_id, r.n_shingles, r.component_id, r.first_of_group) for r in found.collect()]
    assert (sorted((r[:3] for r in got), key=str), sum(r[3] for r in got)) == brute_force(rows, words, percent)


def test_large_groups_are_cut_into_tiles(spark, stored, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    rows = made_up_rows(9)
    data = stored(documents=(rows, SCHEMA))
    found = jaccard_join.similar_documents(spark.read.parquet(f"{data}/documents.parquet"), 3, 90)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == brute_force(rows, 3, 90)[0]


def test_no_documents(spark, stored):
    data = stored(documents=([], SCHEMA))
    assert jaccard_join.near_copy_groups(spark, data).collect() == []


def test_rows_that_are_not_stored(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "A b  c"), (3, "c b a")], "doc_id long, text string")
    found = jaccard_join.similar_documents(documents.orderBy("text"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}


def test_large_groups_of_near_copies_cost_time_in_proportion(spark, monkeypatch):
    """Invented near copies of one text, all connected: two tiles for each, however many there are."""
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 64)
    dealt = []
    products = jaccard_join.tile_products

    def counted(texts, tiles, *limits):
        dealt.append(tiles.selectExpr("sum(size(tiles))", "count(distinct set)").first())
        return products(texts, tiles, *limits)

    monkeypatch.setattr(jaccard_join, "tile_products", counted)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i % 190], f"x{i}", *base[i % 190 :]])) for i in range(1500)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 1500
    assert all(tiles <= 3 * 2 * sets for tiles, sets in dealt) and len(dealt) == 1


def test_pairs_outside_the_largest_component_share_a_tile(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 8)
    members = spark.createDataFrame([(1, k, k, 10) for k in range(60)], "component long, set long, place long, size long")
    linked = spark.createDataFrame([(k, 0) for k in range(35)] + [(40, 41), (41, 41)], "node long, component long")
    tiles = {r.set: {tuple(t) for t in r.tiles} for r in jaccard_join.tiles_of_unconnected(members, linked).collect()}
    assert all(tiles[a] & tiles[b] for a in range(60) for b in range(35, 60) if a != b)
    assert not any(tiles[a] - set().union(*(tiles[b] for b in range(35, 60))) for a in range(35))


def test_a_common_line_makes_no_candidates(spark, monkeypatch):
    """Invented texts that share a line and nothing else: hardly any is compared with another."""
    dealt = []
    products = jaccard_join.tile_products

    def counted(texts, tiles, *limits):
        dealt.append(tiles.select("set").distinct().count())
        return products(texts, tiles, *limits)

    monkeypatch.setattr(jaccard_join, "tile_products", counted)
    line = "the same few words end every text"
    rows = [(i, " ".join([*(f"w{i}x{k}" for k in range(300)), line])) for i in range(400)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r.component_id for r in found} == set(range(400))
    assert sum(dealt) < 40
