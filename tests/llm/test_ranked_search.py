import random

import pytest
from oracle import assert_same

from breachlake.llm import ranked_search

DOCUMENTS = "doc_id long, text string, item_id string, score int"
ITEMS = "item_id long, text string, doc_id long"


def made_up_tables():
    """Invented texts of few words, so that scores often tie, with copies, missing and empty ones."""
    rng = random.Random(8)
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(["a", "of", "The", "x1", "été", "w%d" % rng.randrange(50)]) for _ in range(n))
    documents = [(i, text(rng.choice([1, 4, 30, 200])), "x", 1) for i in rng.sample(range(1000), 300)]
    documents += [(2000 + i, documents[0][1], "x", 1) for i in range(60)] + [documents[5], documents[5]]
    documents += [(None, documents[7][1], None, None), (3000, None, None, None), (3001, "", None, None), (3002, "?!", None, None), (3003, "w1 " * 100_000, None, None)]
    items = [(i, text(n), 0) for i, n in enumerate([1, 1, 2, 3, 10, 40, 200])] + [(7, documents[0][1], 1), (7, documents[0][1], 1), (8, None, 0), (9, "", 0), (10, "nowhere", 0), (None, "w1 w2 w2", 0)]
    return documents, items


@pytest.mark.parametrize("passes, terms", [(1, 1 << 21), (3, 500)])
def test_ranks_are_those_of_a_full_scan(spark, stored, monkeypatch, passes, terms):
    documents, items = made_up_tables()
    monkeypatch.setattr(ranked_search, "CHARS_PER_PASS", sum(len(t or "") for _, t, _ in set(items)) // passes + (passes == 1))
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", terms)
    data = stored(documents=(documents, DOCUMENTS), benchmark=(items, ITEMS))
    assert_same(ranked_search.benchmark_neighbours(spark, data), data, ranked_search.BENCHMARK_NEIGHBOURS_SQL)


def test_stored_tables(spark, sf001):
    assert_same(ranked_search.benchmark_neighbours(spark, sf001), sf001, ranked_search.BENCHMARK_NEIGHBOURS_SQL)


def test_empty_tables(spark, stored):
    documents, items = made_up_tables()
    for tables in (dict(documents=([], DOCUMENTS), benchmark=(items, ITEMS)), dict(documents=(documents[:9], DOCUMENTS), benchmark=([], ITEMS))):
        assert ranked_search.benchmark_neighbours(spark, stored(**tables)).collect() == []


def test_few_intervals_are_opened(spark):
    """A query whose best documents stand out leaves most of the others unopened."""
    rows = [(i, "common words " + ("rare " * 3 if i % 1000 == 7 else "more of them")) for i in range(20_000)]
    index = ranked_search.build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    vocabulary, [(terms, repeats)] = ranked_search.hashed_queries(spark.createDataFrame([("common rare words",)], "text string").toArrow().column("text"))
    corpus = ranked_search.statistics(index, vocabulary)
    shard = ranked_search.Shard(vocabulary, corpus, *index.select("doc_ids", "sizes", "terms", "term_ends", "places", "counts").first())
    opened = []
    highest = shard.highest
    shard.highest = lambda first, end: opened.append(len(first)) or highest(first, end)
    best = ranked_search.improve(ranked_search.NOTHING, shard, ranked_search.Query(terms, repeats * corpus.weights()[terms]), 10)
    assert list(best.doc_ids) == [7 + 1000 * k for k in range(10)] and sum(opened) < 200
