import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from breachlake.llm import fair_mixing

SCHEMA = "doc_id long, text string, source string, target string, size int, part int"


def made_up_rows():
    """Invented sources: one with most documents, some small, one without a name, one of a single text, one empty."""
    rng = random.Random(5)
    sources = ["hot"] * 300 + ["b"] * 60 + ["c"] * 40 + ["\U0001F600"] * 30 + ["￮"] * 20 + [None] * 40 + ["one", "void"]
    rows = [(i, " \n".join(["w"] * rng.choice([1, 5, 20, 60])), s, "t", 1, 2) for i, s in enumerate(sources)]
    rows[-1] = (len(sources), None, "void", None, None, None)
    return rows + [rows[5], rows[5], (None, "a b", "b", None, 1, 1), (9999, "", "c", None, 1, 1)]


def expected_targets(rows, weights, budget, repeats):
    """Share out round by round: whoever reaches its limit stays there, the others share the rest."""
    size = defaultdict(int)
    for _, text, source, *_ in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, target, open_sources = budget * sum(size.values()), {}, set(order)
    while open_sources:
        share = {s: rest * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > repeats * size[s]}
        target.update({s: repeats * size[s] for s in full} if full else share)
        rest -= sum(repeats * size[s] for s in full)
        open_sources = open_sources - full if full else set()
    return size, target


def test_every_source_comes_near_its_target(spark, stored):
    rows = made_up_rows()
    data = stored(documents=(rows, SCHEMA))
    size, target = expected_targets(rows, (3, 1, 2), 1.5, 2)
    found = fair_mixing.source_mix(spark, data).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, fair_mixing.source_mix(spark, data).collect()), key=str)
    source = {r[0]: r[2] for r in rows}
    taken = defaultdict(int)
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        assert r.source_size == size[source[r.doc_id]] if r.doc_id is not None else True
        if r.doc_id is not None:
            assert abs(r.target - target[source[r.doc_id]]) < 1e-6
        taken[source.get(r.doc_id)] += r.taken
    for name in target:
        assert abs(taken[name] - target[name]) <= 61, name


def test_served_until_the_budget_is_spent(spark, stored):
    """One queue per source, one document after the other, as a plain loop does it."""
    documents = spark.read.parquet(f"{stored(documents=(made_up_rows(), SCHEMA))}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    size, target = expected_targets(rows, (3, 1, 2), 1.2, 2)
    place = {r.doc_id: r.place for r in documents.select("doc_id", F.xxhash64("doc_id", "text").alias("place")).collect()}
    served = []
    for source in size:
        at = 0
        queue = sorted((r for r in rows if r[2] == source), key=lambda r: (place[r[0]] >> 52, place[r[0]]))
        for turn in range(2):
            for doc_id, text, _ in queue:
                words = len((text or "").split())
                at += words
                served.append((at / target[source] if target[source] else 0.0, place[doc_id], turn, doc_id, words))
    taken, spent = set(), 0
    for _, _, turn, doc_id, words in sorted(served):
        spent += words
        if words and spent <= sum(target.values()):
            taken.add((doc_id, turn))
    found = fair_mixing.service_order(documents, (3, 1, 2), 1.2, 2).where("taken and size > 0").collect()
    assert {(r.doc_id, r["round"]) for r in found} == taken and len(taken) > 300


def test_mix_is_in_order_and_keeps_the_proportions(spark, stored):
    data = stored(documents=(made_up_rows(), SCHEMA))
    documents = spark.read.parquet(f"{data}/documents.parquet")
    mixed = fair_mixing.mix(documents, weights=(1,), budget=0.5, repeats=1)
    assert mixed.columns == [*documents.columns, "finish_time"]
    rows = mixed.collect()
    times = [r.finish_time for r in rows]
    assert times == sorted(times)
    half = [len((r.text or "").split()) for r in rows if r.source == "hot"]
    early = [len((r.text or "").split()) for r in rows if r.source == "hot" and r.finish_time <= 0.5]
    assert abs(sum(early) - sum(half) / 2) <= 61


def test_mix_of_rows_that_are_not_stored(spark, stored):
    rows = made_up_rows()
    made = spark.createDataFrame(rows[:200], SCHEMA).union(spark.createDataFrame(rows[200:], SCHEMA))
    documents = spark.read.parquet(f"{stored(documents=(rows, SCHEMA))}/documents.parquet")
    taken = lambda d: sorted((str(r) for r in fair_mixing.mix(d, weights=(3, 1), budget=0.5).collect()))
    assert len(taken(documents)) > 50
    assert taken(made) == taken(documents)


def test_no_documents(spark, stored):
    data = stored(documents=([], SCHEMA))
    assert fair_mixing.source_mix(spark, data).collect() == []
