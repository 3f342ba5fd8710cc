import hashlib
import random
import re

import pytest

from breachlake.llm import phrase_index

DOCUMENTS = "doc_id long, text string, item_id string, place int"
ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, items, window=10):
    runs = {}
    for item_id, text, *_ in items:
        words = terms(text)
        size = min(window, len(words))
        runs[item_id, text] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    rows = []
    for doc_id, text, *_ in documents:
        words, hit, found = terms(text), set(), set()
        for (item_id, _), phrases in runs.items():
            for size in {len(p) for p in phrases}:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in phrases:
                        hit.update(range(i, i + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(rows, key=str)


def made_up_tables():
    """Invented items, and documents that hold whole, cut, joined and repeated passages of them."""
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "of", "The", "x1", "été", "w%d" % rng.randrange(60)])
    text = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(word() for _ in range(n))
    items = [(i, text(n), 0) for i, n in enumerate([1, 3, 9, 10, 11, 30, 30, 45, 12])]
    items += [(20, items[5][1], 0), (21, None, 0), (22, "!?", 0), (23, "no one writes this", 0), (5, items[5][1], 0)]
    documents = [(i, text(rng.randrange(1, 200)), "x", 1) for i in range(60)]
    for i in range(60, 160):
        parts = terms(rng.choice(items)[1] or "q") + terms(rng.choice(items)[1])
        at = rng.randrange(len(parts))
        documents.append((i, text(rng.randrange(9)) + " " + "; ".join(parts[at : at + rng.randrange(5, 60)]).upper() + "." + text(3), None, 1))
    documents += [(None, items[6][1], None, None), (7, None, None, None), (8, "", None, None), (9, "...", None, None), documents[70], documents[70]]
    return documents, items


@pytest.mark.parametrize("passes", [1, 5])
def test_overlap_is_that_of_a_plain_scan(spark, stored, monkeypatch, passes):
    documents, items = made_up_tables()
    monkeypatch.setattr(phrase_index, "CHARS_PER_PASS", sum(len(t or "") for _, t, _ in items) // passes + (passes == 1) * 99)
    monkeypatch.setattr(phrase_index, "PLACES_AT_ONCE", 1 << 19 if passes == 1 else 40)
    data = stored(documents=(documents, DOCUMENTS), benchmark=(items, ITEMS))
    assert sorted(map(tuple, phrase_index.benchmark_overlap(spark, data).collect()), key=str) == brute_force(documents, items)


def test_empty_tables(spark, stored):
    documents, items = made_up_tables()
    no_items = stored(documents=(documents[:3], DOCUMENTS), benchmark=([], ITEMS))
    assert {r.n_hit for r in phrase_index.benchmark_overlap(spark, no_items).collect()} == {0}
    no_documents = stored(documents=([], DOCUMENTS), benchmark=(items, ITEMS))
    assert phrase_index.benchmark_overlap(spark, no_documents).collect() == []


def test_proximity_matches(spark):
    documents = spark.createDataFrame([(1, "red green blue"), (2, "blue and red, then green"), (3, "red " + "and " * 9 + "green blue")], "doc_id long, text string")
    index = phrase_index.build_index(documents)
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    found = phrase_index.search(index, items, near=5).join(phrase_index.indexed_documents(index), ["shard", "place"])
    assert {(r.doc_id, r.exact) for r in found.collect()} == {(1, True), (2, False)}
