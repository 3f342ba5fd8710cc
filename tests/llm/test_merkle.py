import random

import pyarrow as pa
from pyspark.sql import functions as F

from breachlake.llm import merkle
from breachlake.llm.words import text_chunks


def made_up_text(seed, lines=40):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(["the", "été", *("w%d" % rng.randrange(900) for _ in range(6))]) for _ in range(rng.randrange(1, 40))) for _ in range(lines))


def test_likeness_follows_the_shared_text(spark):
    a, b = made_up_text(1), made_up_text(2)
    half = len(a) // 2
    lines = a.split("\n")
    lines[17] = "an edited line stands here now"
    pairs = {
        "equal": (a, a), "other": (a, b), "half": (a, a[:half] + b[:half]), "edit": (a, "\n".join(lines)), "inserted": (a, "x " + a),
        "empty": ("", ""), "null": (None, ""), "to nothing": (a, None), "space": ("a b", "a  b"), "case": ("A b", "a b"),
    }
    rows = spark.createDataFrame([(k, *v) for k, v in pairs.items()], "name string, one string, other string").repartition(2)
    marks = rows.select("name", merkle.fingerprint("one").alias("p"), merkle.fingerprint("other").alias("q"))
    found = {r.name: r for r in marks.select("name", "p", "q", merkle.likeness("p", "q").alias("like"), merkle.changed_paragraphs("p", "q").alias("at")).collect()}
    like = {k: r.like for k, r in found.items()}
    assert like["equal"] == like["empty"] == like["null"] == 1 and like["to nothing"] == 0
    assert like["other"] < 0.05 and abs(like["half"] - 0.5) < 0.1 and 0.9 < like["edit"] < 1 and 0.97 < like["inserted"] < 1
    assert found["equal"].p == found["equal"].q and found["space"].p != found["space"].q and found["case"].p != found["case"].q
    assert found["equal"].at == [] and len(found["edit"].at) == 1 and len(found["inserted"].at) == 1


def test_likeness_of_half_kept_short_texts(spark):
    """Invented texts of 20 words or more, with and without spaces, in letters of one and of three bytes."""
    rng = random.Random(9)
    letters = {"spaced": "abcdefgh é", "unspaced": "abcdefghijkl", "three bytes": "".join(map(chr, range(0x4E00, 0x4F00)))}
    rows = []
    for kind, alphabet in letters.items():
        for size in (120, 300, 3000):
            for _ in range(60):
                a, b = ("".join(rng.choices(alphabet, k=size // (2 if kind == "three bytes" else 1))) for _ in range(2))
                rows.append((f"{kind} {size}", a, a[: len(a) // 2] + b[len(b) // 2 :]))
    likeness = merkle.likeness(merkle.fingerprint("one"), merkle.fingerprint("other"))
    found = spark.createDataFrame(rows, "kind string, one string, other string").groupBy("kind").agg(F.avg(likeness).alias("like")).collect()
    assert len(found) == 9 and all(abs(r.like - 0.5) <= 0.15 for r in found), found


def test_tree_is_hashed_from_its_leaves_up():
    """Every hash follows from those below it, and equal paragraphs have equal branches in different texts."""
    a, b = made_up_text(3), made_up_text(4) + "\n" + made_up_text(3) + "\n"
    [one], [other] = (list(merkle.fingerprints_of(next(text_chunks(pa.array([t]))))) for t in (a, b))
    paragraphs = [{p for s in merkle._sections(t).values() for p in s} for t in (one, other)]
    assert len(paragraphs[0]) >= 39 and len(paragraphs[0] - paragraphs[1]) <= 1
    assert len({p[: merkle.HASH] for p in paragraphs[1]}) == len(paragraphs[1])
    shared = {s.partition(":")[2] for s in merkle._sections(one)} & {s.partition(":")[2] for s in merkle._sections(other)}
    assert shared


def test_repetitive_texts_have_short_fingerprints():
    for text in ("a" * 50_000, "ab" * 30_000, "long " * 10_000, "語" * 20_000):
        [mark] = merkle.fingerprints_of(next(text_chunks(pa.array([text]))))
        assert len(mark) <= len(text.encode()) + 50


def test_fingerprints_do_not_depend_on_the_neighbours(spark):
    texts = [made_up_text(i, 5) for i in range(30)] + ["", "x", "\n", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    together = {r.i: r.f for r in rows.coalesce(1).select("i", merkle.fingerprint("text").alias("f")).collect()}
    alone = {r.i: r.f for r in rows.repartition(34, "i").select("i", merkle.fingerprint(F.col("text")).alias("f")).collect()}
    assert together == alone and len(set(together.values())) == 33
    assert rows.limit(0).select(merkle.fingerprint("text")).collect() == []
