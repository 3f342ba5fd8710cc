import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from breachlake.llm import rendezvous

SCHEMA = "doc_id long, text string, shard string, slot int"


def shards(spark, weights, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", rendezvous.shard_of(weights, "id").alias("shard")).collect()}


def test_shares_follow_the_weights(spark):
    found = Counter(shards(spark, [1, 2, 0, 5]).values())
    assert set(found) == {0, 1, 3}
    for shard, weight in ((0, 1), (1, 2), (3, 5)):
        assert abs(found[shard] / 20_000 - weight / 8) < 0.015


def test_few_records_move(spark):
    before, grown, without_two = (shards(spark, w) for w in ([1] * 8, [1] * 9, [1, 1, 0, 1, 1, 1, 1, 1]))
    moved = [k for k in before if before[k] != grown[k]]
    assert {grown[k] for k in moved} == {8} and abs(len(moved) / len(before) - 1 / 9) < 0.01
    assert {before[k] for k in before if before[k] != without_two[k]} == {2}


def test_weights_that_cannot_be(spark):
    for weights in ([], [0, 0], [1, -1]):
        with pytest.raises(ValueError):
            rendezvous.shard_of(weights, "id")


def test_every_document_has_a_place(spark, stored):
    rows = [(i, "té" * (i % 7), "s", 3) for i in range(500)] + [(3, None, None, None), (3, "b", "s", 1), (3, "b", "s", 1), (None, "", None, None), (9, "long " * 100_000, None, None)]
    found = rendezvous.document_shards(spark, stored(documents=(rows, SCHEMA))).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        of_key[r.doc_id].add((r.shard, r.grown_shard))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert all(len(s) == 1 for s in of_key.values())
    assert all(grown in (shard, 8) for [(shard, grown)] in of_key.values())


def test_no_documents(spark, stored):
    assert rendezvous.document_shards(spark, stored(documents=([], SCHEMA))).collect() == []


def test_written_shards_hold_whole_documents(spark, tmp_path):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("old").alias("shard"))
    rendezvous.write_shards(rows, str(tmp_path / "out"), [1, 3], "doc_id")
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {r.doc_id: r.shard for r in back.collect()} == shards(spark, [1, 3], 300)
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} == {"shard=0", "shard=1"}
