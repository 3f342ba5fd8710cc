import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from breachlake import session
from breachlake.llm import tables

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_tables():
    """Invented documents: clean ones, junk, near copies, test passages and a made-up credential."""
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice("abcdefgh") * rng.randrange(1, 5) + str(rng.randrange(99)) + rng.choice(["", "", ",", "."]) for _ in range(n))
    clean = [(i, prose(80), "en", rng.choice(["a", "b", None]), 1) for i in range(200)]
    junk = [(i, "WIN!! BIG!! NOW!! " * 20 + str(i), "en", "a", 1) for i in range(300, 380)]
    copies = [(400 + i, clean[i][1] + " end", "en", "b", 1) for i in range(20)]
    passage = prose(30)
    leaked = [(500, prose(60) + " " + passage + " " + prose(9), "en", "a", 1)]
    secret = [(600, prose(60) + " password=abcdef123456 " + prose(9), "en", "a", 1)]
    odd = [(700, None, None, None, None), (None, prose(50), None, None, None)]
    labels = [(r[0], 1, 0) for r in clean] + [(r[0], 0, 0) for r in junk]
    return clean, junk, copies, leaked, secret, odd, passage, labels


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, stored):
    clean, junk, copies, leaked, secret, odd, passage, labels = made_up_tables()
    data = stored(
        documents=(clean + junk + copies + leaked + secret + odd, DOCUMENTS), benchmark=([(1, passage)], "item_id long, text string"),
        labels=(labels, "doc_id long, quality int, toxic int"),
    )
    docs, kept = spark.read.parquet(f"{data}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, data)
        assert result.columns[:5] == docs.columns
        result.write.parquet(f"{data}/stage{number}")
        docs = spark.read.parquet(f"{data}/stage{number}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good, single, untold, masked, _ = kept.values()
    assert not good.keys() & {r[0] for r in junk} and good.keys() >= {r[0] for r in clean + copies + leaked + secret}
    assert single.keys() >= {r[0] for r in clean} and not single.keys() & {r[0] for r in copies}
    assert single.keys() - untold.keys() == {500}
    assert untold.keys() == masked.keys() and {k for k in masked if masked[k] != untold[k]} == {600}
    assert "abcdef123456" not in masked[600] and "[secret]" in masked[600]
    assert corpus_pipeline.run(spark, data).count() == docs.count()


def test_stages_take_rows_that_are_not_stored(spark, stored):
    clean, _, copies, leaked, _, _, passage, _ = made_up_tables()
    data = stored(documents=(clean + leaked, DOCUMENTS), benchmark=([(1, passage)], "item_id long, text string"))
    docs = spark.read.parquet(f"{data}/documents.parquet")
    ids = lambda kept: sorted(r.doc_id for r in kept.collect())
    both = docs.union(spark.createDataFrame(copies, DOCUMENTS))
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, both, data)) == [r[0] for r in clean + leaked]
    assert ids(corpus_pipeline.drop_benchmark_text(spark, both, data)) == [r[0] for r in clean + copies]
    # Rows made from one stored row are told apart, too.
    halves = docs.where("doc_id = 500").select("doc_id", F.explode(F.array("text", F.lit("a clean text"))).alias("text"))
    assert [r.text for r in corpus_pipeline.drop_benchmark_text(spark, halves, data).collect()] == ["a clean text"]


def test_short_benchmark_items_drop_no_common_text(spark, stored):
    clean, _, _, leaked, _, _, passage, _ = made_up_tables()
    common = [(i, text + " yes, it is", *rest) for i, text, *rest in clean]
    answer = [(800, "so the été of 1987 was rather wet", "en", "a", 1)]
    items = [(1, passage), (2, "Yes"), (None, "It is!"), (4, "The été of 1987"), (5, None), (6, "?")]
    data = stored(documents=(common + leaked + answer, DOCUMENTS), benchmark=(items, "item_id long, text string"))
    kept = corpus_pipeline.drop_benchmark_text(spark, spark.read.parquet(f"{data}/documents.parquet"), data)
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in clean]


def test_leaked_short_items_go_however_many_documents_hold_them(spark, stored):
    """Invented texts. Whether a short item counts follows from its words, so a corpus of twice the size gives the same verdicts."""
    clean, _, _, _, _, _, passage, _ = made_up_tables()
    question = "which old river town built its third stone bridge"
    leaked = [(1000 + i, f"{clean[i][1]} {question} {i}", "en", "a", 1) for i in range(50)]
    items = [(1, question), (2, "Yes"), (3, passage)]
    common = [(i, text + " yes", *rest) for i, text, *rest in clean]
    for copies in (1, 2):
        rows = [(i + 10_000 * k, *rest) for k in range(copies) for i, *rest in common + leaked]
        data = stored(documents=(rows, DOCUMENTS), benchmark=(items, "item_id long, text string"))
        kept = corpus_pipeline.drop_benchmark_text(spark, spark.read.parquet(f"{data}/documents.parquet"), data)
        assert sorted(r.doc_id % 10_000 for r in kept.collect()) == sorted([r[0] for r in clean] * copies)


def test_few_rows_are_sent_to_leave_some_out(spark, stored):
    data = stored(documents=([(k % 4000, None, None, None, None) for k in range(5000)], DOCUMENTS))
    docs = spark.read.parquet(f"{data}/documents.parquet")
    keyed = tables.with_row_key(docs)
    rows = keyed.where("doc_id % 100 = 7")
    marked = tables.marked(keyed, rows)
    assert marked.count() == 5000 and marked.where("_marked and doc_id % 100 = 7").count() == 50
    assert marked.where("_marked").count() < 60
    kept = tables.without_rows(docs, lambda: rows)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(k % 4000 for k in range(5000) if k % 4000 % 100 != 7)
    assert tables.without_rows(docs, lambda: rows.limit(0)).count() == 5000


def test_tables_on_the_way_to_the_left_out_rows_are_removed(spark, stored):
    data = stored(documents=([(k, None, None, None, None) for k in range(50)], DOCUMENTS))
    docs, on_the_way = spark.read.parquet(f"{data}/documents.parquet"), []

    def find():
        table = session.materialize(tables.with_row_key(docs).where("doc_id < 5"), "on-the-way")
        on_the_way.extend(Path(urlparse(f).path) for f in table.inputFiles())
        assert on_the_way and all(f.exists() for f in on_the_way)
        return table

    assert tables.without_rows(docs, find).count() == 45
    assert docs.count() == 50 and not any(f.exists() for f in on_the_way)
