import random

import numpy as np
import pyarrow as pa
import pytest
from oracle import assert_same

from breachlake.llm import source_audit
from breachlake.llm.words import text_chunks

SCHEMA = "doc_id long, lang string, source string, text string, term string, count int"


def made_up_rows():
    """Invented texts: one large source, some small ones, missing names, words that share long beginnings."""
    rng = random.Random(2)
    words = ["a", "an", "And", "been", "abcdefgh", "abcdefghi", "abcdefghij", "x" * 64, "x" * 64 + "y", "x" * 90, "été", "Été", "語", "don't", "r2d2"] + [f"w{chr(97 + i)}" for i in range(20)]
    sources = ["hot"] * 90 + ["b", "c", "\U0001F600", None, ""] * 12
    rows = [(i, rng.choice(["en", "en", "fr", None]), s, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.choice([1, 5, 60]))), "t", 1) for i, s in enumerate(sources)]
    return rows + [rows[3], rows[3], (1, "de", "lone", "only one here", None, None), (2, "es", "b", None, None, 0), (3, "es", "c", "", None, 0), (4, "en", "c", "long " * 60_000, None, 0)]


@pytest.mark.parametrize("groups, size", [(1000, 4 << 20), (3, 2000)])
def test_distances_are_those_of_plain_sums(spark, stored, monkeypatch, groups, size):
    monkeypatch.setattr(source_audit, "GROUPS_PER_PASS", groups)
    monkeypatch.setattr(source_audit, "SHARD_BYTES", size)
    data = stored(documents=(made_up_rows(), SCHEMA))
    assert_same(source_audit.document_sources(spark, data), data, source_audit.DOCUMENT_SOURCES_SQL)


def test_stored_tables(spark, sf001):
    assert_same(source_audit.document_sources(spark, sf001), sf001, source_audit.DOCUMENT_SOURCES_SQL)


def test_no_documents(spark, stored):
    assert source_audit.document_sources(spark, stored(documents=([], SCHEMA))).collect() == []


def test_pointers_are_sorted_by_whole_words():
    texts = ["b ab abc", "", None, "abcdefghabcdefgh abcdefghabcdefg abcdefgh", "Ab" + "c" * 100, "ab" + "c" * 100 + " ab" + "c" * 99 + "d", "end", "begin"]
    [chunk] = text_chunks(pa.array(texts), 1 << 20)
    data, start, end = source_audit.word_pointers(chunk)
    order, runs = source_audit.sort_pointers(data, start, end)
    found = [data[a:b].tobytes().decode() for a, b in zip(start[order], end[order])]
    words = sorted(w for t in texts for w in (t or "").lower().split())
    assert found == words
    assert [found[k] for k in runs] == sorted(set(words))
    assert np.all(np.diff(runs) > 0)
