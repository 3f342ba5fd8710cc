"""Ranked search for the documents that share the most telling terms with a query.

``build_index`` cuts the documents into shards of an inverted index, stored once in the
shared work folder. ``search`` opens every shard for all queries. Each posting list gets a
table of range maxima, so the highest impact that a term has within any interval of
documents takes two look-ups. The sum over a query's terms bounds the score of every
document of the interval. Intervals are opened from the highest bound on: the document
with the largest single impact is scored exactly and splits the rest in two. A shard is
done when no interval can hold a better document than those found so far, in this shard or in
the ones that the task opened before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import read_table
from breachlake.llm.words import PLAIN_WORDS, U64, Words, hash_words, text_chunks
from breachlake.session import materialize

#: Characters of query text that one pass over the index looks up; more queries take more passes.
CHARS_PER_PASS = 4_000_000
#: Terms per shard of the index; a longer document is a shard of its own.
SHARD_TERMS = 1 << 21
#: Intervals that are opened at once.
OPEN = 64

INDEX = "documents long, terms_in_all long, doc_ids binary, sizes binary, terms binary, term_ends binary, places binary, counts binary"
NO_ID = np.iinfo(np.int64).max
LOW = (1 << 32) - 1


def _shard(held: list[tuple[np.ndarray, Words]]) -> pa.RecordBatch:
    ids, sizes = np.concatenate([i for i, _ in held]), np.concatenate([np.diff(w.offsets) for _, w in held])
    hashes = np.concatenate([w.hashes for _, w in held])
    filled = sizes > 0
    ids, sizes = ids[filled], sizes[filled]
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int32)
    place[by_id] = np.arange(len(ids), dtype=np.int32)
    place = np.repeat(place, sizes)
    order = np.lexsort((place, hashes))
    hashes, place = hashes[order], place[order]
    new_term = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    posting = np.flatnonzero(new_term | np.concatenate(([True], place[1:] != place[:-1])))
    ends = np.append(np.flatnonzero(new_term[posting])[1:], len(posting)).astype(np.int32)
    counts = np.diff(np.append(posting, len(hashes))).astype(np.int32)
    arrays = [ids[by_id], sizes[by_id].astype(np.int32), hashes[new_term], ends, place[posting], counts]
    return pa.RecordBatch.from_arrays(
        [pa.array([len(ids)]), pa.array([len(hashes)]), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
        ["documents", "terms_in_all", "doc_ids", "sizes", "terms", "term_ends", "places", "counts"],
    )


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: shards of the index. Their documents are in the order of their ids, missing ids last."""
    held, terms = [], 0
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        for texts in text_chunks(batch.column("text")):
            words = hash_words(texts, PLAIN_WORDS)
            if len(words.hashes):
                held.append((ids[texts.first : texts.first + texts.count], words))
                terms += len(words.hashes)
            if terms >= SHARD_TERMS:
                yield _shard(held)
                held, terms = [], 0
    if held:
        yield _shard(held)


def build_index(documents: DataFrame) -> DataFrame:
    """Store an inverted index over every whole text of ``documents(doc_id, text)``.

    Terms are runs of ASCII letters and digits or characters outside ASCII, A-Z as lower
    case. Documents without terms, null texts among them, are not in the index: no query finds them.
    """
    return materialize(documents.select("doc_id", "text").mapInArrow(index_texts, INDEX), "ranked-index")


class Statistics(NamedTuple):
    """Of the whole corpus: documents with terms, all their terms, and how many documents hold each term of a vocabulary."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """What an occurrence of each term is worth; the rarer the term, the more."""
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holding + 1))).astype(np.int64)


def statistics(index: DataFrame, vocabulary: np.ndarray) -> Statistics:
    """Corpus statistics for the sorted ``vocabulary`` of term hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for documents, in_all, terms, ends in zip(*(c.to_pylist() for c in batch.columns)):
                totals[:2] += documents, in_all
                terms, held = np.frombuffer(terms, U64), np.diff(np.frombuffer(ends, np.int32), prepend=0)
                at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
                totals[2:] += np.where(terms[at] == vocabulary, held[at], 0)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["place", "total"])

    counted = index.select("documents", "terms_in_all", "terms", "term_ends").mapInArrow(count, "place long, total long")
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, total in counted.groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    return Statistics(int(totals[0]), int(totals[1]), totals[2:])


class Query(NamedTuple):
    """The distinct terms of a query as places in the vocabulary, with their weights times their repeats."""

    terms: np.ndarray
    weights: np.ndarray


def hashed_queries(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The sorted vocabulary of all texts; of each text, its terms as places in it and their repeats."""
    found = []
    for chunk in text_chunks(texts.combine_chunks()):
        words = hash_words(chunk, PLAIN_WORDS)
        found += [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, U64), *(terms for terms, _ in found)]))
    return vocabulary, [(np.searchsorted(vocabulary, terms), repeats) for terms, repeats in found]


class Shard:
    """One shard of the index with the posting lists of a vocabulary, and the maxima of all their ranges."""

    def __init__(self, vocabulary: np.ndarray, corpus: Statistics, doc_ids: bytes, sizes: bytes, terms: bytes, term_ends: bytes, places: bytes, counts: bytes):
        self.doc_ids = np.frombuffer(doc_ids, np.int64)
        terms, ends = np.frombuffer(terms, U64), np.concatenate(([0], np.frombuffer(term_ends, np.int32))).astype(np.int64)
        at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        length = np.where(terms[at] == vocabulary, ends[at + 1] - ends[at], 0)
        self.begins = np.concatenate(([0], np.cumsum(length)))
        posting = np.arange(self.begins[-1]) + np.repeat(ends[at] - self.begins[:-1], length)
        place, count = np.frombuffer(places, np.int32)[posting].astype(np.int64), np.frombuffer(counts, np.int32)[posting].astype(np.int64)
        length_norm = 75 + (25 * np.frombuffer(sizes, np.int32).astype(np.int64) * corpus.documents) // max(1, corpus.terms)
        self.impacts = 1_000_000_000 * count // (1000 * count + 12 * length_norm[place])
        # All posting lists as one sorted list: the term's number, then the place of the document.
        self.postings = np.repeat(np.arange(len(vocabulary)) << 32, length) + place
        longest = int(length.max(initial=1))
        self.levels = np.frexp(np.arange(longest + 1))[1].astype(np.int64) - 1
        # Row k holds the maximum of the 2^k postings from each place on. Of equal impacts, the first document's is the largest.
        self.maxima = np.empty((longest.bit_length(), len(posting)), np.int64)
        self.maxima[0] = (self.impacts << 32) + (LOW - place)
        for k in range(1, len(self.maxima)):
            half = 1 << (k - 1)
            self.maxima[k] = self.maxima[k - 1]
            np.maximum(self.maxima[k - 1, :-half], self.maxima[k - 1, half:], out=self.maxima[k, :-half])

    def highest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest posting of each range, as its impact and what is left of ``LOW`` after its place; 0 if the range is empty."""
        level = self.levels[end - first]
        filled = level >= 0
        level = np.where(filled, level, 0)
        last = len(self.postings) - 1
        found = np.maximum(self.maxima[level, np.minimum(first, last)], self.maxima[level, np.maximum(end - (1 << level), 0)])
        return np.where(filled, found, 0)


class Best(NamedTuple):
    """The best documents so far: scores, highest first, and ids, the lower first where scores are equal."""

    scores: np.ndarray
    doc_ids: np.ndarray

    def with_more(self, scores: np.ndarray, doc_ids: np.ndarray, top: int) -> Best:
        scores, doc_ids = np.concatenate((self.scores, scores)), np.concatenate((self.doc_ids, doc_ids))
        order = np.lexsort((doc_ids, -scores))[:top]
        return Best(scores[order], doc_ids[order])


NOTHING = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))


def improve(best: Best, shard: Shard, query: Query, top: int) -> Best:
    """``best`` together with the documents of a shard that belong among the ``top``."""
    here = (shard.begins[query.terms + 1] > shard.begins[query.terms]) & (query.weights > 0)
    terms, weights = query.terms[here], query.weights[here]
    if not len(terms):
        return best

    def intervals(first: np.ndarray, end: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each interval's postings by term, its first place, its bound, and the document that splits it."""
        peak = shard.highest(first, end)
        impact = (peak >> 32) * weights
        splits = LOW - (peak[np.arange(len(peak)), impact.argmax(axis=1)] & LOW)
        return first, end, lowest, impact.sum(axis=1), splits

    rest = intervals(shard.begins[terms][None], shard.begins[terms + 1][None], np.zeros(1, np.int64))
    while True:
        bound = rest[3]
        hopeful = bound > 0
        if len(best.scores) == top:
            lowest_id = shard.doc_ids[np.minimum(rest[2], len(shard.doc_ids) - 1)]
            hopeful = (bound > best.scores[-1]) | ((bound == best.scores[-1]) & (lowest_id < best.doc_ids[-1]))
        rest = tuple(x[hopeful] for x in rest)
        if not len(rest[0]):
            return best
        chosen = np.zeros(len(rest[0]), bool)
        chosen[np.argpartition(-rest[3], OPEN)[:OPEN] if len(chosen) > OPEN else slice(None)] = True
        first, end, lowest, _, place = (x[chosen] for x in rest)
        key = (terms << 32) + place[:, None]
        at = np.searchsorted(shard.postings, key)
        held = at < end
        at_most = np.minimum(at, len(shard.postings) - 1)
        held &= shard.postings[at_most] == key
        best = best.with_more((shard.impacts[at_most] * held * weights).sum(axis=1), shard.doc_ids[place], top)
        halves = intervals(np.concatenate((first, at + held)), np.concatenate((at, end)), np.concatenate((lowest, place + 1)))
        rest = tuple(np.concatenate((x[~chosen], y)) for x, y in zip(rest, halves))


def search(index: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of the index for each of ``queries(item_id, text)``.

    A document's score is the sum over the query's terms, repeats included, of the term's
    weight (the rarer, the higher) times its impact, which grows with its count in the document and falls with
    the document's length. Returns ``(item_id, rank, doc_id, score)`` with ranks from 1;
    of equal scores the lower ``doc_id`` comes first, a missing one last. Documents with score 0 are
    left out, so a query without terms has no rows. Equal queries count once; queries
    that share an id but not the text are ranked apart.
    """
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    passes = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS + 1
    columns = "item_id long, query long, doc_id long, score long"

    def searcher(names: list[int], vocabulary: np.ndarray, corpus: Statistics, asked: list[Query]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [NOTHING] * len(asked)
            for batch in batches:
                for stored in zip(*(c.to_pylist() for c in batch.columns)):
                    shard = Shard(vocabulary, corpus, *stored)
                    best = [improve(b, shard, query, top) for b, query in zip(best, asked)]
            for k, (name, found) in enumerate(zip(names, best)):
                ids = pa.array(found.doc_ids, mask=found.doc_ids == NO_ID)
                n = len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([name] * n, pa.int64()), pa.array([k] * n, pa.int64()), ids, pa.array(found.scores)], ["item_id", "query", "doc_id", "score"])

        return run

    found = queries.sparkSession.createDataFrame([], columns + ", pass int")
    for turn in range(passes):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        vocabulary, texts = hashed_queries(block.column("text"))
        corpus = statistics(index, vocabulary)
        weights = corpus.weights()
        run = searcher(block.column("item_id").to_pylist(), vocabulary, corpus, [Query(terms, weights[terms] * repeats) for terms, repeats in texts])
        shards = index.select("doc_ids", "sizes", "terms", "term_ends", "places", "counts")
        found = found.union(shards.mapInArrow(run, columns).withColumn("pass", F.lit(turn)))
    order = Window.partitionBy("pass", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each item of ``benchmark`` by shared terms."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))


BENCHMARK_NEIGHBOURS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term, row_id
    FROM (SELECT *, row_number() OVER () AS row_id FROM documents)
), counts AS (
    SELECT row_id, doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), sizes AS (
    SELECT row_id, sum(tf)::BIGINT AS n FROM counts GROUP BY row_id
), corpus AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM sizes
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight FROM counts, corpus GROUP BY term, documents
), asked AS (
    SELECT item_id, text, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, text, row_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (row_id), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS LAST) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
