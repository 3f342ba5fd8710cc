"""Finding test passages in training text with a distributed positional inverted index.

``build_index`` turns the documents into shards of an inverted index: every term of a
shard with the positions at which it stands, stored once in the shared work folder.
``search`` looks up phrases in every shard. It starts from the positions of a phrase's
rarest term and keeps those where the other terms' lists, shifted by their place in the
phrase, hold the same position. The test phrases go to the shards in blocks of bounded
size, so neither side has to fit into a task as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import ROW_FILE, ROW_INDEX, read_table, with_row_key
from breachlake.llm.words import PLAIN_WORDS, U64, hash_words, text_chunks
from breachlake.session import materialize

#: Characters of test text that one pass over the index looks up; larger test sets take more passes.
CHARS_PER_PASS = 8_000_000

#: Bytes of text per shard of the index.
SHARD_BYTES = 1 << 20
#: Places that are looked at together in a shard.
PLACES_AT_ONCE = 1 << 19

SHARDS = "doc_ids array<long>, row_files array<long>, row_indexes array<long>, doc_ends binary, terms binary, term_ends binary, positions binary"


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: shards of the index, each over a few megabytes of whole texts."""
    for batch in batches:
        for texts in text_chunks(batch.column("text"), SHARD_BYTES):
            words = hash_words(texts, PLAIN_WORDS)
            positions = np.argsort(words.hashes, kind="stable").astype(np.int32)
            ordered = words.hashes[positions]
            ends = np.flatnonzero(np.concatenate((ordered[1:] != ordered[:-1], [True]))) if len(ordered) else np.zeros(0, np.int64)
            keys = [batch.column(c).cast(pa.int64()).slice(texts.first, texts.count) for c in ("doc_id", ROW_FILE, ROW_INDEX)]
            binary = [words.offsets[1:].astype(np.int32), ordered[ends], (ends + 1).astype(np.int32), positions]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(k)], pa.int32()), k) for k in keys), *(pa.array([x.tobytes()], pa.binary()) for x in binary)],
                ["doc_ids", "row_files", "row_indexes", "doc_ends", "terms", "term_ends", "positions"],
            )


def build_index(documents: DataFrame) -> DataFrame:
    """Store a positional inverted index over every whole text of ``documents(doc_id, text)``.

    Terms are runs of ASCII letters and digits or characters outside ASCII, A-Z as lower
    case. Null texts have no terms; null or repeated ``doc_id`` values are kept as they are,
    since a document is known by its shard and its place there.
    """
    shards = with_row_key(documents.select("doc_id", "text")).mapInArrow(index_texts, SHARDS)
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``(shard, place, doc_id, n_words)`` and the row key (see ``with_row_key``) of every document of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, *keys, ends in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.frombuffer(ends, np.int32).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), shard)), pa.array(np.arange(len(ends))), *(pa.array(k, pa.int64()) for k in keys), pa.array(np.diff(ends, prepend=0))],
                    ["shard", "place", "doc_id", ROW_FILE, ROW_INDEX, "n_words"],
                )

    columns = f"shard long, place long, doc_id long, {ROW_FILE} long, {ROW_INDEX} long, n_words long"
    return index.select("shard", "doc_ids", "row_files", "row_indexes", "doc_ends").mapInArrow(count, columns)


class Phrases(NamedTuple):
    """Test phrases of one length: their terms (a row per phrase) and the place of their item."""

    terms: np.ndarray
    item: np.ndarray


def phrases_of(items: pa.Table, window: int) -> list[Phrases]:
    """All runs of ``window`` terms of each item; a shorter item is one phrase, an item without terms none."""
    by_length: dict[int, list[Phrases]] = {}
    for texts in text_chunks(items.column("text").combine_chunks()):
        words = hash_words(texts, PLAIN_WORDS)
        for k in range(texts.count):
            terms = words.hashes[words.offsets[k] : words.offsets[k + 1]]
            if len(terms):
                runs = np.unique(np.lib.stride_tricks.sliding_window_view(terms, min(window, len(terms))), axis=0)
                by_length.setdefault(runs.shape[1], []).append(Phrases(runs, np.full(len(runs), texts.first + k)))
    return [Phrases(np.concatenate([p.terms for p in same]), np.concatenate([p.item for p in same])) for same in by_length.values()]


class Shard:
    """One shard of the index, opened for searching."""

    def __init__(self, doc_ends: bytes, terms: bytes, term_ends: bytes, positions: bytes):
        self.doc_ends = np.frombuffer(doc_ends, np.int32).astype(np.int64)
        self.terms = np.frombuffer(terms, U64)
        self.ends = np.concatenate(([0], np.frombuffer(term_ends, np.int32))).astype(np.int64)
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.size = len(self.positions)
        # All postings as one sorted list: the term's number, then the position.
        self.postings = np.repeat(np.arange(len(self.terms)), np.diff(self.ends)) * max(1, self.size) + self.positions

    def has(self, term: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from one position to another."""
        at = np.searchsorted(self.postings, term * self.size + first)
        return (at < self.size) & (self.postings[np.minimum(at, self.size - 1)] <= term * self.size + last)

    def find(self, phrases: Phrases, near: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases stand: the phrase, the position of its first term, and whether it is exact.

        With ``near``, also places where every term stands within ``near`` terms of the
        phrase's rarest term; their position is that of the rarest term.
        """
        none = np.zeros(0, np.int64)
        if not self.size:
            return none, none, none.astype(bool)
        length = phrases.terms.shape[1]
        vocabulary, number = np.unique(phrases.terms, return_inverse=True)
        at = np.minimum(np.searchsorted(self.terms, vocabulary), len(self.terms) - 1)
        known = self.terms[at] == vocabulary
        number = number.reshape(phrases.terms.shape)
        which = np.flatnonzero(known[number].all(axis=1))
        terms = at[number[which]]
        rarest_first = np.argsort(np.diff(self.ends)[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), rarest_first[:, 0]] if len(terms) else none
        counts = self.ends[rarest + 1] - self.ends[rarest]
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PLACES_AT_ONCE)) + 1
        blocks = zip(*(np.split(x, cuts) for x in (which, terms, rarest_first, rarest, counts)))
        return tuple(np.concatenate(x) for x in zip(*(self._find(*block, length, near) for block in blocks)))

    def _find(self, which: np.ndarray, terms: np.ndarray, rarest_first: np.ndarray, rarest: np.ndarray, counts: np.ndarray, length: int, near: int):
        row = np.repeat(np.arange(len(terms)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor = self.positions[self.ends[rarest][row] + step]
        start = anchor - rarest_first[row, 0]
        document = np.searchsorted(self.doc_ends, anchor, side="right")
        first = np.where(document > 0, self.doc_ends[document - 1], 0)
        exact = (start >= first) & (start + length <= self.doc_ends[document])
        for k in range(1, length):
            left = np.flatnonzero(exact)
            place = rarest_first[row[left], k]
            exact[left] = self.has(terms[row[left], place], start[left] + place, start[left] + place)
        close = np.full(len(row), near > 0) & ~exact
        for k in range(1, length if near else 0):
            left = np.flatnonzero(close)
            low, high = np.maximum(anchor - near, first), np.minimum(anchor + near, self.doc_ends[document] - 1)
            close[left] = self.has(terms[row[left], rarest_first[row[left], k]], low[left], high[left])
        found = np.flatnonzero(exact | close)
        return which[row[found]], np.where(exact, start, anchor)[found], exact[found]


def in_passes(items: DataFrame) -> list[DataFrame]:
    """``items(item_id, text)`` with a text, in blocks of about ``CHARS_PER_PASS`` characters."""
    items = items.select("item_id", "text").where("text is not null")
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS + 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn) for turn in range(passes)]


def telling_items(index: DataFrame, items: DataFrame, chance: float) -> DataFrame:
    """The ``items`` whose terms would stand in a row by chance at fewer than one in ``1 / chance`` places.

    The chance is the product of the terms' shares of all terms in the index. So it follows from the item and how common
    its words are, not from the size of the index or from how many documents hold the item.
    """

    def count(vocabulary: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(vocabulary) + 1, np.int64)
            for batch in batches:
                for terms, ends in zip(*(c.to_pylist() for c in batch.columns)):
                    terms, counts = np.frombuffer(terms, U64), np.diff(np.frombuffer(ends, np.int32), prepend=0)
                    if len(terms):
                        at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
                        totals += np.append(np.where(terms[at] == vocabulary, counts[at], 0), counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["term", "count"])

        return run

    def keep(vocabulary: np.ndarray, shares: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                told = np.zeros(len(batch), bool)
                for texts in text_chunks(batch.column("text")):
                    words = hash_words(texts, PLAIN_WORDS)
                    logs = np.concatenate(([0.0], np.cumsum(shares[np.searchsorted(vocabulary, words.hashes)])))
                    told[texts.first : texts.first + texts.count] = logs[words.offsets[1:]] - logs[words.offsets[:-1]] < np.log(chance)
                yield batch.filter(pa.array(told))

        return run

    found = items.select("item_id", "text").limit(0)
    for block in in_passes(items):
        texts = block.select("text").toArrow().column("text").combine_chunks()
        vocabulary = np.unique(np.concatenate([np.zeros(0, U64), *(hash_words(t, PLAIN_WORDS).hashes for t in text_chunks(texts))]))
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for term, total in index.select("terms", "term_ends").mapInArrow(count(vocabulary), "term long, count long").groupBy("term").agg(F.sum("count")).collect():
            counts[term] = total
        shares = np.log(np.maximum(counts[:-1], 1) / max(1, counts[-1]))
        found = found.union(block.mapInArrow(keep(vocabulary, shares), block.schema))
    return found


def search(index: DataFrame, items: DataFrame, window: int = 10, near: int = 0) -> DataFrame:
    """Every place of the index where a run of ``window`` terms of a test item stands.

    ``items`` has ``item_id`` and ``text``. Returns spans ``(shard, place, item_id, first,
    last, exact)``: the document, and the positions of the first and the last term
    covered; runs of one item that overlap or touch are one span. With ``near``,
    proximity matches follow with ``exact`` false: all terms of the run stand within
    ``near`` terms of its rarest one, which ``first`` and ``last`` name. Items without
    terms match nothing.
    """

    def finder(phrases: list[Phrases], names: pa.Array):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, *stored in zip(*(c.to_pylist() for c in batch.columns)):
                    shard = Shard(*stored)
                    for same in phrases:
                        phrase, start, exact = shard.find(same, near)
                        document = np.searchsorted(shard.doc_ends, start, side="right")
                        first = start - np.where(document > 0, shard.doc_ends[document - 1], 0)
                        last = first + np.where(exact, same.terms.shape[1] - 1, 0)
                        item = same.item[phrase]
                        order = np.lexsort((first, item, document, exact))
                        document, item, first, last, exact = (x[order] for x in (document, item, first, last, exact))
                        joins = first[1:] <= last[:-1] + 1
                        for x in (document, item, exact):
                            joins &= x[1:] == x[:-1]
                        new = np.concatenate((np.ones(min(1, len(first)), bool), ~joins))
                        begins = np.flatnonzero(new)
                        ends = np.append(begins[1:], len(new))[: len(begins)] - 1
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(begins), number)), pa.array(document[begins]), names.take(pa.array(item[begins])),
                             pa.array(first[begins]), pa.array(last[ends]), pa.array(exact[begins])],
                            ["shard", "place", "item_id", "first", "last", "exact"],
                        )

        return run

    found = []
    for block in in_passes(items):
        block = block.toArrow()
        names = block.column("item_id").cast(pa.int64()).combine_chunks()
        shards = index.select("shard", "doc_ends", "terms", "term_ends", "positions")
        found.append(shards.mapInArrow(finder(phrases_of(block, window), names), "shard long, place long, item_id long, first long, last long, exact boolean"))
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return spans


def contamination(documents: DataFrame, items: DataFrame, window: int = 10, short_chance: float | None = None) -> DataFrame:
    """How much of each document stands in a test item, word by word.

    Returns a row per document: its row key, ``doc_id``, ``n_words``, ``n_hit`` (words inside a run of
    ``window`` words of some item), ``item_ids`` (the items found, sorted as text) and
    ``contaminated``. Documents without words are never contaminated. With ``short_chance``,
    items of fewer words than a run count only if they are among the ``telling_items``.
    """
    index = build_index(documents)
    if short_chance is not None:
        is_short = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) < window
        items = items.where(~is_short).select("item_id", "text").union(telling_items(index, items.where(is_short), short_chance))
    document = ["shard", "place"]
    before = Window.partitionBy(*document).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(before), F.lit(-1))))
    hits = search(index, items, window).withColumn("hit", covered).groupBy(*document).agg(
        F.sum("hit").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    return indexed_documents(index).join(hits, document, "left").select(
        ROW_FILE, ROW_INDEX, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``: for each document the words and items that match."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
