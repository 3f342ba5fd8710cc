"""How the wording of each source differs from that of its language and of other sources.

Words are counted by sorting pointers. A task holds some megabytes of whole texts as one
Arrow buffer, with a pointer to the start of every word. A multikey sort orders the pointers by the
words they point at, eight bytes at a time, and looks only at words that were equal so
far. Each run of equal words then gives the word's count and the number of documents that hold it, for
each source, and only these sums leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import read_table
from breachlake.llm.words import Texts, text_chunks
from breachlake.session import materialize

#: Bytes of text whose pointers are sorted together; a longer text is sorted alone.
SHARD_BYTES = 4 << 20
#: Words that agree in so many bytes are compared whole.
LONG_WORD = 64
#: Groups that are compared with one another in one pass; more groups take more passes.
GROUPS_PER_PASS = 1000

#: Bytes of words, A-Z as a-z; all others are 0. Words are runs of ASCII letters and characters outside ASCII.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[ord("A") : ord("Z") + 1] += 32
WORD_BYTES[: ord("A")] = WORD_BYTES[ord("Z") + 1 : ord("a")] = WORD_BYTES[ord("z") + 1 : 0x80] = 0

COUNTS = "lang string, source string, term string, count long, documents long"


def word_pointers(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with 0 between words and after the last, and where words start and end. No word runs from one text to the next."""
    data = np.zeros(len(texts.data) + 8, np.uint8)
    data[:-8] = WORD_BYTES[texts.data]
    inside = data > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = texts.offsets[:-1][inside[texts.offsets[:-1]]]
    starts[borders] = True
    start = np.flatnonzero(starts)
    gaps = np.flatnonzero(~inside)
    end = gaps[np.searchsorted(gaps, start)]
    # Where one text's last word touches the next text's first, the border ends it.
    end = np.minimum(end, np.append(start[1:], len(texts.data)))
    return data, start, end


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order words by their bytes: the order, and where in it a run of equal words begins. Equal words stay as they came."""
    eight_bytes = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, begins = np.arange(len(start)), np.zeros(len(start), bool)
    begins[:1] = True
    places, run, depth = np.arange(len(start)), np.zeros(len(start), np.int64), 0
    while len(places):
        words = order[places]
        if depth < LONG_WORD:
            left = np.clip(end[words] - start[words] - depth, 0, 8)
            key = eight_bytes[np.where(left > 0, start[words] + depth, 0)].astype(np.uint64)
            shift = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
            key = np.where(left > 0, key >> shift << shift, np.uint64(0))
        else:
            whole = [data[a:b].tobytes() for a, b in zip(start[words], end[words])]
            rank = {word: k for k, word in enumerate(sorted(set(whole)))}
            key = np.array([rank[word] for word in whole], np.uint64)
        by_key = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        words, key = words[by_key], key[by_key]
        order[places] = words
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (run[1:] != run[:-1])))
        begins[places[new]] = True
        if depth >= LONG_WORD:
            break
        depth += 8
        run = np.cumsum(new) - 1
        longer = np.bincount(run, end[words] - start[words] > depth)
        again = (np.bincount(run) > 1) & (longer > 0)
        places, run = places[again[run]], run[again[run]]
    return order, np.flatnonzero(begins)


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.Array.from_buffers(pa.large_utf8(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[place])]).cast(pa.utf8())


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``(lang, source, text)``: how often and in how many documents each source has each word."""
    for batch in batches:
        names = [batch.column(c).fill_null("").dictionary_encode() for c in ("lang", "source")]
        lang, source = (n.indices.to_numpy(zero_copy_only=False).astype(np.int64) for n in names)
        group_of = lang * max(1, len(names[1].dictionary)) + source
        for texts in text_chunks(batch.column("text"), SHARD_BYTES):
            if not len(texts.data):
                continue
            data, start, end = word_pointers(texts)
            document = np.searchsorted(texts.offsets, start, side="right") - 1
            group = group_of[texts.first :][document]
            by_group = np.argsort(group, kind="stable")
            start, end, document, group = (x[by_group] for x in (start, end, document, group))
            order, runs = sort_pointers(data, start, end)
            document, group = document[order], group[order]
            # Within a run of equal words, those of one group and of one document stand together.
            new = np.zeros(len(order), bool)
            new[runs] = True
            new[1:] |= group[1:] != group[:-1]
            first = np.flatnonzero(new)
            new[1:] |= document[1:] != document[:-1]
            if not len(first):
                continue
            word = order[first]
            lang, source = (np.divmod(group[first], max(1, len(names[1].dictionary))))
            yield pa.RecordBatch.from_arrays(
                [names[0].dictionary.take(pa.array(lang)), names[1].dictionary.take(pa.array(source)), _strings(data, start[word], end[word]),
                 pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(new, first, dtype=np.int64))],
                ["lang", "source", "term", "count", "documents"],
            )


def term_counts(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """``(lang, source, term, count, lang_count, first)``: how often each source has each word of a language.

    Takes whole texts of ``documents(lang, source, text)``; null counts as empty in all three. Words that
    stand in fewer than ``least_documents`` documents of the language are left out. ``lang_count`` is the
    word's count in the whole language, and ``first`` is true in one row of each word.
    """
    counted = documents.select("lang", "source", "text").mapInArrow(count_words, COUNTS)
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    word = Window.partitionBy("lang", "term")
    counted = counted.select(
        "lang", "source", "term", "count", F.sum("documents").over(word).alias("holding"), F.sum("count").over(word).alias("lang_count"),
        (F.row_number().over(word.orderBy("source")) == 1).alias("first"),
    )
    return materialize(counted.where(F.col("holding") >= least_documents).drop("holding"), "term-counts")


def share(count: str, total: str, terms: str = "terms") -> Column:
    """A word's share of a group's words in billionths, one more than rounded down, as if each word stood there once more."""
    return F.expr(f"1 + (1000000000BD * ({count} + 1)) div cast({total} + {terms} as decimal(20, 0))")


def distance(own: str, other: str) -> Column:
    """How far one share lies from another: the squared difference over the other share, rounded down."""
    return F.expr(f"(({own} - {other}) * ({own} - {other})) div {other}")


def source_groups(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """A row per language and source that occurs: its words, the language's words and its different ``terms``, and an id."""
    found = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    own = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.sum(F.col("first").cast("long")).alias("terms"))
    of_lang = own.groupBy("lang").agg(F.sum("words").alias("lang_words"), F.sum("terms").alias("terms"))
    groups = found.join(own.drop("terms"), ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
    return materialize(groups.withColumn("group", F.monotonically_increasing_id()).withColumn("absent", F.when(F.col("terms") > 0, share("0L", "words"))), "sources")


def telling_terms(counts: DataFrame, groups: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` words that a source uses more than its language does, by the distance of their shares."""
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("count", "words").alias("own"), share("lang_count", "lang_words").alias("usual")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = shares.where("own > usual").withColumn("value", distance("own", "usual")).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def _distance_sums(own: dict[str, tuple[np.ndarray, np.ndarray]], other: dict[str, tuple[np.ndarray, np.ndarray]]):
    """For ``mapInArrow``: what the words of a task add to the distances between two blocks of groups, beyond what an absent word would."""

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) * (a - b) // b

    def table(block: tuple[np.ndarray, np.ndarray], row: np.ndarray, group: np.ndarray, shares: np.ndarray, rows: int) -> np.ndarray:
        groups, absent = block
        filled = np.tile(absent, (rows, 1))
        at = np.minimum(np.searchsorted(groups, group), len(groups) - 1)
        here = groups[at] == group
        filled[row[here], at[here]] = shares[here]
        return filled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own[lang][0]), len(other[lang][0])), np.int64) for lang in own.keys() & other.keys()}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                if lang not in sums:
                    continue
                mine = batch.filter(pa.array(langs.indices.to_numpy(zero_copy_only=False) == code))
                step = max(1, (1 << 21) // len(other[lang][0]))
                for part in (mine.slice(k, step) for k in range(0, len(mine), step)):
                    held = part.column("shares")
                    row = np.repeat(np.arange(len(part)), np.diff(held.offsets.to_numpy()))
                    group, shares = (x.to_numpy(zero_copy_only=False) for x in held.flatten().flatten())
                    left, right = (table(block[lang], row, group, shares, len(part)) for block in (own, other))
                    for k in range(left.shape[1]):
                        sums[lang][k] += apart(left[:, k, None], right).sum(axis=0) - len(part) * apart(own[lang][1][k], other[lang][1])
        for lang, total in sums.items():
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(own[lang][0][a]), pa.array(other[lang][0][b]), pa.array(total[a, b])], ["group", "other", "more"])

    return run


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source lies from every other source of its language, over all words; the farthest first.

    Groups are compared in blocks of about ``GROUPS_PER_PASS``. Each task keeps one sum for
    every two groups of its blocks, so no rows are made for words and pairs.
    """
    blocks = groups.count() // GROUPS_PER_PASS + 1
    block = F.pmod(F.xxhash64("lang", "source"), F.lit(blocks))
    shares = counts.join(groups.withColumn("block", block), ["lang", "source"]).select("lang", "term", "block", F.struct("group", share("count", "words").alias("share")).alias("share"))
    sums = groups.select("group", F.col("group").alias("other"), F.lit(0).cast("long").alias("more")).limit(0)

    def members(number: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        found = groups.where((block == number) & (F.col("terms") > 0)).select("lang", "group", "absent").orderBy("group").toArrow().to_pandas()
        return {lang: (g["group"].to_numpy(), g["absent"].to_numpy()) for lang, g in found.groupby("lang")}

    for a in range(blocks):
        for b in range(blocks):
            words = shares.where(F.col("block").isin(a, b)).groupBy("lang", "term").agg(F.collect_list("share").alias("shares"))
            sums = sums.union(words.select("lang", "shares").mapInArrow(_distance_sums(members(a), members(b)), "group long, other long, more long"))
    sums = sums.groupBy("group", "other").agg(F.sum("more").alias("more"))
    others = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.join(others, "lang").where("group <> other").join(sums, ["group", "other"], "left")
    value = F.coalesce(F.col("terms") * distance("absent", "other_absent"), F.lit(0)) + F.coalesce("more", F.lit(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("value", value).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of each language apart.

    Rows of part ``pair`` name the other sources of the language, by how far their wording is
    from the source's. Rows of part ``term`` name the words that the source uses more than the
    language does. A null language, source or text counts as empty. A source without
    words has no ``term`` rows, and the only source of a language no ``pair`` rows.
    """
    counts = term_counts(documents, least_documents)
    groups = source_groups(documents, counts)
    return source_distances(counts, groups).union(telling_terms(counts, groups, top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each source of ``documents`` apart: the distance to every other one, and its 200 most telling words."""
    return source_divergence(read_table(spark, data_dir, "documents"))


DOCUMENT_SOURCES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents
), words AS (
    SELECT row_id, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_count FROM words GROUP BY lang, term HAVING count(DISTINCT row_id) >= 3
), langs AS (
    SELECT lang, count(*)::HUGEINT AS terms, sum(lang_count)::HUGEINT AS lang_words FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*)::HUGEINT AS count FROM words JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT lang, source, coalesce(sum(count), 0)::HUGEINT AS words FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, coalesce(count, 0) AS count, 1 + (1000000000 * (coalesce(count, 0) + 1)) // (words + terms) AS own, 1 + (1000000000 * (lang_count + 1)) // (lang_words + terms) AS usual
    FROM sources JOIN langs USING (lang) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.own - b.own) * (a.own - b.own)) // b.own) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), all_pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
), found AS (
    SELECT lang, source, 'pair' AS part, item, value FROM all_pairs
    UNION ALL SELECT lang, source, 'term', term, ((own - usual) * (own - usual)) // usual FROM shares WHERE count > 0 AND own > usual
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
