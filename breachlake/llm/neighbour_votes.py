"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over telling terms, those
that stand in labelled examples of one label far more often than in the others. The
examples lie in an inverted index whose posting lists are cut into blocks. Each block
knows the largest weight in it, so blocks that cannot hold one of the nearest examples are
never read. The neighbours vote with a weight that falls with their distance, and a curve
fitted to the examples' own neighbours turns the votes into a probability. The neighbours
themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.labels import held_out, labelled_sample
from breachlake.llm.tables import read_table
from breachlake.llm.words import PLAIN_WORDS, U64, Texts, hash_words, text_chunks

#: How far from chance a term's share of toxic examples must be (chi-squared with one degree of freedom).
TELLING = 25.0
NEIGHBOURS = 15
#: Examples per block of the index.
BLOCK = 256
#: Neighbours that are returned as evidence.
EVIDENCE = 3


def term_counts(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each of the sorted ``terms`` stands in each text: text, term and count, where it does."""
    words = hash_words(texts, PLAIN_WORDS)
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(words.hashes):
        return none, none, none
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    found = np.flatnonzero(terms[at] == words.hashes)
    text = np.searchsorted(words.offsets, found, side="right") - 1
    pair, count = np.unique(text * len(terms) + at[found], return_counts=True)
    return pair // len(terms), pair % len(terms), count


def telling_terms(text: pa.Array, labels: np.ndarray) -> np.ndarray:
    """The sorted hashes of the terms that tell the labels apart."""
    seen = []
    for texts in text_chunks(text):
        words = hash_words(texts, PLAIN_WORDS)
        seen += [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    if not seen:
        return np.zeros(0, U64)
    terms, number = np.unique(np.concatenate(seen), return_inverse=True)
    toxic = np.repeat(labels, [len(s) for s in seen]).astype(float)
    with_term, both = np.bincount(number, minlength=len(terms)), np.bincount(number, toxic, len(terms))
    share, n = labels.mean(), len(labels)
    expected = with_term * share
    with np.errstate(divide="ignore", invalid="ignore"):
        chi_squared = (both - expected) ** 2 / (expected * (1 - share) * (1 - with_term / n))
    return terms[(with_term >= 3) & (np.nan_to_num(chi_squared, posinf=0) >= TELLING)]


def document_frequencies(documents: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of all documents, and of those that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            rows += len(batch)
            for texts in text_chunks(batch.column("text")):
                held += np.bincount(term_counts(texts, terms)[1], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.append(rows, held))], ["term", "documents"])

    totals = documents.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    found = {r["term"]: r["documents"] for r in totals.collect()}
    return found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(terms))])


class Index(NamedTuple):
    """Examples by term: posting lists of places and weights, where each block begins in them, and its largest weight."""

    places: list[np.ndarray]
    weights: list[np.ndarray]
    begins: np.ndarray
    largest: np.ndarray


def build_index(example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, examples: int) -> Index:
    blocks = -(-examples // BLOCK)
    largest = np.zeros((terms, blocks))
    np.maximum.at(largest, (term, example // BLOCK), weight)
    places = [example[term == t] for t in range(terms)]  # in ascending order
    begins = np.array([np.searchsorted(p, np.arange(blocks + 1) * BLOCK) for p in places]).reshape(terms, blocks + 1)
    return Index(places, [weight[term == t] for t in range(terms)], begins, largest)


def nearest(index: Index, term: np.ndarray, weight: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The examples with the highest cosine to one vector, exactly, and their cosines."""
    bound = weight @ index.largest[term]
    place, likeness, worst = np.zeros(0, np.int64), np.zeros(0), 0.0
    for block in np.argsort(-bound, kind="stable"):
        if bound[block] <= worst:
            break
        scores = np.zeros(BLOCK)
        for t, w in zip(term, weight):
            part = slice(index.begins[t, block], index.begins[t, block + 1])
            scores[index.places[t][part] - block * BLOCK] += w * index.weights[t][part]
        found = np.flatnonzero(scores)
        found = found[found + block * BLOCK != leave_out]
        place, likeness = np.concatenate((place, found + block * BLOCK)), np.concatenate((likeness, scores[found]))
        if len(place) >= NEIGHBOURS:
            best = np.lexsort((place, -likeness))[:NEIGHBOURS]
            place, likeness = place[best], likeness[best]
            worst = likeness[-1]
    best = np.lexsort((place, -likeness))
    return place[best], likeness[best]


def vote(likeness: np.ndarray, labels: np.ndarray) -> float:
    """The share of label 1 among neighbours; a neighbour at distance d counts 1 / (d + 0.1)."""
    weight = 1 / (1.1 - np.minimum(likeness, 1))
    return float(weight @ labels / weight.sum())


class Model(NamedTuple):
    """Telling terms with their inverse document frequencies, the indexed examples, and the calibration."""

    terms: np.ndarray
    idf: np.ndarray
    index: Index
    doc_ids: np.ndarray
    labels: np.ndarray
    slope: float
    offset: float
    without_neighbours: float


def vectors(texts: Texts, terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF vectors of length 1: text, term and weight, by text."""
    text, term, count = term_counts(texts, terms)
    weight = (1 + np.log(count)) * idf[term]
    return text, term, weight / np.sqrt(np.bincount(text, weight * weight, texts.count))[text]


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through votes and labels, slightly drawn towards the base rate."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.array([0.0, np.log(share / (1 - share))])
    inputs = np.column_stack((votes, np.ones(len(votes))))
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        pull = np.array([0.1, 0.01])
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.diag(pull)
        weights = weights - np.clip(np.linalg.solve(hessian, inputs.T @ (p - labels) + pull * weights), -4, 4)
    return float(max(weights[0], 0)), float(weights[1])


def learn(documents: DataFrame, labels: DataFrame, examples: int = 6000) -> Model:
    """Index at most ``examples`` labelled documents, none of them held out; term frequencies are over all documents."""
    sample = labelled_sample(documents, labels, "toxic", examples)
    label, text = sample.column("label").to_numpy().astype(float), sample.column("text").combine_chunks()
    terms = telling_terms(text, label) if len(label) else np.zeros(0, U64)
    total, frequency = document_frequencies(documents, terms) if len(terms) else (0, np.zeros(0))
    idf = np.log((1 + total) / (1 + frequency)) + 1
    parts = [(texts.first, vectors(texts, terms, idf)) for texts in text_chunks(text)]
    example, term, weight = (np.concatenate([np.zeros(0, np.int64 if k < 2 else float), *(v[k] + (first if k == 0 else 0) for first, v in parts)]) for k in range(3))
    index = build_index(example, term, weight, len(terms), len(label))
    bounds = np.searchsorted(example, np.arange(len(label) + 1))
    votes = np.full(len(label), np.nan)
    for k in np.unique(example):
        own = slice(bounds[k], bounds[k + 1])
        place, likeness = nearest(index, term[own], weight[own], leave_out=k)
        if len(place):
            votes[k] = vote(likeness, label[place])
    alone = label[np.isnan(votes)]
    slope, offset = calibrate(votes[~np.isnan(votes)], label[~np.isnan(votes)])
    return Model(terms, idf, index, sample.column("doc_id").to_numpy(), label, slope, offset, float((alone.sum() + 0.1) / (len(alone) + 1)))


EVIDENCE_TYPE = T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("toxic", T.IntegerType()), T.StructField("likeness", T.DoubleType())]))


def toxicity(model: Model) -> Column:
    """``struct<score, evidence>`` for every whole ``text``: the probability of being toxic and the nearest examples.

    A text without telling terms, such as an empty or null one, has no neighbours and gets
    the share of toxic ones among examples like it.
    """

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", EVIDENCE_TYPE)]))
    def judge(text: pa.Array) -> pa.Array:
        rows = []
        for texts in text_chunks(text):
            owner, term, weight = vectors(texts, model.terms, model.idf)
            bounds = np.searchsorted(owner, np.arange(texts.count + 1))
            for first, last in zip(bounds[:-1], bounds[1:]):
                place, likeness = nearest(model.index, term[first:last], weight[first:last]) if last > first else ((), ())
                score = 1 / (1 + np.exp(-model.slope * vote(likeness, model.labels[place]) - model.offset)) if len(place) else model.without_neighbours
                evidence = [{"doc_id": model.doc_ids[p], "toxic": int(model.labels[p]), "likeness": s} for p, s in zip(place[:EVIDENCE], likeness[:EVIDENCE])]
                rows.append({"score": float(score), "evidence": evidence})
        fields = [("doc_id", pa.int64()), ("toxic", pa.int32()), ("likeness", pa.float64())]
        return pa.array(rows, pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(fields)))]))

    return judge("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every one of ``documents`` with its evidence; a score of 0.3 or more counts as toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, data_dir, "labels"))
    judged = documents.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("found"))
    return judged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence")
