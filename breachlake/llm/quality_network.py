"""A small convolutional network over bytes that tells good text from junk.

Every byte enters with its eight bits and its kind (letter case, digit, white space,
punctuation and so on), so filters can tell any two bytes apart. Learned filters slide over the bytes of the whole document. Their outputs are
max-pooled over overlapping chunks; the mean and the maximum over all chunks go into one
probability. The network is trained with numpy on a bounded sample of labelled documents
and applied in Spark tasks, a few documents at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.labels import held_out, labelled_sample
from breachlake.llm.tables import read_table
from breachlake.llm.words import Texts, text_chunks

#: A filter sees eight bytes and moves by four. A chunk is two halves of this many bytes; the next one starts at its middle.
STEP, HALF_CHUNK = 4, 256
FILTERS = 24
#: Bytes of text whose filter outputs are held at a time.
BATCH_BYTES = 1 << 16


def _byte_inputs() -> np.ndarray:
    kinds = np.zeros((256, 8), np.float32)
    for k, members in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b".,;:!?", range(128, 256))):
        kinds[list(members), k] = 1
    kinds[33:127, 7] = 1 - kinds[33:127, :7].sum(axis=1)  # all other signs
    return np.hstack((kinds, np.arange(256)[:, None] >> np.arange(8) & 1)).astype(np.float32)


BYTE_INPUTS = _byte_inputs()
INPUTS = STEP * BYTE_INPUTS.shape[1]


class Network(NamedTuple):
    """Filter weights over two neighbouring steps, their offsets, and the weights of the pooled outputs."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    base: np.ndarray


class Pooled(NamedTuple):
    """What the filters see in some texts: per half chunk and filter the strongest output, and each text's first half chunk.

    For training also the steps, and the one that gave the strongest output.
    """

    strongest: np.ndarray
    first: np.ndarray
    steps: np.ndarray | None = None
    where: np.ndarray | None = None


def pool(texts: Texts, network: Network, training: bool = False) -> Pooled:
    """Run the filters over whole texts. Each text starts a new half chunk and is padded with empty bytes.

    Outside training only the pooled outputs are kept, so a text of any length needs
    little more memory than its own bytes.
    """
    lengths = np.diff(texts.offsets)
    halves = (lengths + STEP) // HALF_CHUNK + 1
    first = np.concatenate(([0], np.cumsum(halves)))
    padded = np.zeros(first[-1] * HALF_CHUNK + STEP, np.uint8)
    for start, end, at in zip(texts.offsets[:-1], texts.offsets[1:], first[:-1] * HALF_CHUNK):
        padded[at : at + end - start] = texts.data[start:end]
    weights = np.hstack((network.filters[:INPUTS], network.filters[INPUTS:]))
    steps_per_half, each = HALF_CHUNK // STEP, first[-1] if training else BATCH_BYTES // HALF_CHUNK
    strongest = []
    for begin in range(0, first[-1], each):
        end = min(begin + each, first[-1])
        steps = BYTE_INPUTS[padded[begin * HALF_CHUNK : end * HALF_CHUNK + STEP]].reshape(-1, INPUTS)
        seen = steps @ weights
        outputs = seen[:-1, :FILTERS] + network.offsets + seen[1:, FILTERS:]
        ends = first[1:][(first[1:] > begin) & (first[1:] <= end)]
        outputs[(ends - begin) * steps_per_half - 1] = 0  # the last step would see the next text
        outputs = np.maximum(outputs, 0, out=outputs).reshape(end - begin, steps_per_half, FILTERS)
        strongest.append(outputs.max(axis=1))
    return Pooled(np.concatenate(strongest), first[:-1], *((steps, outputs.argmax(axis=1)) if training else ()))


def chunk_values(pooled: Pooled) -> tuple[np.ndarray, np.ndarray]:
    """Per chunk and filter the larger of its two halves, and whether that is the second one."""
    following = np.minimum(np.arange(len(pooled.strongest)) + 1, len(pooled.strongest) - 1)
    last = np.append(pooled.first[1:], len(pooled.strongest)) - 1
    following[last] = last
    second = pooled.strongest[following] > pooled.strongest
    return np.where(second, pooled.strongest[following], pooled.strongest), second


def document_values(chunks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The mean and the maximum over each document's chunks."""
    counts = np.diff(np.append(first, len(chunks)))[:, None]
    return np.hstack((np.add.reduceat(chunks, first, axis=0) / counts, np.maximum.reduceat(chunks, first, axis=0)))


def probabilities(texts: Texts, network: Network) -> np.ndarray:
    """The probability of label 1 for each text."""
    pooled = pool(texts, network)
    values = document_values(chunk_values(pooled)[0], pooled.first)
    return 1 / (1 + np.exp(-np.clip(values @ network.weights + network.base, -30, 30)))


def gradients(texts: Texts, labels: np.ndarray, network: Network) -> Network:
    """How the mean log loss over the texts changes with each weight."""
    pooled = pool(texts, network, training=True)
    chunks, second = chunk_values(pooled)
    values = document_values(chunks, pooled.first)
    error = (1 / (1 + np.exp(-np.clip(values @ network.weights + network.base, -30, 30))) - labels) / len(labels)
    counts = np.diff(np.append(pooled.first, len(chunks)))
    document = np.repeat(np.arange(len(counts)), counts)
    back = error[:, None] * network.weights[None, :]
    by_chunk = (back[:, :FILTERS] / counts[:, None])[document]
    largest = (chunks == values[document, FILTERS:]).astype(np.float32)  # several chunks may share it
    by_chunk += largest * (back[:, FILTERS:] / np.add.reduceat(largest, pooled.first, axis=0))[document]
    half = np.arange(len(chunks))[:, None] + second
    by_half = np.zeros_like(pooled.strongest)
    np.add.at(by_half, (half, np.arange(FILTERS)[None, :]), by_chunk)
    by_half *= pooled.strongest > 0
    at = np.arange(len(chunks))[:, None] * (HALF_CHUNK // STEP) + pooled.where
    following = np.minimum(at + 1, len(pooled.steps) - 1)
    filters = np.vstack([np.einsum("hf,hfi->if", by_half, pooled.steps[place]) for place in (at, following)])
    return Network(filters, by_half.sum(axis=0), values.T @ error, error.sum())


def train(sample: pa.Table, rounds: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to ``sample(text, label)`` by Adam. Without both labels it gives their base rate."""
    rng = np.random.default_rng(seed)
    labels = sample.column("label").to_numpy().astype(np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = np.float32(np.log(share / (1 - share)))
    network = Network(rng.normal(0, 0.25, (2 * INPUTS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), base)
    if not 0 < labels.sum() < len(labels):
        return network
    text = sample.column("text").combine_chunks()
    mean, square = [np.zeros_like(w) for w in network], [np.zeros_like(w) for w in network]
    total = rounds * -(-len(labels) // batch)
    for step in range(1, total + 1):
        if (step - 1) % (total // rounds) == 0:
            order = rng.permutation(len(labels))
        chosen = order[: batch] if len(order) >= batch else rng.permutation(len(labels))[:batch]
        order = order[batch:]
        (texts,) = text_chunks(text.take(pa.array(chosen)), 1 << 62)
        slowing = rate * (1 - step / (total + 1))
        for k, g in enumerate(gradients(texts, labels[chosen], network)):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            change = slowing * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
            network = network._replace(**{Network._fields[k]: (network[k] - change).astype(np.float32)})
    return network


def score_with(network: Network):
    """A column function that gives the probability of label 1 for every whole text; null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        found = [probabilities(texts, network) for texts in text_chunks(text, BATCH_BYTES)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score


def quality_score(documents: DataFrame, labels: DataFrame, training_rows: int = 3000) -> Column:
    """The chance that a text is of good quality, learned from ``labels(doc_id, quality)``.

    At most ``training_rows`` labelled documents are learned from, none of them held out.
    The result is a column over ``text`` and can be used on any documents.
    """
    return score_with(train(labelled_sample(documents, labels, "quality", training_rows)))("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every one of ``documents``; 0.7 or more counts as good."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_score(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
