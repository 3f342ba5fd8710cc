"""Fingerprints of documents that show whether, how much and where two texts differ.

A fingerprint is a Merkle tree written as text. Its leaves are pieces of about a dozen bytes. Lines
of the text are paragraphs, which form sections, and each of them has a hash over the
hashes below it. The root covers the sections::

    root|section:paragraph piece piece.paragraph piece/section:paragraph piece

Pieces and sections end where their own content says so, not after a fixed length, so an
edit changes the leaves around it and none further on. Texts are equal if their roots
are; below different roots, only the branches with different hashes need to be followed.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.words import BYTE_CODES, U64, Texts, hash_runs, text_chunks

#: A piece ends after one character in so many, and a section after one paragraph in so many. Powers of two.
PIECE_CHARACTERS, SECTION_PARAGRAPHS = 8, 8
#: Bytes that decide whether a piece ends after them; no piece ends before so many bytes of a line.
CONTEXT = 5
#: Characters that a hash takes in a fingerprint.
HASH = 4


def piece_ends(texts: Texts) -> np.ndarray:
    """Whether a piece ends after each byte: by the bytes before it, at line ends and at the end of a text.

    It never ends within a character, nor within three bytes of where another could have
    ended, so repetitive texts don't fall into ever shorter pieces.
    """
    data, offsets = texts.data, texts.offsets
    codes = BYTE_CODES[data]
    context = codes.copy()
    for back in range(1, CONTEXT):
        context[back:] += codes[:-back] * BYTE_CODES[back]
    could_end = context >> U64(32) < U64((1 << 32) // PIECE_CHARACTERS)
    could_end[:-1] &= data[1:] & 0xC0 != 0x80
    first = offsets[:-1, None] + np.arange(CONTEXT - 1)
    could_end[first[first < offsets[1:, None]]] = False
    line_end = data == ord("\n")
    for back in range(1, CONTEXT):
        could_end[back:] &= ~line_end[:-back]
    ends = could_end.copy()
    for back in range(1, 4):
        ends[back:] &= ~could_end[:-back]
    ends |= line_end
    ends[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    return ends


def _written(hashes: np.ndarray) -> str:
    """The first 24 bits of each hash as ``HASH`` characters."""
    return base64.b64encode((hashes >> U64(40)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes(), b"-_").decode()


def _branches(last: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branches that end with the marked nodes: where each starts and ends among the nodes, and its hash."""
    end = np.flatnonzero(last) + 1
    start = np.concatenate((np.zeros(min(1, len(end)), np.int64), end[:-1]))
    return start, end, hash_runs(hashes, start, end)


def fingerprints_of(texts: Texts) -> Iterator[str]:
    """The fingerprint of each text."""
    if not len(texts.data):
        yield from [f"{hashlib.sha256().hexdigest()[:32]}|"] * texts.count
        return
    text_end = np.zeros(len(texts.data), bool)
    text_end[texts.offsets[1:][texts.offsets[1:] > texts.offsets[:-1]] - 1] = True
    _, piece_end, pieces = _branches(piece_ends(texts), BYTE_CODES[texts.data])
    ends_text = text_end[piece_end - 1]
    first_piece, last_piece, paragraphs = _branches(ends_text | (texts.data[piece_end - 1] == ord("\n")), pieces)
    ends_text = ends_text[last_piece - 1]
    first_paragraph, last_paragraph, sections = _branches(ends_text | (paragraphs % U64(SECTION_PARAGRAPHS) == 0), paragraphs)
    leaves, inner, outer = (_written(h) for h in (pieces, paragraphs, sections))
    written = [inner[HASH * k : HASH * k + HASH] + leaves[HASH * a : HASH * b] for k, (a, b) in enumerate(zip(first_piece.tolist(), last_piece.tolist()))]
    written = [outer[HASH * k : HASH * k + HASH] + ":" + ".".join(written[a:b]) for k, (a, b) in enumerate(zip(first_paragraph.tolist(), last_paragraph.tolist()))]
    section_end = piece_end[last_piece[last_paragraph - 1] - 1]
    for first, last in pairwise(np.searchsorted(section_end, texts.offsets, side="right").tolist()):
        yield f"{hashlib.sha256(sections[first:last].tobytes()).hexdigest()[:32]}|{'/'.join(written[first:last])}"


@F.arrow_udf(T.StringType())
def _fingerprint(column: pa.Array) -> pa.Array:
    return pa.array([f for texts in text_chunks(column) for f in fingerprints_of(texts)], pa.string())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of every whole text; a null text has that of an empty one."""
    return _fingerprint(text)


def _sections(tree: str) -> dict[str, list[str]]:
    """The paragraphs of each section, by the section's place and hash."""
    sections = (s.partition(":") for s in tree.partition("|")[2].split("/") if s)
    return {f"{place}:{name}": paragraphs.split(".") for place, (name, _, paragraphs) in enumerate(sections)}


def _leaves(tree: str) -> list[str]:
    leaves = "".join(p[HASH:] for paragraphs in _sections(tree).values() for p in paragraphs)
    return [leaves[i : i + HASH] for i in range(0, len(leaves), HASH)]


@F.arrow_udf(T.DoubleType())
def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        if a is None or b is None:
            found.append(None)
        elif a[:32] == b[:32]:
            found.append(1.0)
        else:
            a, b = _leaves(a), _leaves(b)
            found.append(2 * (Counter(a) & Counter(b)).total() / max(1, len(a) + len(b)))
    return pa.array(found, pa.float64())


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of pieces that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones.

    Null if either fingerprint is.
    """
    return _likeness(one, other)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("section", T.IntegerType()), T.StructField("paragraph", T.IntegerType())])))
def _changed_paragraphs(old: pa.Array, new: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(old.to_pylist(), new.to_pylist()):
        places = [] if a is not None and b is not None else None
        if places is not None and a[:32] != b[:32]:
            old_sections = _sections(a)
            kept, known = {s.partition(":")[2] for s in old_sections}, {p[:HASH] for s in old_sections.values() for p in s}
            for i, (section, paragraphs) in enumerate(_sections(b).items()):
                if section.partition(":")[2] not in kept:
                    places += [{"section": i, "paragraph": k} for k, p in enumerate(paragraphs) if p[:HASH] not in known]
        found.append(places)
    return pa.array(found, pa.list_(pa.struct([("section", pa.int32()), ("paragraph", pa.int32())])))


def changed_paragraphs(old: Column | str, new: Column | str) -> Column:
    """Where the text of ``new`` has paragraphs that ``old`` lacks, from two fingerprints.

    Branches that both trees have are not followed. Removed or moved paragraphs leave no
    place in the new text. Null if either fingerprint is.
    """
    return _changed_paragraphs(old, new)
