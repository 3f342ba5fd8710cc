"""Chat conversations as training strings, with typed content parts and a loss mask.

A turn is plain text or a list of typed parts. A visitor flattens the parts in order: text
stays text, and each image, audio or document becomes a placeholder, recorded with its
reference and the number of tokens that it will expand to. The template marks turns with
control strings; the same strings inside a text are escaped, so they have no effect there
and the conversation can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A turn is TURN, its role, TEXT, its text, END.
TURN, TEXT, END = "<turn>", "<text>", "</s>"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
#: Strings that a tokenizer may treat as control tokens; inside texts a backslash keeps them apart.
CONTROL = (TURN, TEXT, END, "<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", *PLACEHOLDERS.values())

_TAILS = "|".join(re.escape(c[1:]) for c in sorted(CONTROL))
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURNS = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2", text)


class Expansion(NamedTuple):
    """How many tokens attachments take: an image by patches, audio by second, a document by page."""

    patch_pixels: int = 28
    audio_second: float = 25.0
    document_page: int = 512


PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("place", pa.int64()), ("tokens", pa.int64())]))


class PartVisitor:
    """Flattens the parts of a turn into escaped text, noting attachments with their place in it."""

    def __init__(self, expansion: Expansion):
        self.expansion = expansion
        self.text: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        side = self.expansion.patch_pixels
        self._attach(part, -(-(part["width"] or 0) // side) * -(-(part["height"] or 0) // side))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, round((part["seconds"] or 0) * self.expansion.audio_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.expansion.document_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "place": self.length, "tokens": max(1, tokens)})
        self._add(PLACEHOLDERS[part["kind"]])

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)


FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("attachments", ATTACHMENTS),
])


def _format(expansion: Expansion, learned_role: str):
    def finish(conv_id: int | None, turns: list[tuple]) -> pa.RecordBatch:
        written, length, loss, attachments = [], 0, [], []
        for role, text, parts in turns:
            visitor = PartVisitor(expansion)
            for part in parts if parts is not None else [{"kind": "text", "text": text}]:
                visitor.visit(part)
            head = f"{TURN}{escape(role or '')}{TEXT}"
            start = length + len(head)
            attachments += [a | {"place": start + a["place"]} for a in visitor.attachments]
            if role == learned_role:
                loss.append({"start": start, "end": start + visitor.length})
            written += [head, *visitor.text, END]
            length = start + visitor.length + len(END)
        return pa.RecordBatch.from_pylist([{"conv_id": conv_id, "formatted": "".join(written), "loss": loss, "attachments": attachments}], FORMATTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, turns = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "parts"))):
                if turns and conv_id != open_id:
                    yield finish(open_id, turns)
                    turns = []
                open_id = conv_id
                turns.append(turn)
        if turns:
            yield finish(open_id, turns)

    return run


def format_conversations(turns: DataFrame, expansion: Expansion = Expansion(), learned_role: str = "assistant") -> DataFrame:
    """One training string per conversation of ``turns(conv_id, turn, role, text[, parts])``.

    Returns ``conv_id``, ``formatted``, ``loss`` (the spans of ``formatted`` that hold the
    texts of ``learned_role``) and ``attachments`` (kind, uri, place of the placeholder,
    expanded tokens); places are in code points. ``parts``, an array of the struct ``PART``,
    replaces ``text`` where it is not null. Turns go by number, a missing one first, and
    equal numbers by role and text; repeated rows are repeated turns. Null texts and roles
    count as empty, and turns without a ``conv_id`` are one conversation. A task holds one
    conversation at a time, since a conversation is one training string.
    """
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", F.lit(None).cast(f"array<{PART}>"))
    ordered = turns.select("conv_id", "turn", "role", "text", "parts").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    attachments = "array<struct<kind:string,uri:string,place:long,tokens:long>>"
    return ordered.mapInArrow(_format(expansion, learned_role), f"conv_id long, formatted string, loss array<struct<start:long,end:long>>, attachments {attachments}")


_TURN_TYPE = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


@F.arrow_udf(_TURN_TYPE)
def read_turns(formatted: pa.Array) -> pa.Array:
    """The turns of a formatted conversation: role and text, unescaped; attachments stay placeholders."""
    turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURNS.findall(f or "")] for f in formatted.to_pylist()]
    return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


@F.arrow_udf(T.StringType())
def read_loss(formatted: pa.Array, loss: pa.Array) -> pa.Array:
    """All text under the loss mask, unescaped, with nothing in between."""
    return pa.array(["".join(unescape(f[s["start"] : s["end"]]) for s in spans) for f, spans in zip(formatted.to_pylist(), loss.to_pylist())], pa.string())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read: turns, text to learn, and length."""
    formatted = format_conversations(turns).select("conv_id", "formatted", read_turns("formatted").alias("turns"), read_loss("formatted", "loss").alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
