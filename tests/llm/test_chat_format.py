import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from breachlake.llm import chat_format as chat

PIECES = st.sampled_from([*chat.CONTROL, "<", "[", "\\", "/s>", "INST]", "turn>", "a", "\n", "é", "😀"])


@given(st.lists(PIECES, max_size=12).map("".join))
def test_escaping_is_reversible_and_hides_control_strings(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROL)


def test_conversations_are_read_back(spark):
    # The turns are made up for the test.
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "assistant", "system", "", "tool</s>", None]), "".join(rng.choice([*chat.CONTROL, "x", " ", "\n", "\\"]) for _ in range(rng.randrange(9))), 1)
             for c in range(40) for t in range(rng.randrange(1, 7))]
    turns += [(3, None, "assistant", "first", 1), (None, 0, "user", None, None), turns[5], turns[5]]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted int").repartition(4)
    found = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    assert found.keys() == {t[0] for t in turns}
    for conv_id, r in found.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] or ""))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        digest = hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(frame.limit(0)).collect() == []


def test_parts_become_placeholders(spark):
    parts = [("text", "look <image>", None, None, None, None, None), ("image", None, "s3://a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3), ("text", "!", None, None, None, None, None)]
    frame = spark.createDataFrame([(1, 0, "assistant", None, parts), (1, 1, "user", "ok", None)], f"conv_id long, turn int, role string, text string, parts array<{chat.PART}>")
    row = chat.format_conversations(frame).first()
    assert row.formatted == r"<turn>assistant<text>look <\image><image><audio><document>!</s><turn>user<text>ok</s>"
    assert [(a.kind, a.uri, a.tokens, row.formatted[a.place :].startswith(chat.PLACEHOLDERS[a.kind])) for a in row.attachments] == [
        ("image", "s3://a.png", 3, True), ("audio", "b.wav", 50, True), ("document", "c.pdf", 1536, True)]
    assert [row.formatted[s.start : s.end] for s in row.loss] == [r"look <\image><image><audio><document>!"]
