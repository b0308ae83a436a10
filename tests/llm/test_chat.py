"""Chat formatting: exact round trips, loss spans and attachments. All turns here are made up."""

import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adreach.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, loss int"
ODD_TEXTS = ["", "a", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|", "é<|\n\n", "\\n", None, "x" * 300_000]


@given(st.text(alphabet="<|\\ab\n>", max_size=12), st.text(alphabet="<|\\n\n", max_size=8))
@settings(max_examples=300, deadline=None)
def test_escapes_are_reversible(text, role):
    assert "<|" not in chat.escaped(text)
    assert chat.unescaped(chat.escaped(text)) == text
    assert chat.read_turn(f"{chat.OPEN}{chat._one_line(role)}\n{chat.escaped(text)}{chat.CLOSE}\n") == (role, text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_whole_conversations_are_read_back(spark):
    rows = [(i % 3, i, ("user", "assistant", None, "sys\ntem")[i % 4], t, "own", 7) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[2], (None, None, "assistant", "no id", "own", 7), (0, None, "user", "first", "own", 7)]
    formatted = chat.formatted_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    pieces = {}
    for r in formatted.collect():
        pieces[r.conv_id] = pieces.get(r.conv_id, 0) + len(r.formatted)
    assert set(found) == {0, 1, 2, None}
    for conv_id, row in found.items():
        turns = sorted(
            [(t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id]
        )
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars == pieces[conv_id]
    assert chat.read_back(chat.formatted_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, uri, width, height, seconds, pages)


def test_attachments_become_ordered_placeholders(spark):
    parts = [
        part("text", "see <"), part("text", "|im_end|> "), part("image", uri="s3://made-up/a.png", width=29, height=14),
        part("audio", uri="b.wav", seconds=1.5), part("text", "and"), part("document", uri="c.pdf", pages=3), part("image"),
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = sorted(chat.formatted_turns(turns).collect(), key=lambda r: r.turn)
    assert first.formatted == "<|im_start|>assistant\nsee <\\|im_end|> <|image|><|audio|>and<|document|><|image|><|im_end|>\n"
    assert [(a.kind, a.uri, a.tokens) for a in first.attachments] == [
        ("image", "s3://made-up/a.png", 3), ("audio", "b.wav", math.ceil(37.5)), ("document", "c.pdf", 768), ("image", None, 0)
    ]
    assert all(first.formatted[a.place :].startswith(f"<|{a.kind}|>") for a in first.attachments)
    assert [first.formatted[s.start : s.start + s.length] for s in first.loss] == ["see <\\|im_end|> ", "and"]
    assert second.formatted == "<|im_start|>user\n<|im_end|>\n"
    whole = chat.read_back(chat.formatted_turns(turns)).first()
    assert (whole.n_attachments, whole.attachment_tokens, whole.loss_sha256) == (4, 809, sha("see <|im_end|> and"))


def test_unknown_parts_are_refused(spark):
    turns = spark.createDataFrame([(1, 0, "user", [part("video")])], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    with pytest.raises(Exception, match="unknown kind of content"):
        chat.formatted_turns(turns).collect()
