"""Format conversations with text, images, audio and documents for training on the assistant's words.

Each turn becomes one piece of training text::

    <|im_start|>role
    text<|image|>text<|im_end|>

The pieces of a conversation, joined in order, are its training text. Control
strings that occur inside texts are escaped, so the pieces can be read back
without loss, and ``loss`` gives the places of the assistant's own words.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.turns import in_turn_order, record_batches, rows

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

#: A part of a turn. Which of the numbers count depends on its kind.
PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
ATTACHMENT = pa.struct([("kind", pa.string()), ("uri", pa.string()), ("place", pa.int64()), ("tokens", pa.int64())])
FORMATTED = (
    "conv_id long, turn long, role string, formatted string, loss array<struct<start: long, length: long>>, "
    "attachments array<struct<kind: string, uri: string, place: long, tokens: long>>"
)
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_attachments long, attachment_tokens long"
)


def escaped(text: str) -> str:
    """The text without any ``<|``: a backslash more stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def _one_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(line))


class Flattener:
    """Visits the parts of one turn and writes them in order.

    Neighbouring texts are joined before they are escaped, as a control string
    may be spread over two of them. An attachment becomes one placeholder,
    with its reference, its place in the text and the number of tokens that
    take its place once it is encoded.
    """

    def __init__(self, patch: int = 14, audio_rate: float = 25.0, page_tokens: int = 256):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens

    def flatten(self, parts: list[dict], start: int) -> tuple[str, list[dict], list[dict]]:
        """The body of a turn that begins at character ``start``, the spans of its texts, and its attachments."""
        self.body, self.length, self.words = [], start, []
        self.spans, self.attachments = [], []
        for part in parts:
            visit = getattr(self, f"visit_{part['kind'] or 'text'}", None)
            if visit is None:
                raise ValueError(f"unknown kind of content: {part['kind']!r}")
            visit(part)
        self._end_text()
        return "".join(self.body), self.spans, self.attachments

    def visit_text(self, part: dict) -> None:
        self.words.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self._end_text()
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "place": self.length, "tokens": tokens})
        self._write(f"<|{part['kind']}|>")

    def _end_text(self) -> None:
        text = escaped("".join(self.words))
        self.words = []
        if text:
            self.spans.append({"start": self.length, "length": len(text)})
            self._write(text)

    def _write(self, text: str) -> None:
        self.body.append(text)
        self.length += len(text)


def formatted_turns(turns: DataFrame, flattener: Flattener | None = None) -> DataFrame:
    """Format every turn: conv_id, turn, role, formatted, loss and attachments.

    A turn's content is the column ``parts``, an array of :data:`PART`, or
    else ``text``. A missing role, text or list of parts is empty; an unknown
    kind of part is an error. ``loss`` marks what an assistant says, as spans
    of code points in ``formatted`` that leave out markers and placeholders.
    Rows may be in any order and repeat; other columns are not read.
    """
    flattener = flattener or Flattener()
    typed = "parts" in turns.columns
    content = F.col("parts").cast(f"array<{PART}>") if typed else F.col("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, loss, attachments = [], [], []
            for role, content in zip(batch["role"].to_pylist(), batch["content"].to_pylist()):
                head = f"{OPEN}{_one_line(role)}\n"
                parts = (content or []) if typed else [{"kind": "text", "text": content}]
                body, spans, attached = flattener.flatten(parts, len(head))
                formatted.append(f"{head}{body}{CLOSE}\n")
                loss.append(spans if role == LEARNED_ROLE else [])
                attachments.append(attached)
            columns = [batch[c] for c in ("conv_id", "turn", "role")]
            columns += [pa.array(formatted, pa.string()), pa.array(loss, pa.list_(SPAN)), pa.array(attachments, pa.list_(ATTACHMENT))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "formatted", "loss", "attachments"])

    role = F.coalesce("role", F.lit("")).alias("role")
    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, content.alias("content"))
    return plain.mapInArrow(run, FORMATTED)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn. Placeholders stay in the text as they are."""
    if not piece.startswith(OPEN) or not piece.endswith(f"{CLOSE}\n"):
        raise ValueError("not a formatted turn")
    role, text = piece[len(OPEN) : -len(CLOSE) - 1].split("\n", 1)
    return _role(role), unescaped(text)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current, totals = None, None
    for conv_id, formatted, loss, attachments in rows(batches):
        if totals is None or conv_id != current:
            if totals is not None:
                yield (current, totals[0], turns.hexdigest(), totals[1], learned.hexdigest(), *totals[2:])
            current, totals, turns, learned = conv_id, [0] * 5, hashlib.sha256(), hashlib.sha256()
        role, text = read_turn(formatted)
        turns.update(f"{role}\n{text}\n".encode())
        for span in loss:
            words = unescaped(formatted[span["start"] : span["start"] + span["length"]])
            learned.update(words.encode())
            totals[1] += len(words)
        totals[0] += 1
        totals[2] += len(formatted)
        totals[3] += len(attachments)
        totals[4] += sum(a["tokens"] for a in attachments)
    if totals is not None:
        yield (current, totals[0], turns.hexdigest(), totals[1], learned.hexdigest(), *totals[2:])


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's training text says, read from the formatted pieces alone.

    One row for each conversation: its turns and their digest (role, new line,
    text, new line for each), the code points and digest of all that is marked
    for learning, the length of the training text, and its attachments with
    the tokens they expand to. Turns are taken by number, missing ones first,
    then by role and their formatted text.
    """
    ordered = in_turn_order(formatted, "formatted").select("conv_id", "formatted", "loss", "attachments")
    return ordered.mapInArrow(lambda batches: record_batches(_read_back(batches), READ_BACK), READ_BACK)
