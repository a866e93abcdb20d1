"""Chat turns as training text, with placeholders for images, audio and documents.

A turn reads ``<|turn|>role<|text|>content<|end|>``. Strings that could be
taken for control marks, of this template or of other common ones, are broken
up inside roles and contents by a backslash, which ``unescape`` takes out.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: First characters of control marks: <| ... |>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])", re.IGNORECASE)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document|attachment)\|>")
#: Pixels along each side of the image block that takes one token; tokens per second of audio and per page.
IMAGE_BLOCK, AUDIO_SECOND, DOCUMENT_PAGE = 28, 25, 512
LEARNED_ROLE = "assistant"

PARTS = "array<struct<kind:string,text:string,ref:string,size:array<double>>>"
PART_FIELDS = re.compile(r"array<struct<kind:\w+,text:\w+,ref:\w+,size:array<\w+>>>$")
FORMATTED = (
    "conv_id long, turn long, role string, formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<kind:string,ref:string,at:int,tokens:long>>"
)
LOSS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
ATTACHMENTS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))


def escape(text: str) -> str:
    """Break up control marks; undone by ``unescape`` for every text."""
    return CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class PartVisitor:
    """Writes the parts of one turn in order, and notes where text and attachments stand.

    Texts that follow one another are written as one, so that no control mark arises where they meet.
    A part's kind names the method that writes it. Sizes are (width, height)
    in pixels, (seconds,) or (pages,); a missing size counts as one block, second or page.
    """

    def __init__(self, role: str):
        self.written = f"{TURN}{escape(role)}{TEXT}"
        self.waiting: list[str] = []
        self.texts: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kinds = {"text": self.text, "image": self.image, "audio": self.audio, "document": self.document}
        kinds.get(part["kind"], self.other)(part)

    def text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def finish(self) -> None:
        self._write_texts()
        self.written += END

    def _write_texts(self) -> None:
        if self.waiting:
            start = len(self.written)
            self.written += escape("".join(self.waiting))
            self.texts.append({"start": start, "end": len(self.written)})
            self.waiting.clear()

    def image(self, part: dict) -> None:
        width, height = [*(part["size"] or []), 1, 1][:2]
        self._attach("image", part, math.ceil(width / IMAGE_BLOCK) * math.ceil(height / IMAGE_BLOCK))

    def audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["size"] or [1])[0] * AUDIO_SECOND))

    def document(self, part: dict) -> None:
        self._attach("document", part, math.ceil((part["size"] or [1])[0]) * DOCUMENT_PAGE)

    def other(self, part: dict) -> None:
        self._attach("attachment", part, 1)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._write_texts()
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": len(self.written), "tokens": tokens})
        self.written += f"<|{kind}|>"


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn of ``turns`` (conv_id, turn, role, and text or parts).

    ``parts`` has the fields of ``PARTS``; without such a column, or where it is null, the turn has its text
    as the only part. Returns one row per turn: conv_id, turn, role, formatted, loss (start and
    end of the texts to learn, those of assistants, in characters of
    formatted) and attachments (kind, ref, where the placeholder stands, and the tokens that
    it expands to). A conversation is its turns' texts joined in order. Null
    roles and texts are empty; repeated rows are each formatted.
    """
    has_parts = "parts" in turns.columns and PART_FIELDS.match(turns.schema["parts"].dataType.simpleString())
    parts = F.col("parts").cast(PARTS) if has_parts else F.lit(None).cast(PARTS)
    text = F.col("text") if "text" in turns.columns else F.lit(None).cast("string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visitors = []
            for role, text, parts in zip(batch["role"], batch["text"], batch["parts"]):
                visitor = PartVisitor(role.as_py() or "")
                for part in parts.as_py() if parts.is_valid else [{"kind": "text", "text": text.as_py()}]:
                    visitor.visit(part)
                visitor.finish()
                visitors.append(visitor)
            loss = [v.texts if role == LEARNED_ROLE else [] for v, role in zip(visitors, batch["role"].to_pylist())]
            columns = [pa.array([v.written for v in visitors], pa.string()), pa.array(loss, LOSS_TYPE), pa.array([v.attachments for v in visitors], ATTACHMENTS_TYPE)]
            yield pa.record_batch([batch["conv_id"], batch["turn"], batch["role"], *columns], ["conv_id", "turn", "role", "formatted", "loss", "attachments"])

    selected = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", text.alias("text"), parts.alias("parts"))
    return selected.mapInArrow(run, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, _, content = formatted.removeprefix(TURN).removesuffix(END).partition(TEXT)
    return unescape(role), unescape(PLACEHOLDER.sub("", content))


class _Digest:
    """Running digests of one conversation; its turns need not be in memory together."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        role, text = read_turn(formatted)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += 1
        self.chars += len(formatted)
        for span in loss:
            learned = unescape(formatted[span["start"] : span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline of each turn),
    loss_chars and loss_sha256 (of all text to learn) and formatted_chars. Turns are
    taken in order of turn, then of role and formatted text; null turns come first. A task reads its
    conversations turn by turn and holds only their running digests.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(batch["conv_id"].to_pylist(), batch["formatted"], batch["loss"]):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text.as_py(), loss.as_py())
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    ordered = formatted.select("conv_id", "turn", "role", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
