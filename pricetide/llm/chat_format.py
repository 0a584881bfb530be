"""Conversations as training text, with images, audio and documents as placeholders.

A message is a list of typed parts. A visitor flattens them in order: text goes into the
message, any other part leaves a placeholder, a reference to its file and the number of
tokens that the model will put in its place. Turns are marked with control strings.
Where a text holds the beginning of one itself, a backslash keeps the two apart, and
reading the result back removes it again.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMATTED = ("conv_id long, piece int, text string, loss array<struct<begin: int, end: int>>, "
             "attachments array<struct<position: int, kind: string, uri: string, n_tokens: long>>")
READ = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "n_attachments long, attachment_tokens long")
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
LEARNT_ROLE = "assistant"
# What an attachment costs: an image per square of so many pixels, a document per page.
PATCH_PIXELS = 28
TOKENS_A_SECOND = 25
TOKENS_A_PAGE = 1024
# A conversation longer than this is cut between two turns and goes on in another row.
PIECE_CHARS = 1_000_000


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, and one backslash more if it has some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartVisitor:
    """Writes turns one after the other into one text and notes what lies where."""

    def __init__(self):
        self.text: list[str] = []
        self.length = 0
        self.loss: list[tuple[int, int]] = []
        self.attachments: list[tuple[int, str, str | None, int]] = []

    def visit_turn(self, role: str | None, parts) -> None:
        self.learnt, self.spoken = role == LEARNT_ROLE, ""
        self._write(TURN + escape(role or "") + SAYS)
        for part in parts if parts is not None else ():
            getattr(self, f"visit_{part['kind']}", self.visit_other)(part)
        self._finish_text()
        self._write(END)

    def visit_text(self, part: dict) -> None:
        # Texts that touch are escaped together: a control string could begin in one and end in the next.
        self.spoken += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / PATCH_PIXELS) for side in ("width", "height"))
        self._attach(part, "image", max(1, across * down))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, "audio", max(1, math.ceil((part["seconds"] or 0) * TOKENS_A_SECOND)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, "document", TOKENS_A_PAGE * max(1, part["pages"] or 0))

    def visit_other(self, part: dict) -> None:
        self._attach(part, "file", 0)

    def _attach(self, part: dict, kind: str, n_tokens: int) -> None:
        self._finish_text()
        self.attachments.append((self.length, kind, part["uri"], n_tokens))
        self._write(f"<|{kind}|>")

    def _finish_text(self) -> None:
        begin = self.length
        self._write(escape(self.spoken))
        self.spoken = ""
        if self.learnt and self.length > begin:
            self.loss.append((begin, self.length))

    def _write(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)


def _format(parts: Iterator[pd.DataFrame], piece_chars: int) -> Iterator[pd.DataFrame]:
    """Turns in order become pieces of text; one that is still open goes on with the next batch."""
    conv_id, piece, visitor = None, 0, None
    rows: list[tuple] = []

    def close() -> None:
        if visitor is not None:
            rows.append((conv_id, piece, "".join(visitor.text), visitor.loss, visitor.attachments))

    def flush() -> pd.DataFrame:
        done = pd.DataFrame(rows, columns=["conv_id", "piece", "text", "loss", "attachments"])
        rows.clear()
        return done.astype({"conv_id": "Int64"})

    for part in parts:
        ids = part["conv_id"].astype("Int64")
        for key, null, role, content in zip(ids.fillna(0), ids.isna(), part["role"], part["parts"]):
            key = None if null else int(key)
            if visitor is None or key != conv_id:
                close()
                conv_id, piece, visitor = key, 0, PartVisitor()
            elif visitor.length >= piece_chars:
                close()
                piece, visitor = piece + 1, PartVisitor()
            visitor.visit_turn(role, content)
        yield flush()
    close()
    if rows:
        yield flush()


def text_part(text: str) -> Column:
    """The column ``text`` as a message of one typed part, as :func:`format_conversations` takes it."""
    absent = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in absent.items())))


def format_conversations(turns: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Every conversation of ``turns`` (``conv_id, turn, role, parts``) as training text.

    ``parts`` holds the parts of a message in order, each with its ``kind`` (text, image,
    audio or document) and what is known of it: ``text``, ``uri``, ``width`` and ``height``
    in pixels, ``seconds``, ``pages``. Returns ``conv_id, piece, text, loss, attachments``.
    ``loss`` lists the stretches of ``text`` that a model learns to say: what the assistant
    said, without markers and placeholders. ``attachments`` lists each placeholder's
    ``position``, the file behind it and the tokens it stands for.

    Turns are ordered by ``turn``, null first, then by role and parts, so repeated rows and
    equal turns have a fixed order. Rows without a ``conv_id`` form one conversation. Null
    roles, texts and parts count as empty, other kinds as a file of no tokens. Conversations
    of over ``piece_chars`` characters continue in further pieces. The pieces of a conversation
    lie in one partition, in order.
    """
    ordered = turns.select("conv_id", "turn", "role", "parts").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "parts")
    return ordered.select("conv_id", "role", "parts").mapInPandas(
        partial(_format, piece_chars=piece_chars), FORMATTED)


class ConversationReader:
    """Sums up one conversation from its formatted pieces."""

    TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.n_attachments = self.tokens = 0

    def read(self, text: str, loss, attachments) -> None:
        for role, said in self.TURNS.findall(text):
            self.turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            self.n_turns += 1
        for stretch in loss:
            learnt = unescape(text[stretch["begin"]:stretch["end"]])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.chars += len(text)
        self.n_attachments += len(attachments)
        self.tokens += sum(a["n_tokens"] for a in attachments)

    def summary(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.n_attachments, self.tokens)


def _read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reader, names = None, [field.split()[0] for field in READ.split(", ")]

    def summaries(found: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=names).astype({"conv_id": "Int64"})

    for part in parts:
        done = []
        ids = part["conv_id"].astype("Int64")
        for key, null, piece, text, loss, attachments in zip(
                ids.fillna(0), ids.isna(), part["piece"], part["text"], part["loss"], part["attachments"]):
            if piece == 0:
                if reader is not None:
                    done.append(reader.summary())
                reader = ConversationReader(None if null else int(key))
            reader.read(text, loss, attachments)
        yield summaries(done)
    if reader is not None:
        yield summaries([reader.summary()])


def read_back(formatted: DataFrame) -> DataFrame:
    """What the result of :func:`format_conversations` says, one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of each turn, each followed by a
    line feed), ``loss_chars`` and ``loss_sha256`` (the text to learn, without escapes),
    ``formatted_chars, n_attachments`` and ``attachment_tokens``. Comparing the digests with
    those of the source shows that nothing was lost. The pieces of a conversation must lie in
    one partition, in order, as :func:`format_conversations` returns them.
    """
    return formatted.mapInPandas(_read, READ)
