"""Chat template: typed content parts, a visitor that renders them, and a parser for the formatted turns.

A turn is ``<s>role[INST]content[/INST]`` or ``<s>assistant[ANSWER]content</s>``. Attachments render as placeholders
such as ``[IMAGE]``. Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of each control string. This prevents control string injection and is fully reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

ASSISTANT = "assistant"
TURN_START = "<s>"
PROMPT_MARKS = ("[INST]", "[/INST]")
ANSWER_MARKS = ("[ANSWER]", "</s>")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
CONTROL_STRINGS = (TURN_START, *PROMPT_MARKS, *ANSWER_MARKS, *PLACEHOLDERS.values())

_NEEDS_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_TURN_MARK = re.compile(
    "|".join(map(re.escape, (TURN_START, *PROMPT_MARKS, *ANSWER_MARKS)))
)


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs. Attachments remain as placeholders."""
    fields = _TURN_MARK.split(formatted_text)
    return zip(map(unescape, fields[1::3]), map(unescape, fields[2::3]), strict=True)


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def typed_parts(content: Sequence[dict | None] | None) -> Iterator[Part]:
    """Yield a turn's typed parts. Adjacent texts are merged so that control strings split across them get escaped."""
    for part_type, parts in groupby(map(_typed, filter(None, content or ())), key=type):
        yield from (
            [Text("".join(part.text for part in parts))] if part_type is Text else parts
        )


def _typed(part: dict) -> Part:
    part_type, uri = part.get("type"), part.get("uri")
    if part_type == "image":
        return Image(uri, part.get("width"), part.get("height"))
    if part_type == "audio":
        return Audio(uri, part.get("seconds"))
    if part_type == "document" or (part_type != "text" and uri is not None):
        return Document(uri, part.get("pages"))
    return Text(part.get("text") or "")


def estimate_tokens(text: str, bytes_per_token: float = 4.0) -> int:
    return math.ceil(len(text.encode()) / bytes_per_token)


@dataclass(frozen=True)
class TokenEstimator:
    """Settings for estimating the token count of each content part. Missing or invalid sizes fall back to defaults.

    For exact counts, have ``text_tokens`` call the model's tokenizer. It receives each role and text after escaping.
    """

    text_tokens: Callable[[str], int] = estimate_tokens
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    usual_image_pixels: int = 448
    usual_audio_seconds: float = 30.0


class Transcript:
    """Visitor that renders turns with the chat template. Positions are code point offsets into the formatted text."""

    def __init__(self, costs: TokenEstimator):
        self.costs = costs
        self.length = 0
        self.expanded_tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[int, str, str | None, int]] = []
        self._written: list[str] = []
        self._is_answer = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterator[Part]) -> None:
        self._is_answer = role == ASSISTANT
        start_marker, end_marker = ANSWER_MARKS if self._is_answer else PROMPT_MARKS
        self._write(TURN_START)
        self._write_text(role)
        self._write(start_marker)
        for part in parts:
            part.accept(self)
        self._write(end_marker)

    def visit_text(self, part: Text) -> None:
        start = self.length
        self._write_text(part.text)
        if self._is_answer and part.text:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: Image) -> None:
        dims = (
            _size_or_default(dim, self.costs.usual_image_pixels)
            for dim in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(dim / self.costs.image_patch_pixels) for dim in dims),
        )

    def visit_audio(self, part: Audio) -> None:
        seconds = _size_or_default(part.seconds, self.costs.usual_audio_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.costs.audio_tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages, 1) * self.costs.tokens_per_page,
        )

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append((self.length, part_type, uri, n_tokens))
        self._write(PLACEHOLDERS[part_type], n_tokens)

    def _write_text(self, text: str) -> None:
        escaped = escape(text)
        self._write(escaped, self.costs.text_tokens(escaped))

    def _write(self, text: str, n_tokens: int = 1) -> None:
        self._written.append(text)
        self.length += len(text)
        self.expanded_tokens += n_tokens


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 2**31 else default
