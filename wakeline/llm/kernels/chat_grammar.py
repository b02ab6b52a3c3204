r"""A chat template grammar, with a parser that validates all rendered output.

    conversation = { opening, role, separator, text, closing, "\n" }

Roles and texts cannot contain the opening or closing delimiter, and roles cannot contain the separator. In both,
``\u{hex}`` is the escape sequence for the character with that code point.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]{1,6})\}")

Turn = tuple[str, str]


class ParsedTurn(NamedTuple):
    """An unescaped turn and the span of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def unescape(content: str) -> str:
    """Replace escape sequences with the characters they represent."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(min(int(match[1], 16), sys.maxunicode)), content
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if not (self.opening and self.separator and self.closing):
            raise ValueError("Control strings must not be empty")

    def parse(self, rendered: str) -> list[ParsedTurn] | None:
        """Parse text into turns in one pass without backtracking. Return ``None`` if it is malformed."""
        prefix, *frames = rendered.split(self.opening)
        turns, offset = [], 0
        for frame in frames:
            body, closing, suffix = frame.partition(self.closing)
            role, separator, text = body.partition(self.separator)
            if not (closing and separator and suffix == "\n"):
                return None
            end = offset + len(self.opening) + len(body)
            turns.append(
                ParsedTurn(unescape(role), unescape(text), end - len(text), end)
            )
            offset += len(self.opening) + len(frame)
        return None if prefix else turns

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render turns as text that round-trips exactly, and return the text with its parsed turns.

        Turns are first rendered unescaped. Until the full text round-trips, turns that fail to round-trip
        individually are retried with more escaping.
        """
        attempts = [self._attempts(*turn) for turn in turns]
        frames = [next(attempt) for attempt in attempts]
        while not _turns_match(parsed := self.parse("".join(frames)), turns):
            conflicts = [
                i
                for i, turn in enumerate(turns)
                if not _turns_match(self.parse(frames[i]), [turn])
            ]
            for i in conflicts or range(len(turns)):
                frames[i] = next(attempts[i])
        return "".join(frames), parsed

    def _attempts(self, role: str, text: str) -> Iterator[str]:
        """Yield a turn with increasing escaping: none, control strings, backslashes too, then every character."""
        yield self._frame(role, text)
        text_pattern = f"{re.escape(self.opening)}|{re.escape(self.closing)}"
        role_pattern = f"{text_pattern}|{re.escape(self.separator)}"
        for extra_pattern in ("", r"|\\", "|."):
            yield self._frame(
                _escape(role, role_pattern + extra_pattern),
                _escape(text, text_pattern + extra_pattern),
            )
        raise ValueError(f"{self} is ambiguous even with every character escaped")

    def _frame(self, role: str, text: str) -> str:
        return f"{self.opening}{role}{self.separator}{text}{self.closing}\n"


def _escape(content: str, pattern: str) -> str:
    """Escape each character that starts a match of ``pattern``."""
    return re.sub(
        f"(?s)(?={pattern}).", lambda match: f"\\u{{{ord(match[0]):x}}}", content
    )


def _turns_match(parsed: list[ParsedTurn] | None, turns: Sequence[Turn]) -> bool:
    return parsed is not None and [(turn.role, turn.text) for turn in parsed] == list(
        turns
    )
