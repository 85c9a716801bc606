"""Find what is whole in lines of broken JSON: documents spread over lines and elements before a break."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

BYTE_ORDER_MARK = "﻿"
_TOKEN = re.compile(r'\s*(?:("(?:[^"\\]|\\.)*")|([{}\[\]:,])|([^\s"{}\[\]:,]+)|("))')
_CLOSES = {"}": "{", "]": "["}


@dataclass
class Nesting:
    """Follows the tokens of one JSON document, line by line."""

    #: Open brackets: the bracket, the line it is on, and whether it starts that line.
    open: list[tuple[str, int, bool]] = field(default_factory=list)
    #: What may come next: a value, a key, a colon, more (a comma or an end), or nothing.
    wants: str = "value"
    #: Whether the innermost bracket was just opened and so may close again.
    fresh: bool = False
    #: Lines (first, last) that open with a bracket and end where it closes.
    whole: list[tuple[int, int]] = field(default_factory=list)
    #: Text up to the last element of an array in an outermost object, closed there.
    closed: str | None = None

    def read(self, text: str, line: int) -> bool:
        """Take one more line; False if no document can go on like this."""
        at, first = 0, True
        while match := _TOKEN.match(text, at):
            at = match.end()
            string, mark, _, torn = match.groups()
            if torn:
                return self.wants in ("value", "key")  # the text breaks off inside a string
            if mark in ("{", "["):
                if self.wants != "value":
                    return False
                self.open.append((mark, line, first))
                self.wants, self.fresh = ("key" if mark == "{" else "value"), True
            elif mark in ("}", "]"):
                if not self.open or self.open[-1][0] != _CLOSES[mark] or not (self.wants == "more" or self.fresh):
                    return False
                _, start, starts_line = self.open.pop()
                if starts_line and start < line and not text[at:].strip():
                    self.whole.append((start, line))
                self._element_ended(text[:at], mark)
                self._value_ended()
            elif mark == ",":
                if self.wants != "more":
                    return False
                self.wants, self.fresh = ("key" if self.open[-1][0] == "{" else "value"), False
            elif mark == ":":
                if self.wants != "colon":
                    return False
                self.wants = "value"
            elif self.wants == "key" and string:
                self.wants, self.fresh = "colon", False
            elif self.wants == "value":
                self._value_ended()
            else:
                return False
            first = False
        return True

    def _value_ended(self) -> None:
        self.wants, self.fresh = ("more" if self.open else "nothing"), False

    def _element_ended(self, text: str, mark: str) -> None:
        brackets = "".join(b for b, *_ in self.open)
        if mark == "}" and brackets in ("{[", "[{["):
            self.closed = text + "".join("}" if b == "{" else "]" for b in reversed(brackets))


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except (ValueError, RecursionError):
        return False
    return True


def mended_line(text: str) -> str | None:
    """A line as one JSON document: itself, or closed after the last element before it breaks off.

    None if more text follows a complete document, or if nothing is clear.
    """
    text = text.removeprefix(BYTE_ORDER_MARK).strip()
    if _is_json(text):
        return text
    nesting = Nesting()
    broke_off = nesting.read(text, 0) and nesting.wants != "nothing"
    return nesting.closed if broke_off and nesting.closed and _is_json(nesting.closed) else None


def documents(lines: Iterator[tuple[int, str, bool]]) -> Iterator[tuple[str, list[int]]]:
    """JSON documents in a file's lines (line_id, text, bad), each with the ids of its lines.

    Lines that only together form a document give the outermost one; any other
    bad line is mended alone, and other good lines are left out.  Lines are held
    only as long as a document may still go on.
    """
    held: list[tuple[int, str, bool]] = []
    nesting = Nesting()

    def finished() -> Iterator[tuple[str, list[int]]]:
        done = 0
        for start, end in sorted(nesting.whole, key=lambda span: (span[0], -span[1])):
            text = "\n".join(text for _, text, _ in held[start : end + 1])
            if start >= done and _is_json(text):
                yield from alone(held[done:start])
                yield text, [line_id for line_id, *_ in held[start : end + 1]]
                done = end + 1
        yield from alone(held[done:])

    def alone(rest: list[tuple[int, str, bool]]) -> Iterator[tuple[str, list[int]]]:
        for line_id, text, bad in rest:
            if bad and (mended := mended_line(text)) is not None:
                yield mended, [line_id]

    for line_id, text, bad in lines:
        line = (line_id, text.removeprefix(BYTE_ORDER_MARK), bad)
        if held and not nesting.read(line[1], len(held)):
            yield from finished()
            held, nesting = [], Nesting()
        if not held:
            nesting = Nesting()
            if not nesting.read(line[1], 0):
                yield from alone([line])
                continue
        held.append(line)
        if nesting.wants == "nothing" or not nesting.open:
            yield from finished()
            held, nesting = [], Nesting()
    yield from finished()
