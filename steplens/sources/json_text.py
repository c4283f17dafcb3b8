"""Strict JSON parsing with error positions and partial results, which Spark's parser does not report."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

_SPACE = re.compile(r"[ \t\r\n]*")
_CLOSERS = {dict: "}", list: "]"}


class JsonInteger(NamedTuple):
    """A JSON number with no fraction or exponent, stored as a string so that any length can be parsed."""

    digits: str


class ParseResult(NamedTuple):
    """The top-level ``values`` parsed up to the end of the text or the first syntax error.

    ``unclosed`` lists the objects and arrays still open in the last value. ``error`` gives the reason and position
    if the text is not exactly one JSON value, and is ``None`` otherwise.
    """

    values: list
    unclosed: list
    error: json.JSONDecodeError | None

    @property
    def document(self) -> dict | None:
        """The parsed value if the text is exactly one object, otherwise ``None``."""
        return (
            self.values[0]
            if self.error is None and isinstance(self.values[0], dict)
            else None
        )


def parse_json_text(text: str) -> ParseResult:
    """Parse JSON text of any nesting depth, keeping the last value for duplicate keys."""
    decoder = json.JSONDecoder(parse_int=JsonInteger, parse_constant=_reject_constant)
    try:
        return ParseResult([decoder.decode(text)], [], None)
    except (ValueError, RecursionError):
        return _parse_iteratively(text, decoder)


def parse_json_bytes(content: bytes) -> ParseResult:
    """Parse bytes with :func:`parse_json_text`, treating the first invalid UTF-8 byte as a parse error."""
    try:
        return parse_json_text(content.decode())
    except UnicodeDecodeError as error:
        # A NUL character is never valid in JSON, so parsing stops there at the latest.
        return parse_json_text(content[: error.start].decode() + "\0")


def as_long(value: object) -> int | None:
    """Return the value of a JSON integer that fits in 64 bits, or ``None`` for anything else."""
    if (
        isinstance(value, JsonInteger)
        and len(value.digits) <= 20
        and -(2**63) <= int(value.digits) < 2**63
    ):
        return int(value.digits)
    return None


def as_text(value: object) -> str | None:
    """Return a JSON string or integer as text, otherwise ``None``. Unpaired surrogates become ``?``, as in Spark."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return value.digits if isinstance(value, JsonInteger) else None


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> ParseResult:
    """Parse with an explicit stack of open containers, using ``decoder`` only for strings, numbers and literals."""
    values = []
    stack = []
    name = None
    expected = "value"
    first_error = None
    pos = 0
    try:
        while (pos := _SPACE.match(text, pos).end()) < len(text):
            char, container = text[pos], stack[-1] if stack else values
            if values and not stack:
                first_error = first_error or json.JSONDecodeError(
                    "Extra data", text, pos
                )
            if (
                stack
                and char == _CLOSERS[type(container)]
                and (expected == "','" or expected.startswith("first"))
            ):
                stack.pop()
                pos, expected = pos + 1, "','" if stack else "value"
            elif expected == f"'{char}'":
                pos, expected = pos + 1, (
                    "name" if char == "," and isinstance(container, dict) else "value"
                )
            elif expected.endswith("name") and char == '"':
                (name, pos), expected = decoder.raw_decode(text, pos), "':'"
            elif expected.endswith("value") and not text.startswith(
                ("N", "I", "-I"), pos
            ):
                value, pos = (
                    ({} if char == "{" else [], pos + 1)
                    if char in "{["
                    else decoder.raw_decode(text, pos)
                )
                if isinstance(container, dict):
                    container[name] = value
                else:
                    container.append(value)
                if char in "{[":
                    stack.append(value)
                expected = {"{": "first name", "[": "first value"}.get(
                    char, "','" if stack else "value"
                )
            else:
                break
        if pos < len(text) or stack or not values:
            raise json.JSONDecodeError(f"Expecting {expected}", text, pos)
    except json.JSONDecodeError as error:
        first_error = first_error or error
    return ParseResult(values, stack, first_error)
