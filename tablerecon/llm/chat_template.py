"""Chat templates, defined by a small grammar used to both format and parse turns.

conversation = turn*
turn         = OPEN(role) body CLOSE(role) | OTHER_OPEN body OTHER_MIDDLE body OTHER_CLOSE
body         = (reference | any character at which no delimiter starts)*
reference    = "&#" code point ";", for "&" and the first character of a delimiter
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` locate its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """A delimiter pair per known role, plus three fallback delimiters for any other named role."""

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.marks = dict(role_delimiters)
        self.other = other
        self._role_of = {
            opening: role for role, (opening, _) in role_delimiters.items()
        } | {other[0]: None}
        delimiters = sorted(
            {*other, *(delim for pair in role_delimiters.values() for delim in pair)}
        )
        if (
            len(self._role_of) <= len(role_delimiters)
            or any("&" in delim for delim in delimiters)
            or any(
                next_delim.startswith(delim)
                for delim, next_delim in zip(delimiters, delimiters[1:])
            )
        ):
            raise ValueError(
                "openings must differ, and no mark may hold '&' or begin another"
            )
        self._character_of = {
            _to_char_reference(delim[0]): delim[0] for delim in [*delimiters, "&"]
        }
        self._references = _compile_alternation(list(self._character_of))
        self._tokens = _compile_alternation([*delimiters, *self._character_of])
        self._token_starts = re.compile(f"(?=({self._tokens.pattern}))")

    def write(self, role: str, text: str) -> tuple[str, Turn]:
        """Format a turn so that it round-trips, and return the formatted string and parsed turn.

        The first attempt uses no escaping. Each time the round trip fails, one more conflicting
        token is escaped, so text that already parses correctly is left unchanged.
        """
        if role in self.marks:
            (opening, *closings), bodies = self.marks[role], [text]
        else:
            (opening, *closings), bodies = self.other, [role, text]
        fields = list(zip(bodies, closings))
        conflicts: list[str] = []
        while True:
            formatted = opening + "".join(
                _escape(body, conflicts) + closing for body, closing in fields
            )
            turns, n_parsed = self._read(formatted)
            if n_parsed == len(formatted) and [turn[:2] for turn in turns] == [
                (role, text)
            ]:
                return formatted, turns[0]
            conflicts.append(self._next_conflict(fields, conflicts))

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into turns, raising ``ValueError`` if it violates the grammar."""
        turns, n_parsed = self._read(formatted)
        if n_parsed < len(formatted):
            raise ValueError(f"no well-formed turn starts at character {n_parsed}")
        return turns

    def unescape(self, body: str) -> str:
        return self._references.sub(lambda match: self._character_of[match[0]], body)

    def _read(self, formatted: str) -> tuple[list[Turn], int]:
        """Parse the leading well-formed turns and return them with their end offset."""
        tokens = self._tokens.finditer(formatted)
        delimiters = (token for token in tokens if token[0] not in self._character_of)
        turns, n_parsed = [], 0
        for delim in delimiters:
            if delim.start() != n_parsed or delim[0] not in self._role_of:
                break
            role = self._role_of[delim[0]]
            values = [] if role is None else [role]
            for expected in self.marks.get(role, self.other)[1:]:
                start, delim = delim.end(), next(delimiters, None)
                if delim is None or delim[0] != expected:
                    return turns, n_parsed
                values.append(self.unescape(formatted[start : delim.start()]))
            turns.append(Turn(*values, start, delim.start()))
            n_parsed = delim.end()
        return turns, n_parsed

    def _next_conflict(
        self, fields: Sequence[tuple[str, str]], known_conflicts: Sequence[str]
    ) -> str:
        for body, closing in fields:
            for token in self._token_starts.finditer(body + closing):
                conflict = body[token.start() : token.end(1)]
                if conflict and conflict not in known_conflicts:
                    return conflict
        raise ValueError("the template cannot write this turn so that it reads back")


def _compile_alternation(strings: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, strings)))


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape(body: str, conflicts: Sequence[str]) -> str:
    """Replace the first character of every occurrence of a conflict with a character reference."""
    if not conflicts:
        return body
    pattern = f"(?s)(?={_compile_alternation(conflicts).pattern})."
    return re.sub(pattern, lambda match: _to_char_reference(match[0]), body)


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
