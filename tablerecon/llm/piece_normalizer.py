"""SentencePiece normalization that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablerecon.llm.arrays import concat_ranges

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")

# Maps the start offset of a rule match to its end offset and replacement bytes.
NormalizationRules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """Precompiled normalization rules: a double-array trie followed by the replacement strings."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self.replacements = compiled[4 + trie_size :]
        # Unpack the bit fields of each double-array unit.
        self.labels = units & (1 << 31 | 0xFF)
        self.ends_rule = (units >> 8 & 1).astype(bool)
        self.offsets = (units >> 10) << ((units & 1 << 9) >> 6)
        self.values = units & (2**31 - 1)

    def longest_rules(self, data: np.ndarray) -> NormalizationRules:
        """Find the longest rule match starting at each character in one vectorized traversal."""
        rules = {}
        starts = np.flatnonzero(_is_utf8_start_byte(data))
        ends = starts
        nodes = np.full(len(starts), self.offsets[0])
        while len(starts):
            nodes = nodes ^ data[ends]
            matches = self.labels[nodes] == data[ends]
            starts = starts[matches]
            ends = ends[matches] + 1
            nodes = nodes[matches]
            is_terminal = self.ends_rule[nodes]
            nodes = nodes ^ self.offsets[nodes]
            replacement_offsets = self.values[nodes[is_terminal]].tolist()
            for start, end, offset in zip(
                starts[is_terminal].tolist(),
                ends[is_terminal].tolist(),
                replacement_offsets,
            ):
                rules[start] = (
                    end,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
            in_bounds = ends < len(data)
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            nodes = nodes[in_bounds]
        return rules


@dataclass(frozen=True, eq=False)
class Normalizer:
    """Applies a model's normalization settings. ``protected`` symbols are never rewritten."""

    character_map: CharacterMap | None
    protected: Sequence[bytes]
    adds_space: bool
    space_comes_last: bool
    trims_spaces: bool
    marks_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalize valid UTF-8 text.

        Returns the normalized bytes and the source offset of each, plus a final end offset.
        """
        rules = self._rules(text)
        data, source_offsets = _apply_rules(text, rules)
        start, end = 0, len(text)
        if self.trims_spaces:
            start = _first_non_space(text, rules)
            data, source_offsets = _remove_extra_spaces(data, source_offsets)
        if start == end:
            return b"", np.zeros(1, np.int32)
        if self.adds_space and not self.space_comes_last:
            data = np.append(np.uint8(_SPACE), data)
            source_offsets = np.append(np.int32(start), source_offsets)
        space = SPACE_MARK if self.marks_spaces else b" "
        normalized = data.tobytes().replace(b" ", space)
        source_offsets = np.repeat(
            source_offsets, np.where(data == _SPACE, len(space), 1)
        )
        length = len(normalized)
        while self.trims_spaces and normalized.endswith(space, 0, length):
            length -= len(space)
            end = source_offsets[length]
        suffix = space * (self.adds_space and self.space_comes_last)
        end_offsets = np.full(len(suffix) + 1, end, np.int32)
        return normalized[:length] + suffix, np.concatenate(
            [source_offsets[:length], end_offsets]
        )

    def _rules(self, text: bytes) -> NormalizationRules:
        """Select non-overlapping rules by greedy longest match, from left to right."""
        longest_matches = {}
        if self.character_map:
            longest_matches = self.character_map.longest_rules(
                np.frombuffer(text, np.uint8)
            )
        if self.protected:
            pattern = b"|".join(
                map(re.escape, sorted(self.protected, key=len, reverse=True))
            )
            for match in re.finditer(b"(?=(" + pattern + b"))", text):
                longest_matches[match.start()] = match.end(1), match[1]
        selected, position = {}, 0
        for start in sorted(longest_matches):
            if start >= position:
                position, _ = selected[start] = longest_matches[start]
        return selected


def _apply_rules(
    text: bytes, rules: NormalizationRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rewritten bytes and, for each, the offset of its source character or match."""
    data = np.frombuffer(text, np.uint8)
    positions = np.arange(len(data), dtype=np.int32)
    source_offsets = np.maximum.accumulate(positions * _is_utf8_start_byte(data))
    if not rules:
        return data, source_offsets
    output_lengths = np.ones(len(data), np.int64)
    buffer = bytearray(text)
    for start, (end, replacement) in rules.items():
        output_lengths[start:end] = 0
        output_lengths[start], positions[start] = len(replacement), len(buffer)
        buffer += replacement
    return np.frombuffer(buffer, np.uint8)[
        concat_ranges(positions, output_lengths)
    ], np.repeat(source_offsets, output_lengths)


def _first_non_space(text: bytes, rules: NormalizationRules) -> int:
    """Return the offset after all leading characters and matches that normalize to one space."""
    position = 0
    while True:
        end, replacement = rules.get(
            position, (position + 1, text[position : position + 1])
        )
        if replacement != b" ":
            return position
        position = end


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _remove_extra_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and collapse each later run to those from its first source character."""
    is_space = data == _SPACE
    is_run_start = is_space & np.diff(is_space, prepend=False)
    run_starts = np.maximum.accumulate(np.arange(len(data)) * is_run_start)
    keep_mask = ~is_space | (
        (run_starts > 0) & (source_offsets == source_offsets[run_starts])
    )
    return data[keep_mask], source_offsets[keep_mask]
