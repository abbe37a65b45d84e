"""Text encoding that produces the same token ids as ``tokenizers``, several times faster."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pattern that the byte-level pre-tokenizer uses to split text into words.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-ſ]")
_WORD_END_PATTERN = re.compile(r"\S[ \n]")
_LONG_RUN_THRESHOLD = 512


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a local vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def extract_merge_ranks(definition: bytes) -> dict[bytes, int] | None:
    """Return each token's rank, or ``None`` if merging by rank may differ from the merge list.

    The two are equivalent for a plain byte-level BPE whose ids follow the merge order and in which
    every token encodes to itself.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name) for name in ("continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        model.get("dropout"),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    char_to_byte = _byte_alphabet()
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = Tokenizer.from_buffer(definition).model.tokenize
    if (
        model.get("ignore_merges")
        or not char_to_byte.keys() <= vocab.keys()
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
        or any(len(tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


class TextEncoder:
    """Encodes full texts exactly as ``tokenizers`` does with ``add_special_tokens=False``.

    If ``ranks`` is given, eligible texts take a ``tiktoken`` fast path with the same vocabulary.
    """

    def __init__(self, definition: bytes, ranks: dict[bytes, int] | None):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_rank = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        if self.by_rank and self._is_ordinary(text):
            return self.by_rank.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _is_ordinary(self, text: str) -> bool:
        """Return whether the text is eligible for the fast path.

        It must contain no added tokens, no characters whose category depends on the Unicode
        version, and no extremely long words.
        """
        chunk_starts = range(0, len(text) - _LONG_RUN_THRESHOLD, _LONG_RUN_THRESHOLD)
        return (
            not any(token in text for token in self.added)
            and all(
                map(_has_stable_unicode_category, set(_NON_LATIN_PATTERN.findall(text)))
            )
            and all(
                _WORD_END_PATTERN.search(text, start, start + _LONG_RUN_THRESHOLD)
                for start in chunk_starts
            )
        )


def _has_stable_unicode_category(character: str) -> bool:
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes other than space map to themselves; the rest use code points from U+0100 on.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
