"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence

END_SYMBOL = 256


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_shingles(text: str | None, n_words: int) -> set[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's connected component ID (minimum ID) and degree by testing all pairs."""
    neighbours = [[] for _ in ids]
    for i in range(len(ids)):
        for j in range(i):
            if is_linked(i, j):
                neighbours[i].append(j)
                neighbours[j].append(i)
    component_ids = {}
    for node in range(len(ids)):
        visited, stack = {node}, [node] * (node not in component_ids)
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        non_null_ids = [ids[member] for member in visited if ids[member] is not None]
        component_ids = (
            dict.fromkeys(visited, min(non_null_ids, default=None)) | component_ids
        )
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]


class ReferencePPM:
    """PPM method C with exclusion, computed symbol by symbol from a dict of context counts."""

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._steps(text):
                for length in range(order + 1):
                    self.followers[context[order - length :]][symbol] += 1

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self._steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            symbol_counts = self.followers.get(context[start:], {})
            candidates = {
                candidate: n
                for candidate, n in symbol_counts.items()
                if candidate not in excluded
            }
            escape_count = len(candidates) if len(symbol_counts) <= END_SYMBOL else 0
            if symbol in candidates:
                return (
                    escape_prob
                    * candidates[symbol]
                    / (sum(candidates.values()) + escape_count)
                )
            if candidates:
                escape_prob *= escape_count / (sum(candidates.values()) + escape_count)
            excluded.update(candidates)
        return escape_prob / (END_SYMBOL + 1 - len(excluded))

    def _steps(self, text: str | None) -> list[tuple[tuple, int]]:
        symbols = (*[END_SYMBOL] * self.order, *(text or "").encode(), END_SYMBOL)
        positions = range(self.order, len(symbols))
        return [(symbols[pos - self.order : pos], symbols[pos]) for pos in positions]
