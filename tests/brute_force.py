"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Sequence


def simulate_update_waves(updates: Sequence[tuple]) -> list[tuple]:
    """Apply ``(key, new_value, old_value)`` updates in waves and return ``(key, wave, blocked)``."""
    pending, result, wave = list(updates), [], 0
    while True:
        wave += 1
        values_in_use = {
            old_value for _, _, old_value in pending if old_value is not None
        }
        ready_keys = [
            key for key, new_value, _ in pending if new_value not in values_in_use
        ]
        if not ready_keys:
            return result + [(key, None, True) for key, _, _ in pending]
        result += [(key, wave, False) for key in ready_keys]
        pending = [update for update in pending if update[1] in values_in_use]


def area_under_roc(labeled_scores: Sequence[tuple[bool, float]]) -> float:
    """Return the probability that a positive row outscores a negative one; ties count as half."""
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    wins = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return wins / (len(positives) * len(negatives))
