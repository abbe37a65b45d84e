"""Order MinHash: text fingerprints whose similarity decreases as edit distance grows.

Plain MinHash treats a text as a set, so it misses moved or repeated passages. Order MinHash tags
each k-mer with its occurrence number, selects the few with the smallest hashes, and hashes those
in text order (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Everything is a column expression. To sort once per text rather than once per hash function, the
functions are rotations of a single hash: each selects the k-mers after a point on a hash ring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import column_at, constant_array
from tablerecon.llm.frames import evaluate_once

# A k-mer is packed into one positive long for fast sorting: hash bits, then its text position.
_POSITION_BITS = 28


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are only comparable if their parameters match.

    :param k: tokens per k-mer. A text with fewer tokens is a single k-mer.
    :param tuple_size: k-mers per tuple. Larger values are more sensitive to edits and reordering.
    :param n_hashes: tuples per fingerprint.
    :param separator: regular expression to split tokens on. Use ``""`` for character tokens.
    """

    k: int = 2
    tuple_size: int = 2
    n_hashes: int = 64
    separator: str = r"\s+"

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.n_hashes) < 1:
            raise ValueError("k, tuple_size and n_hashes must be positive")

    def of(self, text: Column) -> Column:
        """Return the full text's fingerprint as an integer array. Null is treated as empty."""
        tokens = F.split(F.coalesce(text.cast("string"), F.lit("")), self.separator)
        return evaluate_once(
            evaluate_once(evaluate_once(tokens, self._kmers), _rehash_by_occurrence),
            self._tuples,
        )

    def _kmers(self, tokens: Column) -> Column:
        """Return all k-mers, sorted so that duplicates are adjacent and in text order."""

        def build_kmer(position: Column) -> Column:
            kmer_tokens = [F.get(tokens, position + offset) for offset in range(self.k)]
            return _pack_kmer(F.xxhash64(*kmer_tokens), position)

        last_position = F.greatest(F.size(tokens) - self.k, F.lit(0))
        return F.sort_array(
            F.transform(F.sequence(F.lit(0), last_position), build_kmer)
        )

    def _tuples(self, ring: Column) -> Column:
        n_kmers = F.size(ring)

        def hash_tuple(start: Column) -> Column:
            selected = [
                F.get(ring, (start + offset) % n_kmers)
                for offset in range(self.tuple_size)
            ]
            by_position = [
                F.struct(_unpack_position(kmer), _unpack_hash(kmer).alias("hash"))
                for kmer in selected
            ]
            return F.hash(F.sort_array(F.array(*by_position))["hash"])

        points = constant_array(
            (n * 2**63 // self.n_hashes for n in range(self.n_hashes)), "long"
        )
        return F.transform(
            F.transform(points, lambda point: _count_below(ring, point)), hash_tuple
        )


def fingerprint_documents(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    *,
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add a column with the fingerprint of each full text, without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints, and null is treated as
    empty. An existing ``output_column`` is replaced and other columns are preserved. Empty input
    yields empty output.
    """
    return docs.withColumn(output_column, sketch.of(column_at(text_column)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of tuples, from 0 to 1, that match between two fingerprints."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(matches)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per tuple."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("long").bitwiseAND(2**32 - 1)), 8, "0")

    return F.lower(F.array_join(F.transform(fingerprint, to_hex), ""))


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number, then sort by the new hashes."""

    def is_run_start(index: Column) -> Column:
        return ~_unpack_hash(F.get(kmers, index)).eqNullSafe(
            _unpack_hash(F.get(kmers, index - 1))
        )

    def expand_run_starts(boundaries: Column) -> Column:
        def repeat_start(start: Column, run_index: Column) -> Column:
            return F.array_repeat(start, F.get(boundaries, run_index + 1) - start)

        return F.flatten(
            F.transform(F.slice(boundaries, 1, F.size(boundaries) - 1), repeat_start)
        )

    def rehash(run_start: Column, index: Column) -> Column:
        kmer = F.get(kmers, index)
        return _pack_kmer(
            F.xxhash64(_unpack_hash(kmer), index - run_start), _unpack_position(kmer)
        )

    boundaries = F.filter(F.sequence(F.lit(0), F.size(kmers)), is_run_start)
    return F.sort_array(
        F.transform(evaluate_once(boundaries, expand_run_starts), rehash)
    )


def _count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than ``limit``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_values, next_count - 1) < limit, next_count
        ).otherwise(count)

    exponents = F.sequence(F.log2(F.size(sorted_values) + 0.5).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), advance)


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return (
        F.shiftleft(
            F.shiftrightunsigned(hash_value, _POSITION_BITS + 1), _POSITION_BITS
        )
        + position
    )


def _unpack_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_POSITION_BITS - 1)
