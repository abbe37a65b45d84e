"""Exact Jaccard similarity self-join on word shingles, using rare-first prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share a token in
their prefixes, which hold their rarest shingles. Candidate pairs are pruned by length, positional
and suffix filters before they are verified (Xiao, Wang, Lin and Yu, 2008).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import column_at
from tablerecon.functions.ranges import integer_div
from tablerecon.llm.arrays import (
    flatten_lists,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tablerecon.llm.components import (
    deduplicate_by_content,
    forest_schema,
    assign_components,
    build_spanning_forest,
)
from tablerecon.llm.frames import utf8_bytes_or_empty, stored
from tablerecon.llm.shingle_sets import build_frequency_ordered_sets
from tablerecon.operators.skew import (
    find_hot_groups_from_counts,
    exceeds_skew_threshold,
    salted_join,
)
from tablerecon.session import get_parallelism

# Approximate size limits for the parts a large group is split into. A tile is a pair of parts.
MAX_PART_SETS = 2_048
MAX_PART_TOKENS = 2**19

# Groups are split further, down to this part size, so that their tiles use the whole cluster.
MIN_PART_SETS = 64

SUFFIX_SECTIONS = 8

# Tokens found in more than 1/N of a tile's sets are stored in bitsets and verified 64 at a time.
_COMMON_TOKEN_DIVISOR = 32


def cluster_by_jaccard_similarity(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with its id, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (the number of other rows it matches directly) and
    ``kept`` (whether it is the component's representative). Text is split on ASCII whitespace, A-Z
    is lowercased, and shingles are compared by 57-bit hashes. The threshold is exact to six
    decimal places.

    A text with fewer than ``n_words`` words is a single shingle. A null, empty or blank text has
    no shingles and never matches. Long texts are not truncated. Duplicate rows match each other
    and get the same result; sharing an id alone is not a match. Null ids sort last. Other columns
    are ignored, and empty input yields empty output.

    Any number of exact duplicates is processed in linear time. Distinct texts that are all similar
    to each other take quadratic time, because their links are counted, but that work is
    distributed over tasks of bounded size.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        column_at(id_column).alias("id"), utf8_bytes_or_empty(text_column).alias("text")
    )
    shingle_sets = build_frequency_ordered_sets(texts, n_words, exact_threshold)
    nodes = deduplicate_by_content(shingle_sets, "n_shingles", "tokens")
    forests = (
        _tiles(nodes, _group_by_prefix_tokens(nodes, exact_threshold))
        .groupBy("group", "low_part", "high_part")
        .applyInArrow(
            lambda tile: _TileSimilarityJoin(tile, exact_threshold).forest(),
            forest_schema(nodes),
        )
    )
    return assign_components(shingle_sets.drop("tokens"), nodes, forests).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "n_links", "kept"
    )


def _group_by_prefix_tokens(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by prefix token, returning each set's ``group``s and the tokens ``owned`` there.

    Each token is assigned to a group keyed by one of the sets that contain it. Near-duplicates
    share dozens of prefix tokens, so this shuffles them to one group rather than one per token.
    ``is_indexed`` marks whether other sets in the group can look the set up as a candidate.
    """

    def prefix_length(min_overlap: Fraction) -> Column:
        scaled = F.col("n_shingles") * min_overlap.numerator + (
            min_overlap.denominator - 1
        )
        return (
            F.size("tokens") - integer_div(scaled, min_overlap.denominator) + 1
        ).cast("int")

    postings = nodes.select(
        "content",
        "n_shingles",
        prefix_length(2 * threshold / (1 + threshold)).alias("n_indexed"),
        F.posexplode(F.slice("tokens", 1, prefix_length(threshold))).alias(
            "place", "token"
        ),
    )
    is_indexed = F.bool_or(F.col("place") < F.col("n_indexed"))
    group_key = F.when(is_indexed & (F.count("*") > 1), F.min(F.xxhash64("content")))
    tokens = postings.groupBy("token").agg(
        group_key.alias("group"), F.count("*").alias("n_sets")
    )
    tokens = stored(
        tokens.filter(F.isnotnull("group") | exceeds_skew_threshold(F.col("n_sets"))),
        "tokens",
    )
    hot_tokens = find_hot_groups_from_counts(tokens, ["token"], "n_sets")
    groups = (
        salted_join(
            postings, tokens.drop("n_sets").dropna(), ["token"], "content", hot_tokens
        )
        .groupBy("content", "n_shingles", "group")
        .agg(F.collect_list("token").alias("owned"), is_indexed.alias("is_indexed"))
    )
    return stored(groups, "prefix-groups")


def _tiles(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Split large groups into parts and replicate each set to every tile that includes its part.

    Non-indexed sets, such as many pages sharing one long passage, are never compared to each other.
    """
    parts_for_parallelism = math.isqrt(2 * get_parallelism(nodes.sparkSession))

    def count_parts(condition: Column) -> Column:
        n_sets = F.count_if(condition)
        n_tokens = F.least("n_shingles", F.lit(MAX_PART_TOKENS))
        by_tokens = F.sum(F.when(condition, n_tokens)) / MAX_PART_TOKENS
        by_parallelism = F.least(n_sets / MIN_PART_SETS, F.lit(parts_for_parallelism))
        return F.ceil(F.greatest(n_sets / MAX_PART_SETS, by_tokens, by_parallelism))

    is_indexed, n_indexed, n_probing = map(
        F.col, ["is_indexed", "n_indexed", "n_probing"]
    )
    large_groups = (
        groups.groupBy("group")
        .agg(
            F.count("*").alias("n_sets"),
            (count_parts(F.lit(True)) > 1).alias("is_large"),
            count_parts(is_indexed).alias("n_indexed"),
            count_parts(~is_indexed).alias("n_probing"),
        )
        .filter("is_large")
    )
    large_groups = stored(large_groups, "large-groups")
    hot_groups = find_hot_groups_from_counts(large_groups, ["group"], "n_sets")
    is_probe_only = F.col("is_large") & ~is_indexed
    part_hash = F.xxhash64("content", "group")
    probing_part = n_indexed + F.pmod(part_hash, n_probing)
    indexed_part = F.pmod(part_hash, n_indexed)
    n_tiles = F.when(is_probe_only, n_indexed).otherwise(n_indexed + n_probing)
    return (
        salted_join(groups, large_groups, ["group"], "content", hot_groups, "left")
        .drop("n_shingles", "n_sets")
        .fillna({"n_indexed": 1, "n_probing": 0})
        .join(nodes, "content")
        .withColumn("part", F.when(is_probe_only, probing_part).otherwise(indexed_part))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
    )


class _TileSimilarityJoin:
    """Candidate filtering and verification for the sets in one tile.

    Sets are sorted by size, and each is compared only with earlier ones. A pair is assigned to the
    group that owns its first common token, so it is verified in exactly one tile.
    """

    def __init__(self, tile: pa.Table, threshold: Fraction):
        self.tile = tile = tile.sort_by(
            [("n_shingles", "ascending"), ("content", "ascending")]
        )
        self.threshold = threshold
        self.overlap_share = threshold / (1 + threshold)
        self.sizes = tile["n_shingles"].to_numpy()
        self.sides = (tile["part"].to_numpy() != tile["low_part"][0].as_py()).astype(
            np.int64
        )
        self.opposite = self.sides ^ (tile["low_part"][0] != tile["high_part"][0])

        tokens, self.lengths = flatten_lists(tile["tokens"])
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.starts = segment_offsets(self.lengths)
        self.holders = segment_ids(self.lengths)
        self.is_owned = np.zeros(len(vocabulary), bool)
        self.is_owned[np.searchsorted(vocabulary, flatten_lists(tile["owned"])[0])] = (
            True
        )
        self.overlaps = _IntersectionCounter(self.tokens, self.lengths)

        # A set is only probed by sets at least as large, so indexing a shorter prefix is enough.
        prefix_lengths = (
            self.lengths - _ceil_fraction(self.sizes, 2 * self.overlap_share) + 1
        )
        entries = concat_ranges(self.starts[:-1], np.maximum(prefix_lengths, 0))
        set_ids = self.holders[entries]
        keys = _encode_posting_keys(self.tokens[entries], self.sides[set_ids], set_ids)
        self.index = entries[np.argsort(keys)]
        self.index_keys = np.sort(keys)

        pivots = len(vocabulary) * np.arange(SUFFIX_SECTIONS + 1) // SUFFIX_SECTIONS
        pivot_keys = np.arange(len(tile))[:, None] << 32 | pivots
        self.cuts = np.searchsorted(self.holders << 32 | self.tokens, pivot_keys)

    def forest(self) -> pa.Table:
        matches = [self._partners(probe) for probe in range(len(self.tile))]
        probes = segment_ids([len(probe_matches) for probe_matches in matches])
        return build_spanning_forest(self.tile, probes, np.concatenate(matches))

    def _partners(self, probe: int) -> np.ndarray:
        candidates, probe_pos, candidate_pos = self._first_matches(probe)
        min_overlap = _ceil_fraction(
            self.sizes[probe] + self.sizes[candidates], self.overlap_share
        )
        passes_length = self.sizes[candidates] >= _ceil_fraction(
            self.sizes[probe], self.threshold
        )
        remaining = np.minimum(
            self.starts[probe + 1] - probe_pos,
            self.starts[candidates + 1] - candidate_pos,
        )
        passes_position = remaining >= min_overlap
        passing = np.flatnonzero(passes_length & passes_position)
        if len(passing):
            upper_bound = self._suffix_bound(
                probe, candidates[passing], probe_pos[passing], candidate_pos[passing]
            )
            passing = passing[upper_bound >= min_overlap[passing]]
            passing = passing[
                self.overlaps.count(probe, candidates[passing]) >= min_overlap[passing]
            ]
        return candidates[passing]

    def _first_matches(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a set's candidates in this tile and the first common token's position in both."""
        prefix_length = (
            self.lengths[probe] - _ceil_fraction(self.sizes[probe], self.threshold) + 1
        )
        prefix = self.starts[probe] + np.arange(prefix_length)
        lookup_keys = _encode_posting_keys(self.tokens[prefix], self.opposite[probe], 0)
        low, high = np.searchsorted(self.index_keys, [lookup_keys, lookup_keys + probe])
        hits = self.index[concat_ranges(low, high - low)]
        first_hit = np.full(probe, len(hits))
        np.minimum.at(first_hit, self.holders[hits], np.arange(len(hits)))
        candidates = np.flatnonzero(first_hit < len(hits))
        probe_pos = np.repeat(prefix, high - low)[first_hit[candidates]]
        candidate_pos = hits[first_hit[candidates]]
        is_owned = self.is_owned[self.tokens[probe_pos]]
        return candidates[is_owned], probe_pos[is_owned], candidate_pos[is_owned]

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing the minima."""
        probe_sections = np.diff(np.maximum(self.cuts[probe], probe_pos[:, None]))
        candidate_sections = np.diff(
            np.maximum(self.cuts[candidates], candidate_pos[:, None])
        )
        return np.minimum(probe_sections, candidate_sections).sum(axis=1)


class _IntersectionCounter:
    """Exact set intersection sizes in a tile, using lists for rare tokens and bitsets otherwise."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        is_common = np.bincount(tokens) * _COMMON_TOKEN_DIVISOR > len(lengths)
        in_bitset = is_common[tokens]
        matrix = np.zeros((len(lengths), 64 * (is_common.sum() // 64 + 1)), bool)
        matrix[
            segment_ids(lengths)[in_bitset], np.cumsum(is_common)[tokens[in_bitset]]
        ] = True
        self.bits = np.packbits(matrix, axis=1).view(np.uint64)
        self.rare = tokens[~in_bitset]
        self.lengths = segment_sums(~in_bitset, lengths)
        self.starts = segment_offsets(self.lengths)
        self.last_holder = np.full(len(is_common), -1)

    def count(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        self.last_holder[self.rare[self.starts[probe] : self.starts[probe + 1]]] = probe
        candidate_tokens = self.rare[
            concat_ranges(self.starts[candidates], self.lengths[candidates])
        ]
        n_rare = segment_sums(
            self.last_holder[candidate_tokens] == probe, self.lengths[candidates]
        )
        return n_rare + np.bitwise_count(self.bits[candidates] & self.bits[probe]).sum(
            1, np.int64
        )


def _encode_posting_keys(
    tokens: np.ndarray, sides: np.ndarray, set_ids: np.ndarray
) -> np.ndarray:
    """Encode sort keys that order the inverted index by token, tile side and set id."""
    return (2 * tokens + sides) << 32 | set_ids


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``ceil(fraction * sizes)`` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)
