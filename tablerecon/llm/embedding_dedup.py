"""Find near-duplicate embeddings with an inverted multi-index and exact verification.

Each vector is *indexed* in one grid cell and, as a *query*, probes its nearest cells, where it is
compared exactly with the indexed vectors. In column and constant names, ``resident`` refers to an
indexed vector, ``visitor`` to a query vector and ``area`` to a cell group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    flatten_lists,
    to_list_array,
    segment_offsets,
    concat_ranges,
)
from tablerecon.llm.components import (
    deduplicate_by_content,
    forest_schema,
    assign_components,
    build_spanning_forest,
)
from tablerecon.llm.frames import hash_fraction, stored, materialize_with_row_id
from tablerecon.llm.multi_index import (
    MultiIndex,
    generate_threshold_pairs,
    find_sample_pairs,
    normalize_rows,
)
from tablerecon.operators.skew import find_hot_groups_from_counts, salted_join

VECTORS_PER_CELL = 32
MIN_SAMPLES_PER_CENTROID = 8

# Consecutive cells share a task, so a query that probes several of them is shuffled only once.
CELLS_PER_CELL_GROUP = 16

# Large cell groups are split into tiles of at most roughly this many indexed and query vectors.
TILE_RESIDENTS = 1_024
TILE_VISITORS = 2_048

_CELL_GROUP_COLUMNS = ["label", "dimension", "area"]
_VECTOR_BATCH_SIZE = 1_024


def cluster_by_cosine_similarity(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    recall: float = 0.99,
    sample_size: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster vectors by linking same-label pairs with cosine similarity of at least ``threshold``.

    Returns one row per input row: its id, ``n_links`` (number of other rows directly linked),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it is the
    component's representative). Similarity is computed in double precision, and pairs below the
    threshold are never linked.

    A row is never linked if its label is null or its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different lengths are not linked to each other.
    Duplicate rows are linked to each other and get the same result. Null ids sort last. Other
    columns are ignored, and empty input produces empty output.

    :param recall: target recall for pairs exactly at the threshold, used to tune the probe depth.
        Recall is higher for more similar pairs, and identical vectors are always found.
    :param sample_size: maximum number of vectors collected to fit the codebooks and probe depth.
        All vectors are still indexed and queried.
    :param label_column: pass ``None`` to compare all vectors regardless of label.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    records = vectors.select(
        column_at(id_column).alias("id"),
        (column_at(label_column) if label_column else F.lit(0)).alias("label"),
        column_at(vector_column).alias("vector"),
    )
    digest = F.unhex(F.md5(F.to_json(F.struct("label", "vector"))))
    is_comparable = F.isnotnull("label") & _is_finite_nonzero(F.col("vector"))
    records = records.withColumn("content", F.when(is_comparable, digest))
    nodes = deduplicate_by_content(records, "label", "vector")
    forests = (
        _tiles(_assign_cells(nodes, *_fit_index(nodes, threshold, recall, sample_size)))
        .groupBy(*_CELL_GROUP_COLUMNS, "resident_part", "visitor_part")
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, threshold), forest_schema(nodes)
        )
    )
    records = materialize_with_row_id(records.select("id", "content"), "members")
    return assign_components(records, nodes, forests).select(
        F.col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one L2-normalized row per vector.

    Vectors of a different length are truncated or zero-padded, only so they can be assigned cells.
    """
    values, lengths = flatten_lists(vectors)
    clipped_lengths = np.minimum(lengths, dimension)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < clipped_lengths[:, None]] = values[
        concat_ranges(segment_offsets(lengths)[:-1], clipped_lengths)
    ]
    return normalize_rows(matrix)


def _fit_index(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int
) -> tuple[MultiIndex, int]:
    """Fit an index sized for the largest label and return it with the number of cells to probe."""
    n_nodes, max_label_size = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_nodes:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 1
    sampled_df = nodes.filter(
        hash_fraction("content") < 2 * (sample_size + 16) / n_nodes
    )
    vectors = (
        sampled_df.orderBy("content")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    sample = _to_unit_matrix(
        vectors, pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py()
    )
    n_centroids = min(
        math.isqrt(max_label_size // VECTORS_PER_CELL) + 1,
        len(sample) // MIN_SAMPLES_PER_CENTROID,
    )
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(sample, max(n_centroids, 1), rng)
    calibration_sets = [
        generate_threshold_pairs(sample, threshold, rng),
        find_sample_pairs(sample, threshold),
    ]
    return index, max(index.depth_for(*pairs, recall) for pairs in calibration_sets)


def _assign_cells(nodes: DataFrame, index: MultiIndex, n_probes: int) -> DataFrame:
    def add_nearest_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                cells = index.nearest_cells(
                    _to_unit_matrix(chunk["vector"], index.dimension), n_probes
                )
                yield chunk.append_column(
                    "cells", to_list_array(cells.ravel(), [n_probes] * len(chunk))
                )

    schema = StructType([*nodes.schema]).add("cells", ArrayType(IntegerType()))
    return stored(nodes.mapInArrow(add_nearest_cells, schema), "cells")


def _tiles(nodes: DataFrame) -> DataFrame:
    """Replicate each vector to its own cell group for indexing and to each probed group as a query.

    In a large cell group both sides are hash-partitioned, and each pair of partitions is a tile.
    """
    cell_groups = F.array_distinct(
        F.transform("cells", lambda cell: F.floor(cell / CELLS_PER_CELL_GROUP))
    )
    assignments = F.posexplode(F.concat(F.slice(cell_groups, 1, 1), cell_groups)).alias(
        "stay", "area"
    )
    exploded_df = nodes.select("*", F.size("vector").alias("dimension"), assignments)
    exploded_df = exploded_df.withColumn("is_resident", F.col("stay") == 0)
    is_indexed = F.col("is_resident")
    group_stats = exploded_df.groupBy(*_CELL_GROUP_COLUMNS).agg(
        F.ceil(F.count_if(is_indexed) / TILE_RESIDENTS).alias("resident_parts"),
        F.ceil(F.count_if(~is_indexed) / TILE_VISITORS).alias("visitor_parts"),
        F.count("*").alias("n_stays"),
    )
    group_stats = stored(group_stats, "areas")
    hot_keys = find_hot_groups_from_counts(group_stats, _CELL_GROUP_COLUMNS, "n_stays")

    def select_by_side(indexed_column: str, query_column: str) -> Column:
        return F.when(is_indexed, F.col(indexed_column)).otherwise(F.col(query_column))

    own_partition = F.pmod(
        F.xxhash64("content"), select_by_side("resident_parts", "visitor_parts")
    )
    other_partitions = F.sequence(
        F.lit(0), select_by_side("visitor_parts", "resident_parts") - 1
    )
    return (
        salted_join(
            exploded_df,
            group_stats.filter("resident_parts > 0"),
            _CELL_GROUP_COLUMNS,
            "content",
            hot_keys,
        )
        .withColumn("own", own_partition)
        .withColumn("other", F.explode(other_partitions))
        .select(
            *_CELL_GROUP_COLUMNS,
            select_by_side("own", "other").alias("resident_part"),
            select_by_side("other", "own").alias("visitor_part"),
            *["is_resident", "node", "copies", "vector", "cells"],
        )
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's query and indexed vectors per cell and return the links' spanning forest."""
    vectors = _to_unit_matrix(tile["vector"], tile["dimension"][0].as_py())
    cells = flatten_lists(tile["cells"])[0].reshape(len(tile), -1)
    is_indexed = tile["is_resident"].to_numpy()
    ranks = pc.rank(
        pc.struct_field(tile["node"], "content"), tiebreaker="dense"
    ).to_numpy()
    primary_cells, primary_idx = np.unique(cells[:, 0], return_inverse=True)
    positions = np.minimum(
        np.searchsorted(primary_cells, cells), len(primary_cells) - 1
    )
    row_idx, probe_idx = np.nonzero(primary_cells[positions] == cells)
    probe_mask = np.zeros((len(tile), len(primary_cells)), bool)
    probe_mask[row_idx, positions[row_idx, probe_idx]] = True

    links = [np.empty((2, 0), int)]
    for cell in np.unique(primary_idx[is_indexed]):
        query_rows = np.flatnonzero(~is_indexed & probe_mask[:, cell])
        indexed_rows = np.flatnonzero(is_indexed & (primary_idx == cell))
        # Two vectors that probe each other's cells are compared twice, so keep only one direction.
        is_mutual = probe_mask[indexed_rows][:, primary_idx[query_rows]].T
        is_canonical = ~is_mutual | (ranks[query_rows, None] < ranks[indexed_rows])
        is_similar = vectors[query_rows] @ vectors[indexed_rows].T >= threshold
        query_matches, indexed_matches = np.nonzero(is_similar & is_canonical)
        links.append(
            np.stack([query_rows[query_matches], indexed_rows[indexed_matches]])
        )
    return build_spanning_forest(tile, *np.concatenate(links, axis=1))
