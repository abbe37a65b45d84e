"""Balanced sharding that co-locates linked documents, using balanced label propagation.

In each pass, every linked document proposes a move to the shard that holds most of its neighbours.
Only the count per move is collected to the driver, to compute quotas that keep each shard within
capacity (after Ugander and Backstrom, 2013). Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.frames import create_small_df
from tablerecon.functions.columns import column_at
from tablerecon.llm.frames import (
    rank_within_groups,
    unpack_row,
    stored,
    materialize_with_row_id,
    text_or_empty,
    pack_row,
)
from tablerecon.operators.skew import (
    HotGroups,
    find_hot_groups_from_counts,
    find_hot_groups,
    salted_join,
    salted_left_join,
)

# Gains are capped at this value, which bounds the number of counts collected per pair of shards.
MAX_GAIN = 4

# Unlinked documents of similar size are allocated in about this many steps per shard.
STEPS_PER_SHARD = 16

_NO_SHARD = -1


class ShardMove(NamedTuple):
    """A proposed move from ``shard`` to ``target`` that reduces the edge cut by ``gain``."""

    shard: int
    target: int
    gain: int


class RowGroup(NamedTuple):
    """Rows with the same ``size_class`` and the same preferred shard (``wanted``), if any."""

    wanted: int
    size_class: int
    n_rows: int
    mean_size: float


def link_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link each document to the first one with identical text, treating null as empty.

    A star graph keeps the link count linear in the number of duplicates; all pairs is quadratic.
    """
    digest = F.unhex(F.md5(text_or_empty(text_column))).alias("text")
    digests = materialize_with_row_id(
        docs.select(column_at(id_column).alias("id"), digest), "digests"
    )
    text_groups = digests.groupBy("text").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    duplicates = stored(text_groups.filter("copies > 1"), "copied-texts")
    hot_groups = find_hot_groups_from_counts(duplicates, ["text"], "copies")
    links = salted_join(digests, duplicates, ["text"], "serial", hot_groups)
    return links.filter("id != first").select("id", "first")


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    *,
    max_passes: int = 10,
    id_column: str = "doc_id",
    size_column: str | None = None,
) -> DataFrame:
    """Add ``shard`` and a contiguous ``slot`` index within it, keeping cross-shard links few.

    ``links`` is a two-column edge list. Shard row counts always differ by at most one, so a group
    larger than a shard is split. Unlinked documents fill the remaining capacity in a way that also
    balances the sum of ``size_column`` across shards. A null size counts as 0.

    Rows with the same id prefer the same shard, and a null id has no links. Self-links, links to
    null and duplicate links are ignored, and ties go to the lower shard. Other columns are
    preserved, but existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(column_at(size_column) if size_column else F.lit(1), F.lit(0.0))
    rows = docs.select(
        pack_row(docs), column_at(id_column).alias("node"), size.alias("size")
    )
    rows = materialize_with_row_id(rows, "unsharded")
    n_rows = rows.count()
    base_capacity, remainder = divmod(n_rows, n_shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(n_shards)]

    directed_edges = links.toDF("node", "peer").filter("node != peer")
    edges = stored(
        directed_edges.union(directed_edges.select("peer", "node")).distinct(), "links"
    )
    initial_shard = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    labels = stored(
        edges.select("node").distinct().withColumn("shard", initial_shard), "labels"
    )
    hot_peers = find_hot_groups(edges, ["peer"])
    for pass_index in range(max_passes):
        proposals = stored(
            _propose_moves(
                edges, hot_peers, labels, follow_smaller=pass_index % 2 == 0
            ),
            "wishes",
        )
        free_capacity = list(capacities)
        eligible_moves = {}
        deferred_moves = {}
        for *move, is_eligible, count in (
            proposals.groupBy(*ShardMove._fields, "in_turn").count().collect()
        ):
            move = ShardMove(*move)
            free_capacity[move.shard] -= count
            if move.gain:
                (eligible_moves if is_eligible else deferred_moves)[move] = count
        if quotas := compute_move_quotas(eligible_moves, free_capacity):
            labels = stored(_apply_moves(proposals, eligible_moves, quotas), "labels")
        elif not compute_move_quotas(deferred_moves, free_capacity):
            break
    labeled_rows = salted_left_join(
        rows, labels.toDF("node", "wanted"), ["node"], "serial", n_rows
    )
    return _assign_shard_slots(
        stored(labeled_rows.fillna({"wanted": _NO_SHARD}), "wanted-shards"), capacities
    )


def compute_move_quotas(
    requested: Mapping[ShardMove, int], free_capacity: Sequence[int]
) -> Counter[ShardMove]:
    """Return how many nodes may make each move, highest gain first, within each shard's capacity.

    Opposite moves are paired as swaps and need no free capacity. The remaining moves consume
    capacity in the target shard and release it in the source shard.
    """
    moves = sorted(requested, key=lambda move: (-move.gain, move))
    flows: Counter[tuple[int, int]] = Counter()
    for move in moves:
        flows[move.shard, move.target] += requested[move]
    swappable = {
        (source, target): min(n, flows[target, source])
        for (source, target), n in flows.items()
    }
    quotas: Counter[ShardMove] = Counter()
    for move in moves:
        quotas[move] = min(requested[move], swappable[move.shard, move.target])
        swappable[move.shard, move.target] -= quotas[move]
    free_capacity = list(free_capacity)
    for _ in range(len(free_capacity)):
        previous_total = quotas.total()
        for move in moves:
            extra = max(
                0, min(requested[move] - quotas[move], free_capacity[move.target])
            )
            quotas[move] += extra
            free_capacity[move.target] -= extra
            free_capacity[move.shard] += extra
        if quotas.total() == previous_total:
            break
    return +quotas


def allocate_row_groups(
    groups: Sequence[RowGroup], capacities: Sequence[int]
) -> Counter[tuple[RowGroup, int]]:
    """Return how many rows of each group go to each shard, filling every shard to capacity.

    Rows go to their preferred shard while it has capacity. The rest are allocated, largest first,
    to the shard with the lowest projected load.
    """
    allocations: Counter[tuple[RowGroup, int]] = Counter()
    free_capacity = list(capacities)
    load = [0.0] * len(capacities)
    pending = {
        group: group.n_rows
        for group in sorted(groups, key=lambda group: (-group.size_class, group))
    }

    def allocate(group: RowGroup, shard: int, max_rows: int) -> None:
        if n_rows := min(max_rows, pending[group], free_capacity[shard]):
            allocations[group, shard] += n_rows
            pending[group] -= n_rows
            free_capacity[shard] -= n_rows
            load[shard] += n_rows * group.mean_size

    for group in pending:
        if group.wanted != _NO_SHARD:
            allocate(group, group.wanted, group.n_rows)
    for group in [group for group, n_rows in pending.items() if n_rows]:
        remaining_size = sum(
            other.mean_size * n for other, n in pending.items() if other != group
        )
        remaining_mean = remaining_size / max(sum(free_capacity) - pending[group], 1)
        step = 1 + pending[group] // (STEPS_PER_SHARD * len(free_capacity))
        while pending[group]:
            open_shards = (
                shard for shard, n_free in enumerate(free_capacity) if n_free
            )
            allocate(
                group,
                min(
                    open_shards,
                    key=lambda shard: load[shard]
                    + free_capacity[shard] * remaining_mean,
                ),
                step,
            )
    return allocations


def _propose_moves(
    edges: DataFrame,
    hot_peers: HotGroups | None,
    labels: DataFrame,
    follow_smaller: bool,
) -> DataFrame:
    """Return each node's ``shard``, best ``target``, ``gain`` and eligibility flag ``in_turn``.

    Neighbours that move simultaneously would just swap shards. To avoid this oscillation, passes
    alternate between following a neighbour with a smaller id and one with a larger id.
    """
    can_follow_peer = (F.col("peer") < F.col("node")) == F.lit(follow_smaller)
    votes = salted_join(
        edges, labels.toDF("peer", "shard"), ["peer"], "node", hot_peers
    ).select(
        "node", "shard", F.lit(False).alias("is_own"), can_follow_peer.alias("leads")
    )
    current_labels = labels.select("node", "shard", F.lit(True), F.lit(False))
    vote_counts = (
        votes.union(current_labels)
        .groupBy("node", "shard")
        .agg(
            F.count_if(~F.col("is_own")).alias("votes"),
            F.max("is_own").alias("is_own"),
            F.max("leads").alias("leads"),
        )
    )
    candidates = vote_counts.groupBy("node").agg(
        F.max(F.when(F.col("is_own"), F.struct("shard", "votes"))).alias("own"),
        F.max(F.struct("votes", "is_own", "leads", -F.col("shard"), "shard")).alias(
            "best"
        ),
    )
    return candidates.select(
        "node",
        "own.shard",
        F.col("best.shard").alias("target"),
        F.least(F.col("best.votes") - F.col("own.votes"), F.lit(MAX_GAIN)).alias(
            "gain"
        ),
        F.col("best.leads").alias("in_turn"),
    )


def _apply_moves(
    proposals: DataFrame,
    requested: Mapping[ShardMove, int],
    quotas: Mapping[ShardMove, int],
) -> DataFrame:
    """Return the labels after the approved moves. Nodes are ranked only for oversubscribed moves."""
    schema = "shard int, target int, gain long, in_turn boolean, quota long, is_short boolean"
    quota_rows = [
        (*move, True, quota, quota < requested[move]) for move, quota in quotas.items()
    ]
    quotas_df = F.broadcast(create_small_df(proposals.sparkSession, quota_rows, schema))
    with_quotas = proposals.join(
        quotas_df, [*ShardMove._fields, "in_turn"], "left"
    ).withColumn("rank", F.lit(0))
    if any(is_oversubscribed for *_, is_oversubscribed in quota_rows):
        ranked = rank_within_groups(
            with_quotas.filter("is_short"), ShardMove._fields, ["node"]
        )
        with_quotas = with_quotas.filter("is_short IS NOT TRUE").unionByName(ranked)
    new_shard = F.when(F.col("rank") < F.col("quota"), F.col("target")).otherwise(
        F.col("shard")
    )
    return with_quotas.select("node", new_shard.alias("shard"))


def _assign_shard_slots(rows: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Assign each row a shard and slot based on its rank within its row group."""
    sort_key = F.when(F.isnull("node"), F.col("serial")).otherwise(F.xxhash64("node"))
    rows = rows.withColumns(
        {"size_class": F.floor(4 * F.log2(F.col("size") + 1)), "order": sort_key}
    )
    group_keys = ["wanted", "size_class"]
    groups = [
        RowGroup(*group)
        for group in rows.groupBy(*group_keys)
        .agg(F.count("*"), F.avg("size"))
        .collect()
    ]
    ranges = []
    next_rank = Counter()
    next_slot = Counter()
    for (group, shard), n_rows in allocate_row_groups(groups, capacities).items():
        ranges.append(
            (
                group.wanted,
                group.size_class,
                next_rank[group],
                n_rows,
                shard,
                next_slot[shard],
            )
        )
        next_rank[group] += n_rows
        next_slot[shard] += n_rows
    schema = "wanted int, size_class long, from_rank long, n_rows long, shard int, from_slot long"
    offset = F.col("rank") - F.col("from_rank")
    assigned = (
        rank_within_groups(rows, group_keys, ["order", "serial"])
        .join(
            F.broadcast(create_small_df(rows.sparkSession, ranges, schema)), group_keys
        )
        .filter((offset >= 0) & (offset < F.col("n_rows")))
    )
    return unpack_row(assigned, shard=F.col("shard"), slot=F.col("from_slot") + offset)
