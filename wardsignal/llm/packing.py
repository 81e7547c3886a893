"""Best-fit decreasing packing of token pieces into sequences (Ding et al., 2024)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.tables import materialize
from wardsignal.operators.joins import union_all

_SHARD_MERGE_FACTOR = 4
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, shard long,"
    " sequence_id long, offset long, is_loose boolean"
)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 1024, shard_pieces: int = 65_536
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``tokenize_into_pieces``.

    Sequences hold at most ``capacity`` tokens and have no gaps. Pieces are hash-partitioned into
    shards of about ``shard_pieces``, so each shard approximates the corpus's length distribution.
    Short pieces from one shard may fit unused space in another, so up to a quarter of each shard is
    repacked in groups of four shards, repeating until one shard remains.

    Pieces of equal length are ordered by ``doc_id`` and ``piece``, so the result does not depend
    on input partitioning. Other columns are preserved, and empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = pieces.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have a length from 1 to {capacity}"
        )
    n_shards = n_initial_shards = max(math.ceil(n_pieces / shard_pieces), 1)

    def pack_shard(table: pa.Table) -> pa.Table:
        table, bin_ids, offsets = _pack_best_fit_decreasing(table, capacity)
        sequence_ids = bin_ids * n_initial_shards + table["shard"].to_numpy()
        return _build_placement_table(
            table, sequence_ids, offsets, shard_pieces // _SHARD_MERGE_FACTOR
        )

    def repack_shard(previous_placements: pa.Table) -> pa.Table:
        table, bin_ids, offsets = _pack_best_fit_decreasing(
            previous_placements, capacity
        )
        sequence_ids = table["sequence_id"].to_numpy()
        if bin_ids.max() < len(reusable_ids := np.unique(sequence_ids)):
            return _build_placement_table(
                table,
                reusable_ids[bin_ids],
                offsets,
                shard_pieces // _SHARD_MERGE_FACTOR,
            )
        return _build_placement_table(
            table,
            sequence_ids,
            table["offset"].to_numpy(),
            shard_pieces // _SHARD_MERGE_FACTOR,
        )

    shard_expr = f"pmod(xxhash64(doc_id, piece), {n_shards}) AS shard"
    sharded = pieces.selectExpr(
        "bigint(doc_id)", "int(piece)", "bigint(length)", shard_expr
    )
    packed = (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    finalized = []
    while n_shards > 1:
        packed = materialize(packed)
        n_shards = math.ceil(n_shards / _SHARD_MERGE_FACTOR)
        finalized.append(packed.filter("NOT is_loose"))
        to_repack = packed.filter("is_loose").withColumn(
            "shard", F.expr(f"shard div {_SHARD_MERGE_FACTOR}")
        )
        packed = (
            to_repack.repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(repack_shard, _PLACEMENT_SCHEMA)
        )
    placements = union_all([*finalized, packed]).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    return pieces.join(placements, ["doc_id", "piece"])


def _pack_best_fit_decreasing(
    table: pa.Table, capacity: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the pieces sorted by descending length, with their bin ids and offsets."""
    table = table.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    return table, *np.array(list(best_fit(table["length"].to_pylist(), capacity))).T


def _build_placement_table(
    table: pa.Table,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
    max_repack_pieces: int,
) -> pa.Table:
    """Build placements, flagging the least full and last (short-piece) sequences for repacking."""
    _, sequence_indices, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    token_count_order = np.argsort(
        np.bincount(sequence_indices, table["length"].to_numpy()), kind="stable"
    )
    reverse_ranks = np.arange(len(piece_counts))[::-1]
    repack_order = np.argsort(
        np.minimum(np.argsort(token_count_order), reverse_ranks), kind="stable"
    )
    should_repack = np.isin(
        sequence_indices,
        repack_order[np.cumsum(piece_counts[repack_order]) <= max_repack_pieces],
    )
    piece_columns = {
        name: table[name] for name in ("doc_id", "piece", "length", "shard")
    }
    return pa.table(
        piece_columns
        | {"sequence_id": sequence_ids, "offset": offsets, "is_loose": should_repack}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``length``, ``doc_ids``, ``offsets``, ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .selectExpr(
            *(
                "sequence_id",
                "length",
                "pieces.doc_id AS doc_ids",
                "pieces.offset AS offsets",
            ),
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each length, using the fullest bin that fits or a new one."""
    open_bins, n_bins = _OpenBins(capacity), 0
    for length in lengths:
        if best_bin := open_bins.take_tightest(length):
            bin_id, remaining = best_bin
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        yield bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)


class _OpenBins:
    """Open bins indexed by a segment tree with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so every operation takes
    O(log capacity) time regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, number: int, room: int) -> None:
        self._bins[room].append(number)
        self._update(room)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length``, if any, as (bin id, remaining capacity)."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, room: int) -> None:
        tree, node = self._most_room, self._leaves + room
        max_remaining = room if self._bins[room] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node = node // 2
