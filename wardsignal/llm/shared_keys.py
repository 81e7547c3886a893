"""Find the small fraction of postings in a corpus that have duplicate keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from wardsignal.llm.batches import Batches, coalesce_batches, find_run_starts
from wardsignal.llm.tables import choose_task_count
from wardsignal.session import apply_defaults

_PACK_BATCH_SIZE = 500_000
_POSTINGS_PER_BUCKET = 1_500_000
_OVERFLOW_PER_PACK = 2048
_FAN_OUT = 1024

# A posting's target partition depends on its batch. If a retried task reads its input in a
# different order, these settings make Spark detect the mismatch and rerun all shuffle readers.
_RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def find_shared_postings(
    rows: DataFrame,
    generate_postings: Callable[[Batches], Batches],
    columns: Sequence[str],
    expected: int,
) -> DataFrame:
    """Return the postings generated from ``rows`` whose ``key`` occurs more than once.

    ``generate_postings`` runs on the executors and yields int64 ``columns``, including the hash
    ``key``. ``expected`` is the estimated total posting count and determines the number of buckets.

    Nearly all keys in a corpus are unique, so postings are packed into arrays for the shuffle and
    only those with shared keys are expanded to rows. Within a batch, up to two postings per key go
    to that key's bucket. The overflow is already known to be shared and is distributed evenly, so
    hot keys do not cause skew.

    Fan-out is capped at 1,024 packs per batch, which keeps packs large at any scale. With more
    buckets, postings are first routed to a bucket range and then repartitioned, adding one shuffle
    for each factor of 1,024.
    """
    spark = rows.sparkSession
    apply_defaults(spark, _RETRY_SETTINGS)
    min_buckets = choose_task_count(spark, expected, 100_000, _POSTINGS_PER_BUCKET)
    num_partitions = min(
        min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    buckets = num_partitions * math.ceil(min_buckets / num_partitions)
    strides = [1]
    while strides[0] * _FAN_OUT < buckets:
        strides.insert(0, strides[0] * _FAN_OUT)

    def pack_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(generate_postings(batches), _PACK_BATCH_SIZE):
            yield _pack_postings(batch, buckets, strides[0])

    def group_by_bucket(packs: DataFrame) -> GroupedData:
        return packs.repartitionById(num_partitions, "bucket").groupBy(
            "bucket", "is_surplus"
        )

    array_fields = ", ".join(f"{name} array<long>" for name in columns)
    packs = rows.mapInArrow(
        pack_batches, f"bucket int, is_surplus boolean, {array_fields}"
    )
    for stride in strides[1:]:
        packs = group_by_bucket(packs).applyInArrow(
            _make_pack_splitter(buckets, stride), packs.schema
        )
    schema = ", ".join(f"{name} long" for name in columns)
    return group_by_bucket(packs).applyInArrow(_filter_shared_keys, schema)


def _pack_postings(
    postings: pa.RecordBatch, buckets: int, stride: int
) -> pa.RecordBatch:
    """Build one pack per range of ``stride`` buckets, assigned to a random bucket in that range.

    Overflow postings are packed separately and may be assigned to any bucket.
    """
    keys = postings["key"].to_numpy()
    key_order = np.argsort(keys)
    sorted_keys = keys[key_order]
    overflow_indices = key_order[2:][sorted_keys[2:] == sorted_keys[:-2]]
    # A batch falls within one bucket range of the previous level, so its pack ids cannot collide.
    pack_ids = keys % buckets // stride % _FAN_OUT
    pack_ids[overflow_indices] = (
        _FAN_OUT + np.arange(len(overflow_indices)) // _OVERFLOW_PER_PACK
    )
    pack_ids = pack_ids.astype(np.min_scalar_type(pack_ids.max()))

    pack_order = np.argsort(pack_ids, kind="stable")
    pack_starts = find_run_starts(pack_ids[pack_order])
    is_overflow = pack_ids[pack_order[pack_starts]] >= _FAN_OUT
    range_starts = np.where(
        is_overflow, 0, keys[pack_order[pack_starts]] % buckets // stride * stride
    )
    range_stops = np.where(
        is_overflow, buckets, np.minimum(range_starts + stride, buckets)
    )
    seed = [int(column.to_numpy().sum()) % 2**64 for column in postings.columns]
    target_buckets = (
        np.random.default_rng(seed).integers(range_starts, range_stops).astype(np.int32)
    )
    offsets = np.append(pack_starts, len(keys))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, postings[name].take(pack_order))
        for name in postings.schema.names
    }
    return pa.record_batch(
        {"bucket": target_buckets, "is_surplus": is_overflow} | arrays
    )


def _make_pack_splitter(buckets: int, stride: int) -> Callable:
    def split_packs(
        group: tuple[pa.Scalar, ...], packs: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if group[1].as_py():
            yield from packs
            return
        postings = pa.concat_batches(list(map(_unpack_postings, packs)))
        # Packs arrive in arbitrary order, so sort to keep routing deterministic across retries.
        sorted_postings = postings.sort_by(
            [(name, "ascending") for name in postings.schema.names]
        )
        yield _pack_postings(sorted_postings, buckets, stride)

    return split_packs


def _unpack_postings(packs: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {name: packs[name].flatten() for name in packs.schema.names[2:]}
    )


def _filter_shared_keys(
    group: tuple[pa.Scalar, ...], packs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    postings = map(_unpack_postings, packs)
    if group[1].as_py():
        yield from postings
        return
    # Buffer only postings whose key has been seen once, so memory scales with distinct keys.
    unmatched, shared_keys = [], np.empty(0, np.int64)
    for batch in coalesce_batches(postings, _POSTINGS_PER_BUCKET):
        combined = pa.concat_batches([*unmatched, batch]) if unmatched else batch
        keys = np.sort(combined["key"].to_numpy())
        shared_keys = np.union1d(shared_keys, keys[1:][keys[1:] == keys[:-1]])
        is_shared = pc.is_in(combined["key"], pa.array(shared_keys))
        unmatched = [combined.filter(pc.invert(is_shared))]
        yield combined.filter(is_shared)
