"""Exact substring deduplication across a corpus (Lee et al., 2022).

A window is a substring of the minimum length. A single suffix array over all windows would not fit
on one machine, so windows are sharded by their minimizer, the n-gram with the smallest hash.
Identical windows have the same minimizer, so a shard's Burrows-Wheeler transform identifies exactly
which of its windows are first occurrences. Adjacent windows with the same minimizer are shuffled
as one segment.

Three lossless optimizations keep the shards small. Minimizers that occur once in the corpus cannot
have duplicates and are not indexed. Identical texts and segments are deduplicated, so only the
earliest is indexed. Skewed minimizers with too many distinct segments, as in boilerplate lines, are
split using longer n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import (
    Batches,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix_hashes,
    split_batches,
)
from wardsignal.llm.bwt import find_first_occurrences
from wardsignal.llm.shared_keys import find_shared_postings
from wardsignal.llm.spans import (
    compute_covered_ranges,
    collect_document_ranges,
    replace_byte_ranges,
)
from wardsignal.llm.tables import (
    get_document_texts,
    keeps_only_result,
    find_exact_duplicates,
    stage_lookup_table,
    materialize,
)

_SLICE_BYTES = 2**18
_SEGMENTS_PER_SHARD = 1024
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_duplicate_substrings(
    documents: DataFrame, *, min_bytes: int = 100, crowd: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Matches may overlap, never span documents, and are computed on the original input.

    Returns one row per ``doc_id`` with: ``n_bytes``; ``removed``, the maximal byte ranges from
    ``start`` to ``stop``; ``kept``, the remaining bytes; and ``text``, those bytes decoded with
    U+FFFD replacing partial characters. Null texts are treated as empty, and texts shorter than
    ``min_bytes`` are unchanged. Rows with a null id are dropped, and duplicate ids keep the
    maximum text.

    ``crowd`` limits the segments per minimizer in a shard; it does not affect the result.
    """
    if min(min_bytes, crowd) < 1:
        raise ValueError("min_bytes and crowd must be positive")
    texts = get_document_texts(documents).selectExpr("doc_id", "binary(text) AS data")
    duplicate_ranges = _find_duplicate_ranges(texts, min_bytes, crowd)
    return (
        texts.join(
            stage_lookup_table(collect_document_ranges(duplicate_ranges, "removed")),
            "doc_id",
            "left",
        )
        .withColumn("removed", F.expr("coalesce(removed, array())"))
        .withColumn(
            "rest",
            replace_byte_ranges(F.col("data"), F.col("removed"), lambda _: F.lit("")),
        )
        .selectExpr(
            *("doc_id", "bigint(length(data)) AS n_bytes", "removed"),
            *("binary(rest) AS kept", "make_valid_utf8(rest) AS text"),
        )
    )


@keeps_only_result
def _find_duplicate_ranges(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the maximal byte ranges to remove. Intermediate ranges index windows, not bytes."""
    texts = texts.filter(F.length("data") >= length)
    digests = materialize(
        texts.selectExpr(
            "doc_id", "unhex(sha2(data, 256)) AS digest", "length(data) AS n_bytes"
        )
    )
    duplicate_docs = stage_lookup_table(find_exact_duplicates(digests))
    gram_sizes = [math.ceil(length / 3), length - length // 7, length]

    unique_docs = texts.join(duplicate_docs, "doc_id", "left_anti").selectExpr(
        "*", "0L AS start", f"length(data) - {length - 1}L AS stop"
    )
    total_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
    shared_postings = find_shared_postings(
        _extract_passages(unique_docs, length),
        partial(_emit_minimizer_postings, length=length, gram=gram_sizes[0]),
        ["key", "doc_id", "start", "stop"],
        expected=2 * total_bytes // (length - gram_sizes[0] + 2),
    )
    candidates = stage_lookup_table(
        collect_document_ranges(compute_covered_ranges(shared_postings), "windows")
    )
    passages = texts.join(candidates, "doc_id").selectExpr(
        "doc_id", "data", "inline(windows)"
    )
    first_occurrences = (
        _build_balanced_segments(
            _extract_passages(passages, length), length, gram_sizes, crowd
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_find_first_occurrences, length=length),
            "doc_id long, start long, stop long",
        )
    )

    weighted_ranges = candidates.selectExpr(
        "doc_id", "inline(windows)", "1 AS weight"
    ).unionByName(first_occurrences.selectExpr("*", "-1 AS weight"))
    duplicate_ranges = compute_covered_ranges(weighted_ranges, "weight").withColumn(
        "stop", F.col("stop") + length - 1
    )
    full_doc_ranges = digests.join(duplicate_docs, "doc_id").selectExpr(
        "doc_id", "0L AS start", "n_bytes AS stop"
    )
    return compute_covered_ranges(duplicate_ranges).unionByName(full_doc_ranges)


def _extract_passages(window_ranges: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each window range as overlapping chunks of bounded size."""
    size_expr = f"least(stop - first, {_SLICE_BYTES}) + {length - 1}"
    return window_ranges.selectExpr(
        "*", f"explode(sequence(start, stop - 1, {_SLICE_BYTES})) AS first"
    ).selectExpr(
        "doc_id", "first AS start", f"substring(data, first + 1, {size_expr}) AS data"
    )


def _build_balanced_segments(
    passages: DataFrame, length: int, gram_sizes: list[int], crowd: int
) -> DataFrame:
    """Return each distinct segment with its ``key`` and earliest position, splitting skewed keys."""
    emit_segments = partial(_emit_segments, length=length, gram=gram_sizes[0])
    segments = materialize(
        passages.mapInArrow(
            emit_segments, "key long, doc_id long, start long, data binary"
        )
        .groupBy("key", "data")
        .agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
        .select("key", "earliest.*", "data")
    )
    if len(gram_sizes) == 1:
        return segments
    skewed_keys = materialize(
        segments.groupBy("key").count().filter(F.col("count") > crowd)
    )
    if skewed_keys.isEmpty():
        return segments
    skewed_segments = (
        segments.join(skewed_keys, "key", "left_semi").drop("key").hint("rebalance")
    )
    balanced_segments = segments.join(skewed_keys, "key", "left_anti")
    return balanced_segments.unionByName(
        _build_balanced_segments(skewed_segments, length, gram_sizes[1:], crowd)
    )


def _emit_minimizer_postings(passages: Batches, *, length: int, gram: int) -> Batches:
    for batch in split_batches(passages, "data", _SLICE_BYTES):
        data, offsets = flatten_binary(batch["data"])
        keys, run_starts, window_counts = _find_minimizer_runs(
            data, offsets, length, gram
        )
        positions = _to_document_positions(batch, offsets, run_starts)
        yield pa.record_batch(
            {"key": keys} | positions | {"stop": positions["start"] + window_counts}
        )


def _emit_segments(passages: Batches, *, length: int, gram: int) -> Batches:
    for batch in split_batches(passages, "data", _SLICE_BYTES):
        data, offsets = flatten_binary(batch["data"])
        keys, run_starts, window_counts = _find_minimizer_runs(
            data, offsets, length, gram
        )
        # Periodic text yields one run per period, all with the same key. Merge them in bounded groups.
        group_starts = find_run_starts(
            keys,
            run_starts - lengths_to_offsets(window_counts)[:-1],
            run_starts // length,
        )
        keys = keys[group_starts]
        run_starts = run_starts[group_starts]
        sizes = np.add.reduceat(window_counts, group_starts) + length - 1
        segments = to_binary_array(
            data[concat_ranges(run_starts, sizes)], lengths_to_offsets(sizes)
        )
        positions = _to_document_positions(batch, offsets, run_starts)
        yield pa.record_batch({"key": keys} | positions | {"data": segments})


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and window count of each run of windows that share a minimizer."""
    hashes = _rolling_reduce(
        data.astype(np.uint64) + 1, gram, lambda left, right: mix_hashes(left) + right
    )
    hashes = mix_hashes(hashes)
    # Pack the position into the low bits so the minimum identifies the leftmost minimal n-gram.
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizer_pos = (
        _rolling_reduce(packed_hashes, length - gram + 1, np.minimum) & _POSITION_MASK
    ).view(np.int64)
    boundaries = offsets[1:-1]
    minimizer_pos[
        concat_ranges(boundaries - length + 1, np.full(len(boundaries), length - 1))
    ] = -1

    run_starts = find_run_starts(minimizer_pos)
    window_counts = np.diff(run_starts, append=len(minimizer_pos))
    is_valid = minimizer_pos[run_starts] >= 0
    run_starts = run_starts[is_valid]
    return (
        mix_hashes(hashes[minimizer_pos[run_starts]]).view(np.int64),
        run_starts,
        window_counts[is_valid],
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _to_document_positions(
    passages: pa.RecordBatch, offsets: np.ndarray, flat_positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map positions in the concatenated passage bytes to ``doc_id`` and ``start``."""
    row_indices = np.searchsorted(offsets, flat_positions, "right") - 1
    start = (
        passages["start"].to_numpy()[row_indices]
        + flat_positions
        - offsets[row_indices]
    )
    return {"doc_id": passages["doc_id"].to_numpy()[row_indices], "start": start}


def _find_first_occurrences(segments: Batches, *, length: int) -> Batches:
    """Yield the ranges of windows with no earlier occurrence. Segments must be sorted by key."""
    for shard in _split_into_shards(segments):
        sorted_shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_binary(sorted_shard["data"])
        positions = _to_document_positions(
            sorted_shard, offsets, find_first_occurrences(data, offsets, length)
        )
        count = len(positions["start"])
        run_starts = find_run_starts(
            positions["doc_id"], positions["start"] - np.arange(count)
        )
        start = positions["start"][run_starts]
        stop = start + np.diff(run_starts, append=count)
        yield pa.record_batch(
            {"doc_id": positions["doc_id"][run_starts], "start": start, "stop": stop}
        )


def _split_into_shards(segments: Batches) -> Batches:
    """Split key-sorted segments at key boundaries into shards that fit in the CPU cache."""
    pending = []
    for batch in filter(len, segments):
        rows = pa.concat_batches([*pending, batch])
        key_starts = find_run_starts(rows["key"].to_numpy())
        shard_starts = key_starts[find_run_starts(key_starts // _SEGMENTS_PER_SHARD)]
        yield from (rows[start:stop] for start, stop in pairwise(shard_starts))
        pending = [rows[shard_starts[-1] :]]
    yield from pending
