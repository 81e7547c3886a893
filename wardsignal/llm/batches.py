"""Arrow and NumPy helpers for processing batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Added to each row's text size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 256
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Slice batches to at most ``max_bytes`` in ``column``, excluding each slice's first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)
        _release_memory()


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Concatenate consecutive batches so that all but the last have at least ``min_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            buffered_rows = 0
            yield _flush_buffer(buffer)
            _release_memory()
    if buffer:
        yield _flush_buffer(buffer)
    _release_memory()


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches into one and clear ``buffer``."""
    batch = pa.concat_batches(buffer)
    buffer.clear()
    return batch


def _release_memory() -> None:
    """Release unused Arrow pool memory so a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, for chaining hashes."""
    product = hashes * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(32))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and 64-bit hash of each word, in order.

    Texts are lowercased (ASCII only) and split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return text_indices[is_word], hashes[encoded.indices.to_numpy()[is_word]]
