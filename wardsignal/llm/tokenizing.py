"""Tokenization of documents into pieces no longer than a training sequence."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from wardsignal.llm.batches import (
    Batches,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from wardsignal.llm.tables import get_document_texts

_SLICE_BYTES = 4 * 2**20
_WORD_CACHE_BYTES = 16 * 2**20
_ENCODE_BATCH_SIZE = 4096

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, *, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece with: ``doc_id``; ``piece``, a zero-based index; ``start``, the token
    offset in the document; ``length``; and ``ids`` as little-endian unsigned 32-bit integers. Only
    a document's first piece can be shorter than ``capacity``. A null or empty text yields one piece
    containing ``end_id``. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Empty input produces empty output.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; it only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Batches) -> Batches:
        encoder = CachingEncoder(tokenizer_json)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4")
            yield _split_into_pieces(
                batch["doc_id"].to_numpy(), ids_with_eos, np.diff(offsets) + 1, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return get_document_texts(documents).mapInArrow(tokenize, schema)


class CachingEncoder:
    """Tokenizer wrapper that encodes full texts, caching the token ids of each distinct word.

    This is exact for byte-level tokenizers, whose tokens never span a word and the whitespace or
    punctuation after it. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))

        id_arrays = [self._ids]
        for start in range(0, len(new_words), _ENCODE_BATCH_SIZE):
            word_batch = new_words[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            id_arrays.append(
                pa.array(list(map(self._encode_word, word_batch)), self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(id_arrays)
        return self._ids.take(cache_indices)

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(text):
            # Plain words need no pre-tokenization; applying only the merges is over twice as fast.
            byte_level_text = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._merge(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            re.fullmatch(r"[<\[][^\s.,]+", token.content) and not token.rstrip
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that starts a whitespace run, and each ``.`` or ``,`` after a-z."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for space in map(str.encode, _WHITESPACE):
        is_whitespace_suffix[
            space[-2] if len(space) > 1 else slice(None), space[-1]
        ] = True

    is_boundary = np.zeros(len(data) + 1, bool)
    tail = data[2:]
    space_pos = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    is_boundary[space_pos] = ~is_whitespace_suffix[
        data[space_pos - 2], data[space_pos - 1]
    ]
    punct_pos = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    is_boundary[punct_pos] = (data[punct_pos - 1] >= ord("a")) & (
        data[punct_pos - 1] <= ord("z")
    )
    return is_boundary


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    piece_indices = concat_ranges(0, piece_counts)
    stop = (
        np.repeat((token_counts - 1) % capacity + 1, piece_counts)
        + piece_indices * capacity
    )
    length = np.minimum(stop, capacity)
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": to_binary_array(
                ids.view(np.uint8), lengths_to_offsets(length) * ids.itemsize
            ),
        }
    )
