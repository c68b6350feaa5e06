"""Helpers for hashing words in Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``CHUNK_BYTES`` of ``text`` to bound intermediate array sizes."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.large_binary())
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return np.split(
        hashes[encoded.indices.to_numpy()[is_word]], np.cumsum(word_counts)
    )[:-1]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining sub-windows that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Shorter inputs produce an empty array."""
    return sliding_reduce(word_hashes, width, _combine_hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_hash_list_array(hashes: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert hash arrays to an Arrow column matching Spark's ``array<bigint>`` type."""
    offsets = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *hashes])
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return (mixed + second) * ODD_MULTIPLIER
