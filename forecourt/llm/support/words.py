"""Vectorized tokenization of texts into 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.support.arrays import (
    GOLDEN_RATIO_64,
    from_blobs,
    mix,
    lengths_to_offsets,
    iter_group_batches,
    concat_ranges,
    sum_by_group,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Tables for `bytes.translate` that lowercase A-Z and replace word separators with spaces.
NON_BLANKS = _build_translation_table(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
LETTERS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


class WordHashes(NamedTuple):
    """A flat array of word hashes, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = 1 << 19
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Yield consecutive slices of about `chunk_bytes` bytes, so working arrays fit in the CPU cache."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)) + 8)
    return (texts[start:end] for start, end in iter_group_batches(offsets, chunk_bytes))


def normalize_texts(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to words that are each followed by a single space, and return the bytes and offsets."""
    data, offsets = _translate_bytes(texts, translation_table)
    is_space = data == SPACE
    extra_spaces = np.flatnonzero(is_space & np.concatenate([[True], is_space[:-1]]))
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def tokenize_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> WordHashes:
    """Split texts into words and hash each word. Null texts produce no words."""
    parts = [_hash_words(chunk, translation_table) for chunk in chunks(texts)] or [
        _hash_words(texts, translation_table)
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    return WordHashes(hashes, lengths_to_offsets(counts))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` words, including those that cross text boundaries."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + count]
    return ngrams


def sliding_8byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding-window view that reads the eight bytes starting at each position as one number."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=(1,))


def _translate_bytes(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    # Pad each text with spaces to separate it from the next and keep eight-byte reads at any word in bounds.
    data, offsets = from_blobs(
        pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
    )
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


def _hash_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _translate_bytes(texts, translation_table)
    starts, ends = (
        np.flatnonzero(np.diff(data != SPACE, prepend=False)).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    windows = sliding_8byte_view(data)
    hashes = mix(
        (windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_windows = windows[starts[word_ids] + byte_offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_ids] - byte_offsets, mode="clip"
    )
    hashes[long_words] += sum_by_group(
        mix(tail_windows - byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts),
        np.uint64,
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
