"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from standin.functions.hashing import mix64

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64)
_LONG_SPAN = 48


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for ``TextBuffer.mask`` that matches the given byte values."""
    return bytes(value in members for value in range(256))


IS_SPACE = byte_class(WHITE_SPACE)


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each terminated by a newline. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array) -> None:
        self.parts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.raw = b"\n".join([*self.parts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = counts_to_offsets([len(part) + 1 for part in self.parts])

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs_between(self.mask(IS_SPACE))

    def runs_between(self, is_separator: np.ndarray) -> Spans:
        """Return the maximal runs of non-separator bytes. Newlines must be marked as separators."""
        boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.raw, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges of ``raw``. Spans ``bounds[i] : bounds[i + 1]`` belong to text ``i``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.raw, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at the given indices."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.raw)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(2 * indices)


def hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a deterministic, platform-independent 64-bit hash of each byte range."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    first_block = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.view(np.uint64) * _WINDOW_BASE)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(raw[starts[index] : ends[index]])
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, matching the output of ``hash_ranges`` for the same bytes."""
    if not len(strings):
        return np.empty(0, np.uint64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return hash_ranges(data_buffer.to_pybytes(), offsets[:-1], offsets[1:])


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, including windows that cross text boundaries."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _WINDOW_BASE
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def within_one_text(text_ids: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the ``sliding_hashes`` windows that do not cross a text boundary."""
    end_text_ids = text_ids[width - 1 :]
    return text_ids[: len(end_text_ids)] == end_text_ids


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's zero-based code and the index of one occurrence per code."""
    encoded = pc.dictionary_encode(pa.array(values))
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
