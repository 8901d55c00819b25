"""Split texts into pre-tokens and encode them as subword tokens from a ``tokenizers`` vocabulary.

A pre-token is a span of text whose boundaries the tokenizer never merges across, so a text's encoding
is the concatenation of its pre-tokens' encodings. A corpus has far fewer distinct pre-tokens than
words, so each is encoded once and cached.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from standin.llm.spans import (
    Spans,
    TextBuffer,
    byte_class,
    factorize,
    counts_to_offsets,
    ranges,
)

# Bytes that cannot start a Unicode whitespace character in UTF-8.
_BEGINS_WORD = byte_class(bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}))
_PROBE_TEXT = "  It's  2,048 km\tfrom Zürich,\n\n isn't it ?! \u00a0Oui… 東京 x\r\n"
_WORDS_PER_CALL = 64
_WORD_DELIMITER = "`"


class Vocabulary:
    """Wrapper for a tokenizer that either drops whitespace or attaches a space to the following word."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_space = self._ids(" a \t\n\x0b\x0c\rb ") == self._ids(
            "a"
        ) + self._ids("b")
        probe = self.pre_tokens(TextBuffer(pa.array([_PROBE_TEXT])))
        if self.pieces(probe.strings(np.arange(len(probe.starts))))[
            1
        ].tolist() != self._ids(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer merges across spaces, so its texts cannot be cut into pre-tokens"
            )

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def pre_tokens(self, texts: TextBuffer) -> Spans:
        if self._drops_space:
            return texts.words()
        is_start = np.zeros(len(texts.data), bool)
        is_start[:-1] = (texts.data[:-1] == ord(" ")) & texts.mask(_BEGINS_WORD)[1:]
        is_start[texts.offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - 1
        return texts.spans(
            starts, np.minimum(np.append(starts[1:], len(is_start)), text_ends)
        )

    def pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count for each pre-token and a flat array of all token ids."""
        words = [raw.decode(errors="replace") for raw in pre_tokens.to_pylist()]
        if self._drops_space and (batched_result := self._pieces_together(words)):
            return batched_result
        ids_per_word = self._encode(words)
        return np.array([len(ids) for ids in ids_per_word], np.int64), np.fromiter(
            chain.from_iterable(ids_per_word), np.uint32
        )

    def _pieces_together(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words in delimited batches to reduce overhead. Return None if the delimiter is ambiguous."""
        delimiter_ids = self._ids(_WORD_DELIMITER)
        batch_texts = [
            f" {_WORD_DELIMITER} ".join([*batch, ""])
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._encode(batch_texts)), np.uint32)
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return None
        return np.diff(word_ends, prepend=-1) - 1, np.delete(ids, word_ends)

    def _ids(self, text: str) -> list[int]:
        return self._encode([text])[0]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class Encoder:
    """Text encoder that caches token ids in a fixed-size hash table keyed by each pre-token's 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary, slot_bits: int = 22) -> None:
        self.vocabulary = vocabulary
        self._slots = 1 << slot_bits
        self._forget()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where text ``i`` has the token ids ``ids[offsets[i]:offsets[i + 1]]``."""
        spans = self.vocabulary.pre_tokens(texts)
        batch_size = self._slots // 8
        counts = [np.empty(0, np.int64)]
        ids = [np.empty(0, np.uint32)]
        for batch_start in range(0, len(spans.starts), batch_size):
            starts, lengths = self._places(spans, batch_start, batch_start + batch_size)
            counts.append(lengths)
            ids.append(self._pool[ranges(starts, lengths)])
        return counts_to_offsets(np.concatenate(counts))[spans.bounds], np.concatenate(
            ids
        )

    def _places(
        self, spans: Spans, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pool offsets and token counts for spans ``start:end``, encoding any cache misses first."""
        if self._known > self._slots // 2 or self._used > 3 * self._slots:
            self._forget()
        slots = self._claim(np.maximum(spans.hashes[start:end], 1))
        misses = np.flatnonzero(self._starts[slots] == 0)
        misses = misses[factorize(slots[misses])[1]]
        lengths, ids = self.vocabulary.pieces(spans.strings(start + misses))
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, 2 * (self._used + len(ids)))
        self._pool[self._used : self._used + len(ids)] = ids
        self._starts[slots[misses]], self._lengths[slots[misses]] = (
            self._used + counts_to_offsets(lengths)[:-1],
            lengths,
        )
        self._known += len(misses)
        self._used += len(ids)
        return self._starts[slots], self._lengths[slots]

    def _claim(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate each key's slot by linear probing. A stored key of 0 marks an empty slot."""
        slots = keys.view(np.int64) & (self._slots - 1)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % self._slots
        return slots

    def _forget(self) -> None:
        self._keys = np.zeros(self._slots, np.uint64)
        self._starts, self._lengths = np.zeros(self._slots, np.int32), np.zeros(
            self._slots, np.int32
        )
        # Reserve pool index 0 so that a start offset of 0 means "not encoded yet".
        self._pool, self._used, self._known = np.zeros(1, np.uint32), 1, 0


_encoder_cache: dict[int, Encoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer definition, so the file only needs to exist on the driver."""

    definition: Broadcast[str]
    digest: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        content = Path(path).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content.decode()),
            xxhash.xxh3_128_intdigest(content),
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, which is reused across tasks to keep its cache warm."""
        if self.digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.digest] = Encoder(Vocabulary(self.definition.value))
        return _encoder_cache[self.digest]

    def vocabulary(self) -> Vocabulary:
        return self.encoder().vocabulary
