"""Normalize texts into templates of lowercase tokens with typed placeholders for numbers, names and units."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standin.functions.hashing import mix64
from standin.llm.spans import (
    Spans,
    TextBuffer,
    byte_class,
    hash_strings,
    factorize,
    counts_to_offsets,
    ranges,
)

PLAIN, NUMBER, NAME, UNIT = range(4)

# English words classified as numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice thrice
""".split()

# Units of length, area, mass, volume, time, currency and ratio. Plurals formed with "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    mm cm km ft yd acre hectare milligram gram kilogram kilo ton tonne ounce pound mg kg oz lb
    milliliter millilitre liter litre gallon quart pint cup ml second minute hour day week month year sec min hr
    mph kph dollar cent euro yen rupee peso franc usd eur gbp percent degree celsius fahrenheit watt volt joule
""".split()
UNIT_LETTERS = ["m", "g", "l", "h"]

# Common English sentence starters, which are not classified as names even when capitalized.
OPENING_WORDS = """
    a after all an and any are as assume at before both but by calculate can choose compute consider convert could
    describe determine did do does during each estimate evaluate every explain express find for from given he her his
    how i if in is it its let list name of on prove round she should show simplify since so solve some sort suppose
    that the their then there these they this those to using was we were what when where which while who whose why
    with would write you
""".split()

_OPENING_WORDS_ARRAY = pa.array(OPENING_WORDS, pa.large_string())
_NUMBER_WORDS_ARRAY = pa.array(NUMBER_WORDS, pa.large_string())
_UNIT_WORDS_ARRAY = pa.array(
    [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS), *UNIT_LETTERS],
    pa.large_string(),
)
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))
_IS_SEPARATOR = byte_class(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)
_IS_DIGIT = byte_class(string.digits.encode())
_LETTERS = np.frombuffer(string.ascii_letters.encode(), np.uint8)
_WORD_JOINERS = np.frombuffer(b"- \n", np.uint8)
_DIGIT_JOINERS = np.frombuffer(b".,/:", np.uint8)
_IS_SYMBOL_LEAD_BYTE = byte_class(b"\xc2\xe2\xe3")
_IS_CJK_LEAD_BYTE = byte_class(bytes([*range(0xE3, 0xEA), 0xEF, 0xF0]))
# Two-byte UTF-8 prefixes for general punctuation, currency symbols and CJK punctuation.
_SYMBOL_PREFIXES = [0xE280, 0xE282, 0xE380]
# Flattened [start, end) code point ranges for kana and Han characters, and for their punctuation.
_CJK_RANGES = [
    0x3040,
    0x3100,
    0x31F0,
    0x3200,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
]
_WIDE_SYMBOL_RANGES = [
    0x30FB,
    0x30FC,
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
]


@dataclass(frozen=True)
class Templates:
    """A batch of tokenized texts with each token's span, lowercased hash and placeholder type."""

    texts: TextBuffer
    tokens: Spans
    values: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Array) -> Templates:
        """Tokenize a batch of texts and classify each token.

        Punctuation and whitespace act only as separators. Capitalized words are classified as names,
        except for common sentence starters. Digits are split from trailing letters, and consecutive
        number words are merged into one token. Chinese and Japanese are tokenized per character
        because they do not use spaces.
        """
        texts = TextBuffer(chunk)
        tokens = _tokenize(texts)
        codes, unique_indices = factorize(tokens.hashes)
        vocab = tokens.strings(unique_indices).view(pa.large_string())
        lowercased = pc.replace_substring(pc.utf8_lower(vocab), "ß", "ss")
        starts_with_digit = (
            texts.data[tokens.starts[unique_indices]] - np.uint8(ord("0")) < 10
        )
        starts_with_upper = pc.utf8_is_upper(pc.utf8_slice_codeunits(vocab, 0, 1))
        is_capitalized = pc.and_(
            starts_with_upper,
            pc.or_(pc.utf8_is_title(vocab), pc.invert(pc.utf8_is_upper(vocab))),
        )
        masks = (
            *(
                pc.is_in(lowercased, lexicon)
                for lexicon in (
                    _NUMBER_WORDS_ARRAY,
                    _UNIT_WORDS_ARRAY,
                    _OPENING_WORDS_ARRAY,
                )
            ),
            is_capitalized,
        )
        is_number_word, *other_masks = (
            mask.to_numpy(zero_copy_only=False) for mask in masks
        )
        kinds = np.select(
            [starts_with_digit | is_number_word, *other_masks],
            [NUMBER, UNIT, PLAIN, NAME],
            PLAIN,
        )
        templates = cls(
            texts, tokens, hash_strings(lowercased)[codes], kinds.astype(np.int8)[codes]
        )
        return templates._folded(np.flatnonzero(is_number_word[codes]))

    def with_whole_names(self) -> Templates:
        """Merge consecutive name tokens, such as a first name and a surname, into a single token."""
        return self._folded(np.flatnonzero(self.kinds == NAME))

    def _folded(self, indices: np.ndarray) -> Templates:
        """Merge the tokens at ``indices`` that are in the same text and separated by one space, hyphen or newline."""
        texts = self.texts
        starts = self.tokens.starts
        ends = self.tokens.ends
        tails = indices[1:][np.diff(indices) == 1]
        is_joined = (starts[tails] == ends[tails - 1] + 1) & np.isin(
            texts.data[ends[tails - 1]], _WORD_JOINERS
        )
        if not len(tails := tails[is_joined & ~np.isin(starts[tails], texts.offsets)]):
            return self
        hashes = self.values.copy()
        heads = np.maximum.accumulate((tails - 1) * (np.diff(tails, prepend=-1) > 1))
        np.add.at(hashes, heads, mix64(hashes[tails] + (tails - heads).view(np.uint64)))
        tokens = texts.spans(np.delete(starts, tails), np.delete(ends, tails - 1))
        return Templates(
            texts, tokens, np.delete(hashes, tails), np.delete(self.kinds, tails)
        )

    def canonical(self) -> np.ndarray:
        """Return the token hashes with numbers, names and units replaced by their placeholder hashes."""
        return np.where(self.kinds == PLAIN, self.values, _PLACEHOLDERS[self.kinds])

    def characters(self) -> np.ndarray:
        """Count the code points in each text's tokens."""
        cum_chars = counts_to_offsets(
            np.frombuffer(self.tokens.raw, np.uint8) >> 6 != 2
        )
        return np.diff(
            counts_to_offsets(
                cum_chars[self.tokens.ends] - cum_chars[self.tokens.starts]
            )[self.tokens.bounds]
        )


def _tokenize(texts: TextBuffer) -> Spans:
    digit_offsets = np.flatnonzero(texts.mask(_IS_DIGIT))
    is_separator = _separator_mask(texts, digit_offsets)
    char_starts = np.flatnonzero(texts.mask(_IS_CJK_LEAD_BYTE))
    suffix_starts = digit_offsets[np.isin(texts.data[digit_offsets + 1], _LETTERS)] + 1
    if not len(char_starts) and not len(suffix_starts):
        return texts.runs_between(is_separator)

    n_bytes = np.where(texts.data[char_starts] < 0xF0, 3, 4)
    code_points = np.frombuffer(
        texts.data[ranges(char_starts, n_bytes)].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    is_symbol, is_cjk = (
        np.searchsorted(bounds, code_points, "right") % 2 == 1
        for bounds in (_WIDE_SYMBOL_RANGES, _CJK_RANGES)
    )
    is_separator[ranges(char_starts[is_symbol], n_bytes[is_symbol])] = True
    is_boundary = np.diff(is_separator, prepend=True)
    is_boundary[suffix_starts] = is_boundary[char_starts[is_cjk]] = is_boundary[
        (char_starts + n_bytes)[is_cjk]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(~is_separator[boundaries])
    return texts.spans(boundaries[token_indices], boundaries[token_indices + 1])


def _separator_mask(texts: TextBuffer, digit_offsets: np.ndarray) -> np.ndarray:
    is_separator = texts.mask(_IS_SEPARATOR).copy()
    between_digits = digit_offsets[:-1][np.diff(digit_offsets) == 2] + 1
    is_separator[
        between_digits[np.isin(texts.data[between_digits], _DIGIT_JOINERS)]
    ] = False

    char_starts = np.flatnonzero(texts.mask(_IS_SYMBOL_LEAD_BYTE))
    prefixes = (
        texts.data[char_starts].astype(np.int64) << 8 | texts.data[char_starts + 1]
    )
    is_separator[char_starts[prefixes >> 8 == 0xC2, None] + np.arange(2)] = True
    is_separator[
        char_starts[np.isin(prefixes, _SYMBOL_PREFIXES), None] + np.arange(3)
    ] = True
    return is_separator
