"""Executor-side array helpers for chunking batches and tokenizing texts into word hashes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this many bytes so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# SplitMix64 multipliers. All are odd, and therefore invertible modulo 2 ** 64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

# Punctuation is offset past the Unicode range to distinguish it from letters.
_PUNCTUATION_CODE_BASE = 0x110000

# Sorted [start, end) code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_BOUNDS = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai and Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts and Buginese
        (0x1B00, 0x1B80),  # Balinese
        (0x3000, 0x3130),  # Kana and Bopomofo
        (0x31A0, 0x3200),  # Kana and Bopomofo extensions
        (0x3400, 0xA4D0),  # Han and Yi
        (0xA980, 0xAA00),  # Javanese
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, strings) chunks of about ``chunk_bytes``. Texts must be non-null and are never split."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield row_slice, texts[row_slice].to_pylist()


class CharNormalizer:
    """Lowercases letters, optionally gives ``digits`` and ``punctuation`` their own codes, and maps the rest to 0."""

    def __init__(self, digits: bool, punctuation: bool = False):
        code_points = np.arange(0x110000, dtype=np.uint32)
        characters = code_points.view("U1")
        is_word_char = (
            np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
        )
        self._folded = np.where(is_word_char, code_points, 0)
        if punctuation:
            is_punctuation = ~is_word_char & ~np.strings.isspace(characters)
            self._folded[is_punctuation] = (
                code_points[is_punctuation] + _PUNCTUATION_CODE_BASE
            )
        uppercase = np.flatnonzero(is_word_char & np.strings.isupper(characters))
        self._folded[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]

    def fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized codes, with a zero before, between and after the texts, and those separators' offsets."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        return self._folded.take(code_points), sizes_to_offsets(
            [len(text) + 1 for text in texts]
        )


class WordBatch(NamedTuple):
    """The words of a batch of texts, in order. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


class WordHasher:
    """Tokenizes text into alphanumeric runs, each with a case-insensitive 64-bit hash. Create one instance per task.

    With ``punctuation``, runs of other non-whitespace characters also count as words. With ``split_unspaced``,
    each character of a script written without spaces, such as Chinese, is a separate word.
    """

    def __init__(self, punctuation: bool = False, split_unspaced: bool = False):
        self._split_unspaced = split_unspaced
        self._alphabet = CharNormalizer(digits=True, punctuation=punctuation)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> WordBatch:
        """Tokenize and hash ``texts``. Word starts and lengths are measured in code points within each text."""
        codes, separators = self._alphabet.fold(texts)
        in_word = codes != 0
        is_punctuation = codes >= _PUNCTUATION_CODE_BASE
        is_boundary = (in_word[1:] != in_word[:-1]) | (
            is_punctuation[1:] != is_punctuation[:-1]
        )
        if self._split_unspaced:
            candidates = np.flatnonzero(codes >= int(_UNSPACED_SCRIPT_BOUNDS[0]))
            unspaced = candidates[
                np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, codes[candidates], "right") % 2
                == 1
            ]
            is_boundary[unspaced - 1] = is_boundary[unspaced] = True
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self._reserve(len(codes))
        # Polynomial hash: sum each word's terms, then scale by the inverse power to make it position-independent.
        sums = np.add.reduceat(codes * self._powers[: len(codes)], starts)
        hashes = mix64(sums * self._inverse_powers[starts])
        bounds = np.searchsorted(starts, separators)
        return WordBatch(
            hashes,
            bounds,
            starts - np.repeat(separators[:-1] + 1, np.diff(bounds)),
            ends - starts,
        )

    def _reserve(self, size: int) -> None:
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
            )
