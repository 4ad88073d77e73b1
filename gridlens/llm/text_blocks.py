"""Vectorised views of Arrow text columns: bytes, words and word hashes of many texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are handled together up to this many bytes; a longer text forms a block alone.
BLOCK_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
# White space and every other ASCII byte that is no letter or digit.
NOT_WORD = (_BYTES < 48) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 128))
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai scripts, Balinese, Kana and
# Bopomofo, Han, Javanese.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
            (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xA980, 0xA9DF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
_GAP, _LETTER, _ALONE, _MARK = range(4)
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 .. ``size`` of the hash base, or of its inverse, modulo 2^64."""
    size = max(BLOCK_BYTES + 1, 1 << (size - 1).bit_length() if size > 1 else 1)
    return _powers(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix hashes modulo 2^64 of bytes: entry i covers ``data[:i]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data))[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    return (prefix[ends] - prefix[starts]) * powers(len(prefix), inverse=True)[starts]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``first row, end row, bytes, offsets`` of runs of texts; null texts are empty."""
    n = len(texts)
    if not n:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, n)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, bounds`` of the words between ASCII white space, or between the bytes that
    the table ``gaps`` marks; no word crosses a text.

    Text i of the block has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    word = ~gaps[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z taken as a-z."""
    return mix(span_hashes(prefix_hashes(LOWER[data]), starts, ends))


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """By code point: between words, part of a word, a word alone, or a mark on such a character."""
    kinds = np.full(0x110000, _LETTER, np.uint8)
    kinds[:128] = np.where(NOT_WORD[:128], _GAP, _LETTER)
    for low, high in UNSPACED:
        kinds[low:high + 1] = _ALONE
    for code in range(128, 0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category in ("Cc", "Cf"):
            kinds[code] = _GAP
        elif category[0] == "M" and kinds[code] == _ALONE:
            kinds[code] = _MARK
    return kinds


def spoken_word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, between white space and punctuation of any script.

    In scripts written without spaces every character, with its marks, is a word.
    """
    wide = np.flatnonzero(data >= 0xC0)
    if not len(wide):
        return word_spans(data, offsets, NOT_WORD)
    lead = data[wide].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    kind = _character_kinds()[data & 0x7F]
    for i in (1, 2, 3):
        more = size > i
        code[more] = code[more] << 6 | (data[wide[more] + i] & 0x3F)
    found = _character_kinds()[code]
    for i in range(4):
        more = size > i
        kind[wide[more] + i] = found[more]
    word = kind != _GAP
    first = word.copy()
    first[1:] &= ~(word[:-1] & ((kind[1:] == _MARK) | ((kind[1:] == _LETTER) & (kind[:-1] == _LETTER))
                                | ((data[1:] & 0xC0) == 0x80)))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= first[1:] | ~word[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
