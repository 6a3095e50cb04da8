"""Word shingles and word stems of a text as 64-bit hashes, computed a whole text at a time.

Words are maximal runs of anything but ASCII white space, with A-Z lower-cased.  A word's
hash is a polynomial over its bytes, read off one running sum per piece of text, so no
Python object is made per word.  Two different shingles share a hash with a chance of
about one in 2**64.

Stems are the first characters of words.  Scripts that put no spaces between words, and runs
too long for a word, are read as overlapping pieces, so that no part of them is left out.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

import numpy as np

PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Characters of a stem, and from how many on a run is cut into pieces of that size.
STEM = 5
LONGEST_WORD = 30
#: Piece size by range of code points, for scripts without spaces or with short words.
_PIECES = [
    (2, [(0x3005, 0x3007), (0x3041, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xAC00, 0xD7A3), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
         (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]),
    (4, [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF)]),
]
_BREAK = re.compile(r"[\s.,;:!?\u3001\u3002\uff01\uff0c\uff1f]")
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 14), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if n <= 2 * PIECE:
            _powers[name] = have
    return have[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values)), out=total[1:])
    return _mix((total[end] - total[start]) * _power("down", _INVERSE, len(values) + 1)[start])


def _piece_words(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(b) + 2, np.int8)
    inside[1:-1] = ~_SPACE[b]
    edge = np.flatnonzero(np.diff(inside))
    start, end = edge[::2], edge[1::2]
    return _span_hashes(_BYTES[b], start, end)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order; long texts are read in pieces cut at spaces."""
    data = text.encode("utf-8", "surrogatepass").lower()
    if len(data) <= PIECE:
        return _piece_words(data)
    out, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        out.append(_piece_words(data[at:end]))
        at = end
    return np.concatenate(out)


@cache
def _piece_sizes() -> np.ndarray:
    """By code point: the size of its pieces, or 0 if it ends words.  Emoji and the like stand alone."""
    sizes = {"L": STEM, "M": STEM, "N": STEM}
    kinds = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter((1 if k == "So" else sizes.get(k[0], 0) for k in kinds), np.uint8, sys.maxunicode + 1)
    for size, ranges in _PIECES:
        for first, last in ranges:
            part = table[first : last + 1]
            part[part == STEM] = size
    table[0xFE00:0xFE10] = 0  # variation selectors
    return table


def _piece_stems(text: str) -> tuple[np.ndarray, int]:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.zeros(len(points) + 2, np.uint8)
    sizes[1:-1] = _piece_sizes()[points]
    edge = np.flatnonzero(sizes[1:] != sizes[:-1])
    start, end = edge[:-1], edge[1:]
    size = sizes[start + 1].astype(np.int64)
    start, end, size = start[size > 0], end[size > 0], size[size > 0]
    length = end - start
    cut = (size < STEM) | (length > LONGEST_WORD)
    n = np.where(cut, np.maximum(1, length - size + 1), 1)
    first = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    last = np.minimum(first + np.repeat(size, n), np.repeat(end, n))
    return _span_hashes(_mix(points + _BASE), first, last), int(np.where(cut, -(-length // size), 1).sum())


def stem_hashes(text: str) -> tuple[np.ndarray, int]:
    """One hash per stem or piece of ``text``, in order, and about how many words these are."""
    text, found, at = text.lower(), [], 0
    while at < len(text) or not found:
        gap = _BREAK.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        found.append(_piece_stems(text[at:end]))
        at = end
    return np.concatenate([codes for codes, _ in found]), sum(n for _, n in found)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct ``size``-word shingles, sorted.  Fewer words make one shingle; none make none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    h = np.full(n, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        h = (h + words[k : k + n]) * _BASE
        h ^= h >> np.uint64(29)
    h = np.sort(_mix(h))
    return h[np.concatenate([[True], h[1:] != h[:-1]])]
