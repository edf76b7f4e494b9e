"""Sets of five-word shingles, hashed with numpy for many texts at once.

Letters A-Z are lower-cased and words are runs of other characters than blanks
and line breaks.  A text of fewer than five words has one shingle, its whole
sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over 64 bits; different inputs stay different."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a polynomial of its bytes, taken from running sums."""
    gap = np.concatenate(([True], _SPACE[data], [True]))
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    powers = np.full(len(data), _BASE)
    inverse = np.full(len(data), _INVERSE)
    if len(data):
        powers[0] = inverse[0] = 1
    sums = np.concatenate(([_U(0)], np.cumsum((_LOWER[data].astype(_U) + _U(1)) * np.cumprod(powers))))
    return starts, mix((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts] + (ends - starts).astype(_U))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the set of text i is ``hashes[bounds[i]:bounds[i + 1]]``, ascending."""
    raw = [(t or "").encode() for t in texts]
    edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
    starts, word = _word_hashes(np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8))
    first = np.searchsorted(starts, edges)  # of each text, its first word
    owner = np.repeat(np.arange(len(raw)), np.diff(first))
    n = max(0, len(word) - SHINGLE + 1)
    joined = word[:n].copy()
    for i in range(1, SHINGLE):
        joined = mix(joined) + word[i:i + n]
    whole = owner[:n] == owner[SHINGLE - 1:]
    hashes, of = [mix(joined[whole])], [owner[:n][whole]]
    for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE)):
        h = word[first[i]:first[i] + 1]
        for w in word[first[i] + 1:first[i + 1]]:
            h = mix(h) + w
        hashes.append(mix(h + _U(first[i + 1] - first[i])))
        of.append(np.array([i]))
    value, text = np.concatenate(hashes), np.concatenate(of)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[fresh], np.searchsorted(text[fresh], np.arange(len(raw) + 1))
