"""Word shingles of whole text batches as 64-bit hashes, computed with NumPy.

Words are runs of non-white-space bytes after lower-casing A-Z.  A word's hash is a
polynomial over its bytes, taken from one running sum per buffer, so no Python code
runs per word.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_PIECE = 1 << 16       # bytes hashed at once, few enough for a processor's cache
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_VALUE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(n, base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


def _hash_piece(buf: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = ~blank[buf]
    edge = np.diff(word.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    total = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[buf] * _power(_BASE, len(buf)), out=total[1:])
    inverse = _power(pow(_BASE, -1, 2**64), len(buf))
    return mix((total[end] - total[start]) * inverse[start]), start, end


def scan_words(texts: list[str | None], blank: np.ndarray = BLANK) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in order: the texts' bytes, each word's hash, start and end, and the index of each text's first word.

    The last array has one value more than there are texts.  ``blank`` says of each byte whether it stands
    between words; a line feed must.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    first = np.cumsum([0, *(len(r) + 1 for r in raw)])
    data = b"\n".join([*raw, b""])
    buf = np.frombuffer(data, dtype=np.uint8)
    found, at = [], 0
    while at < len(buf):
        end = min(at + _PIECE, len(buf))
        while end < len(buf) and not blank[buf[end]]:  # a piece ends between words
            end += 1
        hashes, starts, ends = _hash_piece(buf[at:end], blank)
        found.append((hashes, starts + at, ends + at))
        at = end
    if not found:
        return data, np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(len(texts) + 1, np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return data, hashes, starts, ends, np.searchsorted(starts, first)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text with one to four words has one shingle, its whole sequence; a text without
    words has none.
    """
    _, words, _, _, first = scan_words(texts)
    step = _power(_STEP, WIDTH)
    total = np.zeros(max(0, len(words) - WIDTH + 1), dtype=np.uint64)
    for j in range(WIDTH if len(total) else 0):
        total += words[j:j + len(total)] * step[j]
    total = mix(total)
    out = []
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= WIDTH:
            out.append(np.unique(total[lo:hi - WIDTH + 1]))
        elif hi > lo:
            whole = (words[lo:hi] * step[:hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
