"""Word shingles of a text as 64-bit hashes, computed over whole byte arrays.

Words are maximal runs of characters other than space and the five control
characters tab to carriage return; A to Z count as a to z.  White space is
ASCII, so the work can be done on UTF-8 bytes.  A word's hash is a polynomial
in its bytes taken from one running sum over the text, so no word is ever cut
out as a Python string.
"""

from __future__ import annotations

import hashlib

import numpy as np

_BLOCK = 1 << 18  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_CODE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one-to-one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    data = np.frombuffer(text, np.uint8)
    found, at = [], 0
    while at < len(data):
        block = data[at:at + _BLOCK]
        white = _WHITE[block]
        if at + len(block) < len(data):  # end the block at its last white space
            gaps = np.flatnonzero(white)
            if len(gaps) == 0:  # a word of a whole block or more
                end = at + len(block)
                while end < len(data) and not (rest := _WHITE[data[end:end + _BLOCK]]).any():
                    end = min(end + _BLOCK, len(data))
                if end < len(data):
                    end += int(rest.argmax())
                word = data[at:end].tobytes().lower()
                found.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), np.uint64))
                at = end
                continue
            block, white = block[:gaps[-1] + 1], white[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_CODE[block] * _POWER[:len(block)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _INVERSE[starts % _BLOCK]))
        at += len(block)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words.

    A text with fewer words is one shingle, all of it; a text without words,
    or null, has none.
    """
    hashes = word_hashes(text or b"")
    if len(hashes) == 0:
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for offset in range(size):
        total = total * np.uint64(_BASE) + hashes[offset:offset + len(total)]
    return np.unique(mix(total))
