"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SLICE = 1 << 17  # bytes hashed at a time; fits a processor's cache
_BASE = 0x9E3779B97F4A7C15
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PLACE = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3], np.uint64)
# Space and the control characters from tab to carriage return.
_BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(max(n, _SLICE) + 1, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.multiply.accumulate(factors))
    return _POWERS


def _mixed(h: np.ndarray) -> np.ndarray:
    for shift, factor in zip((30, 27), _MIX, strict=True):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of a stretch of bytes that cuts none."""
    letter = np.concatenate([[False], ~_BLANK[raw], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    return starts, _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles, ascending.

    A-Z count as a-z; words lie between ASCII white space.  A text of fewer
    than five words has its whole sequence for a single shingle, one without
    words has none.
    """
    raws = [(text or "").encode().lower() for text in texts]
    buffer = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
    begins = np.cumsum([0, *(len(raw) + 1 for raw in raws)])
    starts, hashes, at = [], [], 0
    while at < len(buffer):
        end = min(at + _SLICE, len(buffer))
        while not _BLANK[buffer[end - 1]]:
            more = np.flatnonzero(_BLANK[buffer[end : end + _SLICE]])
            end = end + int(more[0]) + 1 if len(more) else min(end + _SLICE, len(buffer))
        own, h = _word_hashes(buffer[at:end])
        starts.append(own + at)
        hashes.append(h)
        at = end
    words = np.concatenate(hashes)
    firsts = np.searchsorted(np.concatenate(starts), begins)
    full = max(0, len(words) - SHINGLE_WORDS + 1)
    sums = np.zeros(full, np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += words[k : k + full] * _PLACE[k]
    shingles, sets = _mixed(sums), []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        n = last - first
        if n >= SHINGLE_WORDS:
            own = np.sort(shingles[first : last - SHINGLE_WORDS + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            whole = (words[first:last] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(_mixed(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
