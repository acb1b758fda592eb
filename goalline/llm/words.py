"""Vectorised word and shingle hashes of whole texts.

A word is a maximal run of ASCII letters and digits and of any non-ASCII
characters, in lower case.  Every word gets a 64-bit hash from prefix sums over
the bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Characters hashed at once; bounds the working memory of a task.
SLICE_CHARS = 1 << 18

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_UP = _powers(_BASE, 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the longest slice so far."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _UP, _DOWN


def _slices(text: str) -> Iterator[str]:
    """Cut a text at white space into slices of at most ``SLICE_CHARS``.

    A single word longer than a slice is cut too, at the same place in every copy.
    """
    at = 0
    while len(text) - at > SLICE_CHARS:
        cut = max(text.rfind(" ", at + 1, at + SLICE_CHARS), text.rfind("\n", at + 1, at + SLICE_CHARS))
        cut = cut if cut > at else at + SLICE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


def _hash_joined(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several slices, and the number of words in each."""
    encoded = [p.lower().encode("utf-8", "surrogatepass") for p in parts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = _WORD_BYTE[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, hashes, offsets)`` for consecutive groups of texts.

    Text ``i`` of ``first <= i < last`` has the words
    ``hashes[offsets[i - first]:offsets[i - first + 1]]``.  None counts as empty.
    """
    first, parts, owner, size = 0, [], [], 0

    def flush(last: int):
        hashes, counts = _hash_joined(parts) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        per_text = np.bincount(np.asarray(owner, dtype=np.int64), weights=counts, minlength=last - first)
        return first, last, hashes, np.concatenate([[0], np.cumsum(per_text.astype(np.int64))])

    for i, text in enumerate(texts):
        text = text or ""
        if len(text) > SLICE_CHARS:
            if i > first:
                yield flush(i)
            found = [_hash_joined([s])[0] for s in _slices(text)]
            hashes = np.concatenate(found)
            yield i, i + 1, hashes, np.array([0, len(hashes)])
            first, parts, owner, size = i + 1, [], [], 0
            continue
        parts.append(text)
        owner.append(i - first)
        size += len(text)
        if size >= SLICE_CHARS:
            yield flush(i + 1)
            first, parts, owner, size = i + 1, [], [], 0
    if len(texts) > first:
        yield flush(len(texts))


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and their offsets.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    n = len(hashes)
    if n == 0:
        return hashes, offsets.copy()
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    out = padded[:n] * factors[0]
    for k in range(1, width):
        out += padded[k : k + n] * factors[k]
    made = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[offsets[i] : offsets[i + 1]]
        out[offsets[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    new = np.concatenate([[0], np.cumsum(made)])
    keep = np.arange(new[-1]) - np.repeat(new[:-1], made) + np.repeat(offsets[:-1], made)
    return mix(out[keep]), new


def occurrence_labelled(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Tell repeated values of one text apart: the n-th occurrence gets its own hash."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    key = values ^ mix(text + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
    if new.all():
        return values
    at = np.arange(len(ranked))
    nth = np.empty(len(ranked), dtype=np.uint64)
    nth[order] = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    return np.where(nth > 0, mix(values + nth * np.uint64(_BASE)), values)
