"""Document fingerprints that compare texts of very different length.

A fingerprint keeps every five-word shingle hash below a fixed share of the hash
range, so a longer text keeps more of them, fingerprints of parts can be merged,
and shared content can be estimated in either direction.  Short texts use a
larger share, halved until 1/16 is reached; two fingerprints are compared at the
smaller share of both.  A shingle that a text repeats counts once per occurrence.

Null and empty texts, and texts without words, have the fingerprint ``0:``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from goalline.llm.words import occurrence_labelled, shingles, word_hashes

# The share kept of a long text is 2 ** -HALVINGS.
HALVINGS = 4
# Texts keep a larger share while they would retain fewer hashes than this.
SHORT_HASHES = 64


def _halvings(count: int) -> int:
    return min(HALVINGS, max(0, (count // SHORT_HASHES).bit_length() - 1))


def _write(hashes: np.ndarray, halvings: int) -> str:
    return f"{halvings}:" + hashes.astype(">u4").tobytes().hex()


def _read(fingerprint: str) -> tuple[np.ndarray, int]:
    halvings, _, hashes = fingerprint.partition(":")
    return np.frombuffer(bytes.fromhex(hashes), ">u4"), int(halvings)


def _below(hashes: np.ndarray, halvings: int) -> np.ndarray:
    return hashes[hashes >> np.uint32(32 - halvings) == 0] if halvings else hashes


def _common(a: str, b: str) -> tuple[int, int, int]:
    """Hashes in both, in ``a`` and in ``b``, at the smaller share."""
    (x, p), (y, q) = _read(a), _read(b)
    x, y = _below(x, max(p, q)), _below(y, max(p, q))
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


def merge_fingerprints(a: str, b: str) -> str:
    """The fingerprint of both texts' shingles together."""
    (x, p), (y, q) = _read(a), _read(b)
    return _write(np.union1d(_below(x, max(p, q)), _below(y, max(p, q))), max(p, q))


def fingerprints_of(texts: list[str | None]) -> list[str]:
    out = []
    for _, _, words, offsets in word_hashes(texts):
        pieces, bounds = shingles(words, offsets)
        top = (occurrence_labelled(pieces, bounds) >> np.uint64(32)).astype(np.uint32)
        for first, last in zip(bounds[:-1], bounds[1:]):
            halvings = _halvings(int(last - first))
            out.append(_write(np.unique(_below(top[first:last], halvings)), halvings))
    return out


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of every whole text; equal texts have equal ones."""
    return pd.Series(fingerprints_of(texts.tolist()), dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared hashes as a share of all hashes of both (0 to 1); 1 for equal fingerprints."""

    def share(x: str, y: str) -> float:
        if x == y:
            return 1.0
        both, ours, theirs = _common(x, y)
        return both / max(1, ours + theirs - both)

    return pd.Series([share(x, y) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(DoubleType())
def containment(part: pd.Series, whole: pd.Series) -> pd.Series:
    """The share of the first text's hashes that the second one has; 0 if it kept none."""
    found = [_common(x, y) for x, y in zip(part, whole)]
    return pd.Series([both / max(1, ours) for both, ours, _ in found], dtype=float)
