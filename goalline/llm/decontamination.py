"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: its hash ignores some of them, so
a passage with replaced words still shares hashes with its benchmark item.
Equal hashes are joined, and the words around every hit are compared one by one.

Items shorter than a mask are found where all their words follow each other in a
text.  Null and empty texts share nothing, and items of fewer than ``SHORTEST``
words are too short to tell a leak from chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import written
from goalline.llm.words import mix, word_hashes

# Words at 0 are ignored.
MASKS = ("110110011", "111001011", "101110101")
SPAN = 9
SHORTEST = 5

# Words compared on either side of a hit.
REACH = 24
# A leak has this many equal words (or this share of a shorter item) ...
LEAK_WORDS = 12
# ... in a stretch where at least this share of the words is equal.
LEAK_SHARE = 0.8

# Bits of the filter that training hashes pass before they are joined: 2 MB at any benchmark size.
FILTER_BITS = 24


def seed_hashes(words: np.ndarray, offsets: np.ndarray, short: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per mask, its length, the positions whose span lies inside one text, and their hashes.

    So also for spans of ``short`` lengths, all of whose words count.
    """
    for number, mask in enumerate([*MASKS, *("1" * length for length in short)]):
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
        positions = np.flatnonzero(left >= len(mask))
        total = np.full(n, np.uint64(number + 1 if len(mask) == SPAN else 100 + len(mask)))
        for k, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
        yield len(mask), positions, mix(total[positions])


def _windows(words: np.ndarray, offsets: np.ndarray, text: np.ndarray, at: np.ndarray, beyond: int) -> np.ndarray:
    """Short word hashes around ``at``, with ``beyond`` outside of the text."""
    places = at[:, None] + np.arange(-REACH, SPAN + REACH)
    outside = (places < offsets[text][:, None]) | (places >= offsets[text + 1][:, None])
    short = (words >> np.uint64(33)).astype(np.int32)[np.clip(places, 0, len(words) - 1)]
    return np.where(outside, np.int32(beyond), short)


def _hits(id_column: str, beyond: int, passes: np.ndarray | None, short: tuple[int, ...]):
    """Seed hashes of texts that pass the filter, with the words around them.

    Without a filter, texts shorter than a mask give the hash of all their words, and others none of short spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column)
            for first, _, words, offsets in word_hashes(batch.column("text").to_pylist()):
                sizes = np.repeat(np.diff(offsets), np.diff(offsets))
                for length, positions, hashes in seed_hashes(words, offsets, short):
                    if passes is None:
                        whole = np.minimum(sizes[positions], SPAN) == length
                        positions, hashes = positions[whole], hashes[whole]
                    else:
                        slot = hashes >> np.uint64(64 - FILTER_BITS)
                        kept = passes[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                        positions, hashes = positions[kept == 1], hashes[kept == 1]
                    for part in range(0, len(positions), 50_000):
                        at = positions[part : part + 50_000]
                        text = np.searchsorted(offsets, at, side="right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [
                                ids.take(pa.array(first + text)),
                                pa.array(hashes[part : part + 50_000].view(np.int64)),
                                pa.array(np.diff(offsets)[text], pa.int64()),
                                pa.array([w.tobytes() for w in _windows(words, offsets, text, at, beyond)], pa.binary()),
                            ],
                            names=[id_column, "seed", "n_words", "around"],
                        )

    return run


def _filter(seeds: DataFrame) -> np.ndarray:
    """A fixed-size bitmap of the leading bits of all seeds."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    byte = slot.bitwiseAND(7).cast("int")
    bits = (
        seeds.groupBy(F.shiftright(slot, 3).alias("byte"))
        .agg(F.bit_or(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), byte + 1)).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    out[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return out


def equal_words(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The most equal words in a stretch around the seed with at least ``LEAK_SHARE`` of them equal."""
    same = (ours == theirs).astype(np.int32)
    before = np.concatenate([np.zeros((len(same), 1), np.int32), same[:, :REACH][:, ::-1].cumsum(1)], axis=1)
    middle = same[:, REACH : REACH + SPAN].sum(1)
    after = np.concatenate([np.zeros((len(same), 1), np.int32), same[:, REACH + SPAN :].cumsum(1)], axis=1)
    equal = before[:, :, None] + after[:, None, :] + middle[:, None, None]
    steps = np.arange(REACH + 1)
    length = SPAN + steps[:, None] + steps[None, :]
    return np.where(equal >= LEAK_SHARE * length, equal, 0).max(axis=(1, 2))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = 4 * (2 * REACH + SPAN)
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            rows = batch.slice(at, 5000)
            ours, theirs = (
                np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int32).reshape(-1, width // 4)
                for c in ("around", "item_around")
            )
            words = rows.column("item_words").to_numpy()
            found, needed = equal_words(ours, theirs), np.minimum(LEAK_WORDS, np.ceil(LEAK_SHARE * words))
            # of an item shorter than a mask, every word must be equal
            differ = (ours != theirs)[:, REACH : REACH + SPAN] & (np.arange(SPAN) < words[:, None])
            found = np.where(words < SPAN, np.where(differ.any(1), 0, words), found)
            kept = pa.array(found >= needed)
            out = pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("item_id"), pa.array(found, pa.int32())],
                names=["doc_id", "item_id", "equal_words"],
            )
            yield out.filter(kept)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains a passage of.

    ``equal_words`` is the longest verified stretch, at most ``2 * REACH + SPAN``.
    """
    item = benchmark.schema["item_id"].dataType.simpleString()
    document = documents.schema["doc_id"].dataType.simpleString()
    seeds = written(
        benchmark.select("item_id", "text").mapInArrow(
            _hits("item_id", -1, None, tuple(range(SHORTEST, SPAN))), f"item_id {item}, seed long, n_words long, around binary"
        ),
        "benchmark-seeds",
    )
    short = tuple(sorted(r.n_words for r in seeds.where(F.col("n_words") < SPAN).select("n_words").distinct().collect()))
    hits = documents.select("doc_id", "text").mapInArrow(
        _hits("doc_id", -2, _filter(seeds), short), f"doc_id {document}, seed long, n_words long, around binary"
    )
    theirs = seeds.select("item_id", "seed", F.col("n_words").alias("item_words"), F.col("around").alias("item_around"))
    pairs = hits.drop("n_words").join(theirs, "seed").drop("seed")
    checked = pairs.mapInArrow(_verified, f"doc_id {document}, item_id {item}, equal_words int")
    return checked.groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    leaked = written(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "leaked-documents")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
