"""Packed training sequences of token ids, written as binary rows.

Documents are tokenised and packed into sequences of a fixed length by
best-fit-decreasing: the longest piece first, each into the fullest sequence
that still has room.  Packing runs inside bounded pools of each task, so no text
is shuffled.  Texts longer than a sequence are split into pieces; nothing is
dropped, and ``doc_ids`` with ``piece_starts`` rebuild every document.

Null and empty texts have no tokens and are in no sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from goalline.llm.bpe import encoding

SEQUENCE_LENGTH = 2048
# Tokens packed together; a larger pool leaves fewer gaps and takes more memory.
POOL_TOKENS = 4_000_000

SEQUENCES = (
    "sequence_id long, token_ids binary, n_tokens int, cumulative_lengths array<int>, "
    "position_resets array<int>, doc_ids array<long>, piece_starts array<long>"
)


class RoomIndex:
    """Open sequences by free room, with a segment tree over the room sizes."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``size``, and its room."""
        node = size + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pieces of each sequence; ``sizes`` lie between 1 and ``length``."""
    index, sequences = RoomIndex(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = index.take(size)
        if found is None:
            found = len(sequences), length
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        index.put(sequence, room - size)
    return sequences


def packed_sequences(documents: DataFrame, ranks: bytes, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per sequence of at most ``length`` tokens.

    ``token_ids`` holds ``length`` little-endian ids, zero after ``n_tokens``
    (16 bits each where the vocabulary allows, else 32).  ``cumulative_lengths``
    starts at 0 and has the end of every segment; ``position_resets`` are the
    places where positions start again from 0.
    """

    def packed(first_id: int, ids: list, texts: list[np.ndarray]) -> Iterator[dict]:
        width = texts[0].dtype
        pieces = [(i, at) for i, t in enumerate(texts) for at in range(0, len(t), length)]
        sizes = np.array([min(length, len(texts[i]) - at) for i, at in pieces], dtype=np.int64)
        for k, own in enumerate(best_fit(sizes, length)):
            ends = np.cumsum(sizes[own])
            row = np.zeros(length, dtype=width)
            row[: ends[-1]] = np.concatenate([texts[i][at : at + length] for i, at in (pieces[p] for p in own)])
            bounds = [0, *ends.tolist()]
            yield {
                "sequence_id": first_id + k,
                "token_ids": row.tobytes(),
                "n_tokens": bounds[-1],
                "cumulative_lengths": bounds,
                "position_resets": bounds[:-1],
                "doc_ids": [ids[pieces[p][0]] for p in own],
                "piece_starts": [pieces[p][1] for p in own],
            }

    schema = pa.schema(
        [
            ("sequence_id", pa.int64()),
            ("token_ids", pa.binary()),
            ("n_tokens", pa.int32()),
            ("cumulative_lengths", pa.list_(pa.int32())),
            ("position_resets", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())),
            ("piece_starts", pa.list_(pa.int64())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks)
        width = "<u2" if own.n_vocab <= 1 << 16 else "<u4"
        next_id, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def flush():
            nonlocal next_id
            rows = list(packed(next_id, ids, texts))
            next_id += len(rows)
            for at in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_pylist(rows[at : at + 1000], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = own.encode_ordinary(text.as_py() or "")
                if tokens:
                    ids.append(doc_id)
                    texts.append(np.array(tokens, dtype=width))
                    size += len(tokens)
                if size >= POOL_TOKENS:
                    yield from flush()
                    ids, texts, size = [], [], 0
        if ids:
            yield from flush()

    return documents.select("doc_id", "text").mapInArrow(run, SEQUENCES)
