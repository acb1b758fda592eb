"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are cut into pre-tokens.  Blocks of documents keep their pre-tokens as
positions in the block's own word list; the word lists are shuffled so that all
copies of a word meet, each distinct word is encoded once, and the ids go back
to the blocks, where the documents are reassembled by position.  Texts
themselves are never shuffled.

Documents are read twice, once for the words and once for their positions, so they
must come from files or another source that gives each task the same rows again;
a checksum per block tells if it didn't.

Null and empty texts have no tokens.  Repeated rows stay separate documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# How texts are cut into pre-tokens, as published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of the documents whose words are indexed together.
BLOCK_CHARS = 4_000_000
# Longer texts are cut into pieces of about this size, between pre-tokens.
PIECE_CHARS = 250_000

_SPLIT = regex.compile(SPLIT_PATTERN)
# The same pattern for texts whose letters, digits and white space the standard library classes alike.
_LATIN_SPLIT = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_BEYOND_LATIN = re.compile("[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u02c0-\U0010ffff]")
# A single space before a letter, after something else than white space, always begins a pre-token.
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\p{L})")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file (under 1 MB); by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def token_table(ranks: bytes) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    by_bytes = {token: rank for rank, token in token_table(ranks).items()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, piece by piece."""
    split = _SPLIT if _BEYOND_LATIN.search(text) else _LATIN_SPLIT
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = _SAFE_CUT.search(text, at + PIECE_CHARS)
        if not cut:
            break
        yield split.findall(text[at : cut.start()])
        at = cut.start()
    yield split.findall(text[at:] if at else text)


def _squeeze(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4)
    return zstandard.compress(planes.T.tobytes())


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


# One row holds a block's documents (part -1), the others its words or their ids.
BLOCKS = "block long, part int, checksum long, doc_ids array<long>, lengths binary, payload binary"
_ROW = pa.schema(
    [
        ("block", pa.int64()),
        ("part", pa.int32()),
        ("checksum", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def _row(*values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_ROW.names, values))], schema=_ROW)


class _Block:
    """Documents in turn, with the positions of their pre-tokens in a common word list."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.ids: list[int | None] = []
        self.counts: list[int] = []
        self.positions: list[np.ndarray] = []
        self.index: dict[str, int] = {}

    def add(self, doc_id: int | None, text: str) -> None:
        index, count = self.index, 0
        for piece in pre_tokens(text):
            self.positions.append(np.array([index.setdefault(w, len(index)) for w in piece], dtype=np.uint32))
            count += len(piece)
        self.ids.append(doc_id)
        self.counts.append(count)
        self.size += len(text)

    def rows(self, parts: int, words: bool) -> Iterator[pa.RecordBatch]:
        """The word list, one row per part, or else the documents.

        Words are ordered by part; positions follow that order.
        """
        encoded = [w.encode() for w in self.index]
        part = np.array([zlib.crc32(w) % parts for w in encoded], dtype=np.int64)
        order = np.argsort(part, kind="stable")
        checksum = zlib.crc32(b"\0".join(encoded))
        if not words:
            place = np.empty(len(order), dtype=np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            flat = place[np.concatenate(self.positions)] if self.index else place
            yield _row(self.number, -1, checksum, self.ids, _squeeze(np.array(self.counts)), _squeeze(flat))
            return
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        for number in np.flatnonzero(np.diff(bounds)).tolist():
            own = [encoded[i] for i in order[bounds[number] : bounds[number + 1]]]
            sizes = np.array([len(w) for w in own])
            yield _row(self.number, number, checksum, None, _squeeze(sizes), zstandard.compress(b"".join(own)))


def _block_rows(parts: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                block.add(doc_id, text.as_py() or "")
                if block.size >= BLOCK_CHARS:
                    yield from block.rows(parts, words)
                    block = _Block(block.number + 1)
        if block.ids:
            yield from block.rows(parts, words)

    return run


def _encode_words(ranks: bytes):
    """Replace word lists by token ids; a word seen in an earlier block is looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoding(ranks)._encode_single_piece, {}
        for batch in batches:
            for row in batch.to_pylist():
                data, at, found = zstandard.decompress(row["payload"]), 0, []
                for size in _expand(row["lengths"]).tolist():
                    word = data[at : at + size]
                    at += size
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = tuple(encode(word))
                    found.append(ids)
                flat = np.array([i for ids in found for i in ids])
                sizes = np.array([*map(len, found)])
                yield _row(row["block"], row["part"], row["checksum"], None, _squeeze(sizes), _squeeze(flat))

    return run


def decode(ids: np.ndarray, table: dict[int, bytes]) -> bytes:
    """The bytes of token ids, looked up in the table of token bytes."""
    return b"".join(map(table.__getitem__, ids.tolist()))


_TOKENS = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.binary())]
)


def _reassemble(ranks: bytes, with_decoded: bool):
    """Put the ids of a block's words back in the places of its documents."""

    def run(block: pa.Table) -> pa.Table:
        rows = sorted(block.to_pylist(), key=lambda r: r["part"])
        documents, lists = rows[0], rows[1:]
        if len({r["checksum"] for r in rows}) > 1 or documents["part"] >= 0:
            raise ValueError("the documents changed between two reads; write them to files first")
        sizes = np.concatenate([np.zeros(0, "<u4"), *(_expand(r["lengths"]) for r in lists)]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, "<u4"), *(_expand(r["payload"]) for r in lists)])
        starts = np.cumsum(sizes) - sizes
        positions, at, out, totals, texts = _expand(documents["payload"]), 0, [], [], []
        for count in _expand(documents["lengths"]).tolist():
            own = positions[at : at + count]
            at += count
            n = sizes[own]
            ends = np.cumsum(n)
            total = int(ends[-1]) if count else 0
            found = ids[np.arange(total) + np.repeat(starts[own] - ends + n, n)].astype("<u4")
            out.append(found.tobytes())
            totals.append(total)
            if with_decoded:
                texts.append(decode(found, token_table(ranks)))
        columns = [pa.array(documents["doc_ids"], pa.int64()), pa.array(totals), pa.array(out)]
        columns += [pa.array(texts, pa.binary())] * with_decoded
        return pa.Table.from_arrays(columns, names=_TOKENS.names[: len(columns)])

    return run


def encoded_documents(documents: DataFrame, ranks: bytes, with_decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (unsigned 32-bit little-endian) of every whole text.

    ``with_decoded`` adds ``decoded``, the bytes the ids stand for, in the same pass.
    """
    parts = min(4096, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = documents.select("doc_id", "text")
    words = texts.mapInArrow(_block_rows(parts, words=True), BLOCKS)
    ids = words.repartition(parts, "part").mapInArrow(_encode_words(ranks), BLOCKS)
    blocks = texts.mapInArrow(_block_rows(parts, words=False), BLOCKS).unionByName(ids)
    columns = "doc_id long, n_tokens long, token_ids binary" + ", decoded binary" * with_decoded
    return blocks.groupBy("block").applyInArrow(_reassemble(ranks, with_decoded), columns)


def decoded_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` to stored ``token_ids``."""
    fields = encoded.schema
    schema = encoded.withColumn("decoded", encoded["token_ids"]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        for batch in batches:
            column = batch.column(fields.fieldNames().index("token_ids"))
            found = [decode(np.frombuffer(v.as_py() or b"", "<u4"), table) for v in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=schema.fieldNames())

    return encoded.mapInArrow(run, schema)
