"""Piece BPE as the sentencepiece library encodes it, found by backtracking instead of by merging.

In an encoding, every two neighbouring pieces stay apart when their joined text is
merged by itself, and a text has only one such split.  So pieces are laid from the
left, the longest first.  A piece that doesn't stay apart from its predecessor gives
way to a shorter one; a place from which no piece leads on is marked as failed, and
the piece before it gives way in turn.  The longest pieces come from an Aho-Corasick
automaton in one pass, and results of merging two pieces are remembered.

Texts are cut before spaces, which no piece continues over, and a task remembers the
words it has met.  Characters without a piece become byte pieces.  Null and empty
texts have no tokens.  Nothing is shuffled, and rows keep their other columns out.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
# Words and neighbouring pieces that a task remembers.
KNOWN_WORDS = 500_000
KNOWN_PAIRS = 300_000

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def read_model(path: str | None = None) -> bytes:
    """The model file (under 1 MB); by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts with the pieces and scores of a BPE model with byte pieces."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, sizes = self.library, range(self.library.get_piece_size())
        plain = [i for i in sizes if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.packed = {piece: struct.pack("<i", i) for piece, i in self.ids.items()}
        self.packed_bytes = [struct.pack("<i", lib.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self._check_model()
        self.stays_apart = lru_cache(KNOWN_PAIRS)(lambda a, b: self.merged(a + b) == [a, b])
        # Runs of spaces share one score and are merged directly; no other piece is reached through them.
        self.reached = {p for p in self.ids if p.strip(SPACE) and self.merged(p) == [p]} | {SPACE}
        self.automaton = ahocorasick.Automaton()
        for piece in self.reached:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.reached), None) for p in self.reached}
        self.known: dict[str, bytes] = {}

    def _check_model(self) -> None:
        words = [p for p in self.ids if p.strip(SPACE)]
        if any(SPACE in p[1:] for p in words) or len({self.scores[p] for p in words}) < len(words):
            raise ValueError("pieces that continue over a space or share a score are not supported")
        if min(map(self.scores.get, words)) <= max((self.scores[p] for p in self.ids if len(p) > 1 and not p.strip(SPACE)), default=-np.inf):
            raise ValueError("runs of spaces must score below all other pieces")
        if self.library.normalize("  ﬁ  a ") != f"{SPACE * 3}ﬁ{SPACE * 2}a{SPACE}" or struct.pack("<i", self.library.unk_id()) in self.packed_bytes:
            raise ValueError("the model must leave texts as they are, but for a space before them, and have all byte pieces")

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, those of the best score first, then the leftmost."""
        ends = list(range(1, len(text) + 1))  # where the piece that begins at a place ends; 0 within a piece
        before = list(range(-1, len(text) - 1))
        queue: list[tuple] = []

        def offer(left: int) -> None:
            right = ends[left] if left >= 0 else len(text)
            if right < len(text) and (score := self.scores.get(text[left : ends[right]])) is not None:
                heapq.heappush(queue, (-score, left, right, ends[right]))

        for left in range(len(text)):
            offer(left)
        while queue:
            _, left, right, end = heapq.heappop(queue)
            if ends[left] == right and ends[right] == end:
                ends[left], ends[right] = end, 0
                if end < len(text):
                    before[end] = left
                offer(before[left])
                offer(left)
        found, at = [], 0
        while at < len(text):
            found.append(text[at : ends[at]])
            at = ends[at]
        return found

    def laid(self, text: str) -> list[str]:
        """The pieces of a text without inner spaces, by backtracking; characters without a piece stand alone."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece
        stays_apart, shorter = self.stays_apart, self.shorter
        failed = None  # one bit for every place; made when the first one fails
        laid: list[str] = []
        at, last, piece = 0, None, longest[0] or text[0]
        while True:
            while piece:
                end = at + len(piece)
                if (last is None or stays_apart(last, piece)) and not (failed and failed[end >> 3] >> (end & 7) & 1):
                    break
                piece = shorter.get(piece)
            if piece:
                laid.append(piece)
                at, last = end, piece
                if at == len(text):
                    return laid
                piece = longest[at] or text[at]
            else:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = laid.pop()
                at -= len(piece)
                last = laid[-1] if laid else None

    def word(self, word: str) -> bytes:
        """The ids of spaces and the word after them, as 32-bit numbers."""
        letters = word.lstrip(SPACE)
        spaces = len(word) - len(letters)
        pieces = self.laid(word[spaces - 1 :] if spaces else word) if letters else []
        # The last space belongs to the word if it has become part of its first piece.
        apart = spaces - (len(pieces) > 0 and pieces[0] != SPACE) if spaces else 0
        run = self.merged(SPACE * apart) if apart > 1 else [SPACE] * apart
        pieces = run + pieces[1:] if pieces[:1] == [SPACE] else run + pieces
        packed = self.packed
        return b"".join([packed.get(p) or b"".join(self.packed_bytes[b] for b in p.encode()) for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, as the library joins them."""
        return self.library.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per task process."""
    return PieceEncoder(model)


def encoded_documents(documents: DataFrame, model: bytes, with_decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every whole text, in the order of rows.

    ``with_decoded`` adds ``decoded``, the text that the ids stand for.
    """
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens long, token_ids array<int>" + ", decoded string" * with_decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [pieces.encode(text.as_py() or "") for text in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                found = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(ends)), "token_ids": lists}
                if with_decoded:
                    found["decoded"] = pa.array([pieces.decode(own) for own in ids], pa.string())
                yield pa.RecordBatch.from_pydict(found)

    return texts.mapInArrow(run, columns)
