"""Byte-level BPE and packing against the tokenizer library and an exact round trip."""

from __future__ import annotations

import random
import re

import numpy as np
import regex

from goalline.llm import bpe, packing


def test_ids_equal_the_library_and_decode_to_the_text(documents, odd_texts):
    ranks = bpe.read_ranks()
    encode = bpe.encoding(ranks).encode_ordinary
    encoded = bpe.encoded_documents(documents(odd_texts), ranks, with_decoded=True)
    rows = encoded.collect()
    again = bpe.decoded_documents(encoded.drop("decoded"), ranks)
    assert again.select(encoded.columns).exceptAll(encoded).isEmpty()
    assert sorted(r.doc_id for r in rows) == sorted(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text
        if row.doc_id != 9:  # the library needs minutes for one word of this length
            assert np.frombuffer(row.token_ids, "<u4").tolist() == encode(text)
    assert bpe.encoded_documents(documents({}), ranks).count() == 0


def test_both_patterns_agree_on_latin_text():
    rng = random.Random(1)
    letters = [chr(c) for c in range(0x2C0) if not bpe._BEYOND_LATIN.search(chr(c))]
    full = regex.compile(bpe.SPLIT_PATTERN)
    for _ in range(3000):
        text = "".join(rng.choice(letters + list("  '_\n")) for _ in range(30))
        assert bpe._LATIN_SPLIT.findall(text) == full.findall(text)


def test_long_texts_are_cut_between_pre_tokens():
    text = "some words, 12 and  more\n" * 30_000
    pieces = list(bpe.pre_tokens(text))
    assert len(pieces) > 1 and [w for p in pieces for w in p] == re.findall(r" ?[a-z]+| ?\d+| ?,|\s+(?!\S)|\s", text)


def test_best_fit_equals_a_linear_search():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 65, 400)
    rooms: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= size]
        k = min(fitting, key=lambda k: rooms[k]) if fitting else len(rooms)
        rooms += [64] * (k == len(rooms))
        rooms[k] -= size
    packed = packing.best_fit(sizes, 64)
    assert sorted(p for own in packed for p in own) == list(range(400))
    assert sorted(64 - sizes[own].sum() for own in packed) == sorted(rooms)


def test_packed_sequences_rebuild_every_document(documents, odd_texts):
    texts = {i: t for i, t in odd_texts.items() if i != 9}
    ranks = bpe.read_ranks()
    found: dict[int, dict] = {}
    for row in packing.packed_sequences(documents(texts), ranks, length=512).collect():
        ids, ends = np.frombuffer(row.token_ids, "<u2"), row.cumulative_lengths
        assert len(ids) == 512 and ends[0] == 0 and ends[-1] == row.n_tokens and row.position_resets == ends[:-1]
        for doc_id, start, a, b in zip(row.doc_ids, row.piece_starts, ends, ends[1:]):
            found.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    whole = {i: [t for _, ids in sorted(p.items()) for t in ids] for i, p in found.items()}
    assert whole == {i: e for i, t in texts.items() if (e := bpe.encoding(ranks).encode_ordinary(t or ""))}
