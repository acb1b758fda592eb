"""Centroids and the prefix trie against plain loops, piece BPE against its library."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np

from goalline.llm import centroids, piece_bpe, prefix_trie
from tests.conftest import spark


def test_piece_ids_equal_the_library(documents, odd_texts):
    model = piece_bpe.read_model()
    library = piece_bpe.encoder(model).library
    texts = odd_texts | {11: " " * 50_000, 12: "  two  spaces ", 13: "▁marks▁ and <s> <0x0A>", 14: "漢" * 400}
    rows = piece_bpe.encoded_documents(documents(texts), model, with_decoded=True).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == expected and row.n_tokens == len(expected)
        assert row.decoded == (library.decode(expected) if expected else "")
    assert piece_bpe.encoded_documents(documents({}), model).count() == 0


def test_backtracking_equals_the_library_on_random_pieces():
    encoder = piece_bpe.encoder(piece_bpe.read_model())
    rng = random.Random(5)
    pieces = sorted(encoder.ids)
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))).replace(piece_bpe.SPACE, " ")
        assert encoder.encode(text).tolist() == encoder.library.encode(text)
    for n in range(120):
        assert encoder.encode(" " * n).tolist() == encoder.library.encode(" " * n)


def lloyd(vectors: list[tuple], k: int, dimensions: int, rounds: int):
    """Clusters by plain loops: id, cluster and squared distance of every sound vector, and the centroids."""
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in kept[:k]]

    def nearest(v):
        distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[0], []).append(v)
        for c, own in groups.items():
            centers[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, *nearest(v)) for i, v in kept), centers


def test_centroids_equal_plain_lloyd(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 7)
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(i % 3, 0.4, 20).astype("float32").tolist()) for i in range(90)]
    vectors += [(200 + i, [0.25] * 20) for i in range(40)] + [(300, [0.25] * 20)] * 3
    odd = [(400, None), (401, []), (402, [1.0] * 19), (403, [None] + [1.0] * 19), (404, [float("nan")] * 20), (405, [float("-inf")] * 20)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster int, chunk string")
    found = centroids.clustered(table, k=5, dimensions=20, rounds=3)
    expected, centers = lloyd(vectors + odd, 5, 20, 3)
    rows = centroids.described(found).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == expected
    assert found.centroids.tolist() == centers
    assert {r.inertia for r in rows} == {sum(d for *_, d in expected)}
    for row in rows:
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centers[row.cluster])).encode()).hexdigest()
    assert centroids.described(centroids.clustered(table.where("vec_id >= 400"), dimensions=20)).count() == 0
    assert centroids.clustered(table.where("vec_id < 2"), dimensions=20).vectors.count() == 2


def trie(rows: list[tuple]) -> set[tuple]:
    """Every node by plain loops over all beginnings."""
    turns: dict[int, list] = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv_id, []).append((role or "", text or ""))
    paths = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        paths[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
    members: dict[tuple, list] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == node)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(own), len(node), parent, len(own), children, len(leaves), saved, digest))
    return found


def test_trie_equals_plain_loops(spark, monkeypatch):
    # The turns are made up for this test.
    rng = random.Random(4)
    texts = ["hello there", "hello  there\x0b you", "", None, "what is it", "x" * 5000]
    rows = []
    for conv_id in [*range(0, 70), 125, 140, 141, 999, 1000]:
        if conv_id not in (20, 21):
            rows += [(conv_id, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "system" if t == 0 else "user", "the same") for c in range(300, 340) for t in range(6)]
    rows += [(5, None, "user", "no number"), (6, 1, "user", "again"), (6, 1, "user", "again"), (6, 1, None, "b")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, digest string, depth int")
    for ids in (20, 2000):
        monkeypatch.setattr(prefix_trie, "SHARD_IDS", ids)
        nodes = [tuple(r) for r in prefix_trie.prefix_nodes(table).collect()]
        assert set(nodes) == trie(rows) and len(nodes) == len(set(nodes))
    assert prefix_trie.prefix_nodes(table.limit(0)).count() == 0


def test_slots_are_minimal_and_checked():
    digests = np.unique(np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype("<u8"), axis=0)
    table = prefix_trie.SlotTable(digests[:-1])
    assert sorted(table.slots(digests[:-1]).tolist()) == list(range(len(digests) - 1))
    try:
        table.slots(digests[-1:])
    except ValueError:
        return
    raise AssertionError("an unknown digest was accepted")
