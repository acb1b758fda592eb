"""Quality, duplicates, leaks, fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from goalline.llm import decontamination, fingerprints, quality
from goalline.llm.components import connected_components
from goalline.llm.words import word_hashes
from tests.llm.conftest import prose


def shingle_set(text: str, width: int = 5) -> set:
    words = text.split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def jaccard(a: str, b: str) -> float:
    x, y = shingle_set(a), shingle_set(b)
    return len(x & y) / len(x | y)


def edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(prose(rng.random(), 1) if rng.random() < share else w for w in text.split())


def test_equal_words_have_equal_hashes_wherever_they_are():
    long = prose(3, 90_000)
    (_, _, alone, _), (_, _, words, offsets) = *word_hashes([long]), *word_hashes(["", None, "Word, word; WORD"])
    assert len(alone) == 90_000 and len(set(words.tolist())) == 1 and offsets.tolist() == [0, 0, 0, 3]
    sample = long.split()[89_000]
    assert next(word_hashes([sample]))[2][0] == alone[89_000]


def test_quality_model_holds_on_documents_it_never_saw(documents, spark):
    good = {i: prose(i, 60) for i in range(200)}
    bad = {i: " ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(200, 400)}
    table = documents(good | bad)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(400, None)], "doc_id long, quality int")
    rows = quality.scored_documents(table, labels).toPandas()
    unseen = rows[rows["held_out"]]
    assert len(rows) == 400 and len(unseen) > 50
    assert ((unseen["predicted"] == 1) == (unseen["doc_id"] < 200)).mean() > 0.97


def test_quality_accepts_odd_texts_and_missing_labels(documents, odd_texts, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.scored_documents(documents(odd_texts), none).toPandas()
    assert sorted(rows["doc_id"]) == sorted(odd_texts) and rows["score"].between(0, 1).all()
    assert quality.scored_documents(documents({}), none).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    root = {i: i for pair in links for i in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: r for i, r in root.items() if r != i}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_are_found_despite_replaced_words(documents, odd_texts, spark):
    items = {i: prose(1000 + i, 30) for i in range(20)}
    benchmark = spark.createDataFrame([*items.items(), (98, None), (99, "too short")], "item_id long, text string")
    texts = {100 + i: f"{prose(i, 40)} {edited(items[i], 0.1, i)} {prose(i + 500, 40)}" for i in range(20)}
    texts |= {200 + i: prose(i + 900, 100) for i in range(20)} | {300: items[3].upper(), 301: "too short"}
    table = documents(texts | odd_texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table, benchmark).collect()}
    assert found == {(100 + i, i) for i in range(20)} | {(300, 3)}
    kept = decontamination.without_leaks(table, benchmark)
    assert kept.columns == table.columns and kept.count() == 21 + len(odd_texts)
    assert decontamination.benchmark_leaks(table, benchmark.limit(0)).count() == 0


def test_short_items_are_found_where_all_their_words_stand(documents, spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items, texts = {i: text(rng.randint(1, 8)) for i in range(60)}, {i: text(rng.randint(0, 40)) for i in range(200)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.equal_words) for r in decontamination.benchmark_leaks(documents(texts), table).collect()}
    assert found == {
        (d, i, len(item.split())) for d, t in texts.items() for i, item in items.items() if len(item.split()) >= 5 and f" {item} " in f" {t} "
    }


@pytest.mark.parametrize("share", [0.0, 0.02, 0.1])
def test_fingerprints_estimate_shared_shingles(share):
    text = prose(8, 6000)
    other = edited(text, share, 9)
    a, b = fingerprints.fingerprints_of([text, other])
    both, ours, theirs = fingerprints._common(a, b)
    assert abs(both / (ours + theirs - both) - jaccard(text, other)) < 0.08


def test_fingerprints_merge_and_contain():
    parts = [prose(i, 3000) for i in (1, 2)]
    a, b = fingerprints.fingerprints_of(parts)
    merged = fingerprints.merge_fingerprints(a, b)
    both, ours, _ = fingerprints._common(a, merged)
    assert both == ours > 100
    assert fingerprints._common(a, b)[0] == 0


def test_fingerprints_of_odd_texts(documents, odd_texts):
    rows = documents(odd_texts).select("doc_id", fingerprints.fingerprint("text").alias("f"))
    found = {r.doc_id: r.f for r in rows.collect()}
    assert found[1] == found[2] == found[3] == "0:" and found[6] == found[7]
    same = rows.select(fingerprints.likeness("f", "f").alias("x")).toPandas()["x"]
    assert np.all(same == 1)
