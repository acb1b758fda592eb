"""The corpus pipeline over a small made-up folder."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_take_effect_in_turn(documents, spark, tmp_path, odd_texts):
    texts = {i: prose(i, 80) for i in range(150)}
    texts |= {i: " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(150, 300)}
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    item = prose(5000, 30)
    made_up = "9f1c37e05ab2468d9f1c37e05ab2468d01234567"
    texts |= {1000: texts[1], 1001: f"{prose(6000, 50)} {item}", 1002: f'{prose(7000, 50)} token = "{made_up}" {prose(7001, 20)}'}
    texts |= {2000 + i: t for i, t in odd_texts.items()}
    for name, table in {
        "documents": documents(texts),
        "labels": labels,
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(rows)
    assert len(kept & set(range(150))) >= 147 and len(kept & set(range(150, 300))) <= 3
    assert kept.isdisjoint({1000, 1001}) and "[SECRET]" in rows[1002].text and made_up not in rows[1002].text
    assert all(r.text == texts[i] for i, r in rows.items() if i < 150)
    assert not {2006, 2007} <= kept
