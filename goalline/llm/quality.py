"""Quality scores of whole documents from boosted trees over text statistics.

The statistics describe how a text is written (letter classes, word lengths,
repetition), not what it says, so they hold for any language.  The model is
fitted on a bounded sample of labelled documents and then scores every text.

Null and empty texts have all statistics zero and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm.trees import TreeModel, boosted_trees
from goalline.llm.words import shingles, word_hashes

# At most about this many labelled documents are gathered to fit the model.
TRAINING_ROWS = 40_000

# Documents with at least this score are kept.
KEEP_SCORE = 0.7

LOWER, UPPER, DIGIT, BLANK, LINE, POINT, SYMBOL, OTHER = range(8)

_CLASS = np.full(256, SYMBOL, dtype=np.int64)
_CLASS[list(range(97, 123))] = LOWER
_CLASS[list(range(65, 91))] = UPPER
_CLASS[list(range(48, 58))] = DIGIT
_CLASS[[9, 11, 12, 13, 32]] = BLANK
_CLASS[10] = LINE
_CLASS[list(b".,;:?'\"()-")] = POINT
_CLASS[128:] = OTHER

STATISTICS = (
    "log_bytes lower upper digit blank line point symbol other words_per_byte distinct_words same_as_previous "
    "top_word distinct_shingles symbol_runs"
).split()


def _byte_counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each class in each text, and places where a letter meets a symbol."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.array([len(e) for e in encoded], dtype=np.int64)
    kind = _CLASS[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount(owner * 8 + kind, minlength=8 * len(texts)).reshape(-1, 8)
    meets = np.flatnonzero((kind[1:] == SYMBOL) & (kind[:-1] != SYMBOL) & (owner[1:] == owner[:-1]))
    return counts, np.bincount(owner[meets], minlength=len(texts))


def _repetition(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct share, share equal to the previous word, share of the commonest word."""
    n = len(offsets) - 1
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(n), counts)
    order = np.lexsort((words, owner))
    value, of = words[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(value)))
    top = np.zeros(n)
    np.maximum.at(top, of[starts], runs)
    same = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    return np.stack([np.bincount(of[starts], minlength=n), np.bincount(owner[same], minlength=n), top], axis=1) / (
        np.maximum(counts, 1)[:, None]
    )


def statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for every text."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, last, words, offsets in word_hashes(texts):
        kinds, runs = _byte_counts(texts[first:last])
        size = np.maximum(kinds.sum(1), 1)
        pieces, bounds = shingles(words, offsets)
        out[first:last, 0] = np.log1p(kinds.sum(1))
        out[first:last, 1:9] = kinds / size[:, None]
        out[first:last, 9] = np.diff(offsets) / size
        out[first:last, 10:13] = _repetition(words, offsets)
        out[first:last, 13] = _repetition(pieces, bounds)[:, 0]
        out[first:last, 14] = runs / size
    return out


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> TreeModel:
    """Fit on the labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    With more than ``max_rows`` labels, an even sample by hashed id is used; only
    its ids are broadcast and only its statistics reach the driver.  Null labels
    are left out.  Without labels every document gets the same score.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = statistics(batch["text"].tolist())
            yield pd.DataFrame({"quality": batch["quality"].astype("float64"), "x": list(rows)})

    joined = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = joined.select("text", "quality").mapInPandas(measured, "quality double, x array<double>").toPandas()
    if rows.empty:
        return boosted_trees(np.zeros((2, len(STATISTICS))), np.array([0.0, 1.0]), trees=1)
    # a fixed order makes the fit independent of how tasks finish
    table = np.column_stack([rows["quality"].to_numpy(), np.stack(rows["x"].to_list())])
    table = table[np.lexsort(table.T)]
    return boosted_trees(table[:, 1:], table[:, 0])


def quality_score(model: TreeModel, text: str = "text") -> Column:
    """The score (0 to 1) of every whole text; higher means label 1 is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.predict(statistics(batch.tolist())))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are never used for fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labels outside the held-out quarter and score every document."""
    model = fit_quality(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_SCORE``, with all their columns."""
    model = fit_quality(documents, labels.where(~held_out()))
    return documents.where(quality_score(model) >= KEEP_SCORE)
