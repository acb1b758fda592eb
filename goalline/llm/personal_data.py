"""Personal data in documents: fixed patterns, completed by a skip-chain field.

E-mail addresses, IP addresses, card and phone numbers in their usual form are
found by pattern.  Other number groups and spelt-out addresses are candidates of
a conditional random field: neighbouring candidates are linked, and so are
distant ones with the same digits or name.  Messages between linked candidates
make the labels of a document agree, so a phone number written in full once is
also found where it lacks its prefix.

Null and empty texts hold nothing.  All places are in code points, ends excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

# Documents whose candidates the field is fitted on, an even sample by hashed id.
TRAINING_DOCUMENTS = 20_000
# Candidates closer than this many characters influence each other.
NEIGHBOUR_CHARS = 80
ROUNDS = 8
ADD_SCORE = 0.6

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Quads start at the beginning of a digit run: later starts in the run end at the same place.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().\-]{0,2}[0-9]){6,18}(?![0-9])")
_SPELT = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)
_CUES = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|server|host|addr", re.I),
    re.compile(r"card|visa|credit|account|pay", re.I),
    re.compile(r"phone|tel|call|mobil|fax|cell", re.I),
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything the fixed patterns find, in text order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Candidate:
    start: int
    end: int
    known: int  # kind found by pattern, or -1
    key: str  # equal for candidates that mean the same
    shape: tuple[int, ...]


def _candidate(text: str, start: int, end: int, known: int) -> Candidate:
    """Describe a span by its digits, separators and cue words."""
    value = text[start:end]
    digits = _digits(value)
    before = text[max(0, start - 24) : start]
    word = re.search("[A-Za-z]", value) is not None
    # phone and card numbers are compared by their last digits, which every way of writing keeps
    key = re.split(r" ?[(\[@]", value.lower())[0] if word else digits[-9:] if value.count(".") != 3 else value
    shape = (
        1,
        int(word),
        int(not word and len(digits) < 10),
        int(not word and 10 <= len(digits) <= 13),
        int(not word and len(digits) >= 14),
        int(not word and len(digits) >= 14 and not _luhn(digits)),
        int(value.count(".") == 3 and not word),
        int("(" in value and not word),
        int("-" in value and not word),
        int(" " in value and not word),
        *(int(cue.search(before) is not None) for cue in _CUES),
    )
    return Candidate(start, end, known, key, shape)


def text_candidates(text: str) -> list[Candidate]:
    """Spans found by pattern, and other number groups and spelt-out addresses, in text order."""
    base = pattern_spans(text)
    taken = np.zeros(0, dtype=np.int64)
    if base:
        taken = np.maximum.accumulate([end for _, _, end in base])
    starts = [start for start, _, _ in base]
    found = [_candidate(text, start, end, kind) for start, kind, end in base]
    others = list(_NUMBER.finditer(text))
    if "at)" in text or "at]" in text or "AT" in text:
        others += _SPELT.finditer(text)
    for m in others:
        # free if no span that starts before its end reaches into it
        k = np.searchsorted(starts, m.end())
        if k == 0 or taken[k - 1] <= m.start():
            found.append(_candidate(text, m.start(), m.end(), -1))
    return sorted(found, key=lambda c: (c.start, c.end))


def links(found: list[Candidate]) -> list[tuple[int, int, int]]:
    """Linked candidates: type 0 next to each other, type 1 the same thing further on.

    Equal candidates are linked to the first of them found by pattern, however far it is; without
    one they form a chain.  So links grow with the text, not with its square.
    """
    full: dict[str, int] = {}
    for i, c in enumerate(found):
        if c.known >= 0:
            full.setdefault(c.key, i)
    out, last = [], {}
    for i, c in enumerate(found):
        if i and c.start - found[i - 1].end <= NEIGHBOUR_CHARS:
            out.append((i - 1, i, 0))
        if c.key in full:
            if full[c.key] != i:
                out.append((full[c.key], i, 1))
        elif c.key in last:
            out.append((last[c.key], i, 1))
        last[c.key] = i
    return out


def supported(found: list[Candidate]) -> list[bool]:
    """Whether a candidate or one of its equals was found by pattern, or stands next to such a one.

    Repeats alone agree with each other about nothing.
    """
    near = [i for a, b, kind in links(found) if kind == 0 and max(found[a].known, found[b].known) >= 0 for i in (a, b)]
    keys = {found[i].key for i in near} | {c.key for c in found if c.known >= 0}
    return [c.key in keys for c in found]


@dataclass(frozen=True)
class Field:
    """Weights of the shapes (shape x kind) and of the two link types (2 x kind x kind)."""

    shapes: np.ndarray
    pairs: np.ndarray

    def marginals(self, shapes: np.ndarray, known: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Loopy sum-product messages over all candidates of many texts at once."""
        own = shapes @ self.shapes
        own = np.where(known[:, None] >= 0, np.where(np.arange(NONE + 1) == known[:, None], 0.0, -1e9), own)
        own -= own.max(1, keepdims=True)
        if not len(edges):
            return np.exp(own) / np.exp(own).sum(1, keepdims=True)
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        weight = np.concatenate([self.pairs[edges[:, 2]], self.pairs[edges[:, 2]].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), NONE + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + weight
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def fit_field(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field piece by piece on what the patterns label in a sample of documents.

    Candidates without a pattern count as none of the kinds.  Equal shapes and
    equal pairs of kinds are counted in Spark, so only small tables are gathered.
    """
    share = min(1.0, max_documents / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = text_candidates(text or "")
                kinds = [c.known if c.known >= 0 else NONE for c in found]
                rows += [("shape", list(c.shape), k) for c, k in zip(found, kinds)]
                rows += [("pair", [kind, kinds[a]], kinds[b]) for a, b, kind in links(found)]
            yield pd.DataFrame(rows, columns=["part", "values", "kind"])

    rows = sample.select("text").mapInPandas(counted, "part string, values array<int>, kind int")
    counts = rows.groupBy("part", "values", "kind").count().toPandas().sort_values(["part", "kind", "count"])
    # before any count, the same thing again is expected to be the same kind
    pairs = np.ones((2, NONE + 1, NONE + 1))
    pairs[1] += 20 * np.eye(NONE + 1)
    told = counts[counts["part"] == "pair"]
    for (link, a), b, n in zip(told["values"], told["kind"], told["count"]):
        pairs[link, a, b] += n
    shares = pairs / pairs.sum((1, 2), keepdims=True)
    apart = shares.sum(2, keepdims=True) * shares.sum(1, keepdims=True)
    weights = np.clip(np.log(shares / apart), -3, 3)
    # a candidate without a pattern is no evidence against the kind of its equals
    weights[1, NONE, :] = np.minimum(weights[1, NONE, :], 0)
    weights[1, :, NONE] = np.minimum(weights[1, :, NONE], 0)

    told = counts[counts["part"] == "shape"]
    shapes = np.zeros((len(_candidate("0", 0, 1, -1).shape), NONE + 1))
    if len(told):
        x, n = np.array(told["values"].to_list(), dtype=float), told["count"].to_numpy(float)
        y = np.eye(NONE + 1)[told["kind"].to_numpy()]
        for _ in range(400):
            p = np.exp(x @ shapes - (x @ shapes).max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            shapes += 0.5 * (x.T @ ((y - p) * (n / n.sum())[:, None]) - 1e-3 * shapes)
    return Field(shapes, weights)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """Counts and places of the spans found by pattern, and ``spans`` with those the field adds."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_candidates(text or "") for text in batch["text"]]
            base = [[(c.start, c.known, c.end) for c in own if c.known >= 0] for own in found]
            added: list[list] = [[] for _ in found]
            # only texts with a candidate to decide need the field
            open_texts = [i for i, own in enumerate(found) if any(c.known < 0 for c in own)]
            nodes = [(i, c) for i in open_texts for c in found[i]]
            if nodes:
                offsets = np.cumsum([0, *(len(found[i]) for i in open_texts)])
                edges = [(a + o, b + o, k) for i, o in zip(open_texts, offsets) for a, b, k in links(found[i])]
                p = field.marginals(
                    np.array([c.shape for _, c in nodes], dtype=float),
                    np.array([c.known for _, c in nodes]),
                    np.array(edges, dtype=np.int64).reshape(-1, 3),
                )
                told = [s for i in open_texts for s in supported(found[i])]
                for (i, c), s, label, score in zip(nodes, told, p.argmax(1).tolist(), p.max(1).tolist()):
                    if s and c.known < 0 and label != NONE and score >= ADD_SCORE:
                        added[i].append((c.start, label, c.end))
            out = pd.DataFrame({"doc_id": batch["doc_id"]})
            for k, name in enumerate(counts):
                out[name] = [sum(kind == k for _, kind, _ in own) for own in base]
            out["base_spans"] = [_written(own) for own in base]
            out["spans"] = [_written(own + more) for own, more in zip(base, added)]
            yield out

    columns = ", ".join(f"{name} long" for name in counts)
    rows = documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {columns}, base_spans string, spans string")
    return rows.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
