"""Credentials in documents: candidate strings judged by a random forest.

Any long run of key-like characters with a digit is a candidate, and so is any
value given to a name such as "password", whatever its length and characters.
Most are harmless (checksums, ids, plain words, placeholders), so a forest trained on
labelled findings decides from the string's length, character changes and
dictionary words, from the file's path and from the neighbouring words.

Null and empty texts have no findings.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from goalline.llm.trees import TreeModel, random_forest

MASK = "[SECRET]"
REPORT_SCORE = 0.5
# Characters on either side of a candidate that count as its neighbourhood.
NEAR = 48

_KEY_CHARS = r"A-Za-z0-9+/_~.\-"
# "=" belongs to a key only at its end, where it pads Base64; elsewhere it parts a name from its value.
_CANDIDATE = re.compile(rf"(?<![{_KEY_CHARS}])[{_KEY_CHARS}]{{16,}}+(?:={{1,2}}(?![={_KEY_CHARS}\"']))?")
_ASSIGNED = re.compile(
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth|account)[_\- ]?key)
    ["'\]]{0,2}[ \t]{0,4}(?::=|=>|[:=])[ \t]{0,4}(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"'][^\s"']*+))""",
    re.I | re.X,
)
# References to a value kept elsewhere: calls, variables and templates.
_REFERENCE = re.compile(r"[\w.]*[(\[]|\$\{?\w|[{<%]")
_WORD = re.compile(r"[a-z]+")

# Words that name a credential, words that name another kind of long string, and words of placeholders.
SECRET_WORDS = frozenset(
    "token secret password passwd pwd pass passphrase key apikey auth authorization bearer credential credentials private access client".split()
)
HARMLESS_WORDS = frozenset(
    "sha md5 hash checksum digest commit revision etag integrity uuid guid id build version fingerprint order invoice mail".split()
)
PLACEHOLDER_WORDS = frozenset("example sample test dummy changeme placeholder your here fake insert replace xxxx".split())
# Words whose presence tells names, addresses and paths from random characters.
COMMON_WORDS = tuple(
    "http https www com org net html file path user name data config server service client value index image static "
    "content page default system module package component controller manager handler request response session "
    "application admin account report document archive backup version release update number string object array table "
    "the and for with that this from have".split()
)
TEST_PATHS = re.compile(r"test|spec|example|sample|mock|fixture|docs?/|\.md$|\.lock$", re.I)
CONFIG_PATHS = re.compile(r"\.(env|ya?ml|ini|conf|cfg|tf|properties|toml|json|pem)$|config|deploy", re.I)


def _kinds(value: str) -> str:
    return re.sub(r"[^Aa0]", "-", re.sub(r"\d", "0", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", value))))


def features(value: str, before: str, after: str, path: str | None) -> list[float]:
    """What the forest sees of one candidate."""
    kinds, low = _kinds(value), value.lower()
    n = len(value)
    counts = np.unique(list(value), return_counts=True)[1] / n
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    covered = sum(len(w) * low.count(w) for w in COMMON_WORDS)
    near = _WORD.findall(before.lower())[-4:]
    lead = before.rstrip()
    return [
        n,
        changes / n,
        float(-(counts * np.log2(counts)).sum()),
        kinds.count("0") / n,
        kinds.count("A") / n,
        kinds.count("-") / n,
        max(map(len, re.findall(r"[a-z]+|[A-Z]+|\d+", value)), default=0) / n,
        float(re.fullmatch(r"[0-9a-fA-F]+", value) is not None),
        sum(c in "aeiou" for c in low) / n,
        min(1.0, covered / n),
        float(any(w in low for w in PLACEHOLDER_WORDS)),
        float(any(w in SECRET_WORDS for w in near)),
        float(bool(near) and near[-1] in SECRET_WORDS),
        float(any(w in HARMLESS_WORDS for w in near)),
        float(lead.rstrip("\"'` ")[-1:] in ("=", ":")),
        float(lead[-1:] in "\"'`" if lead else 0),
        float(after[:1] in ("'", '"')),
        float(_REFERENCE.match(value) is not None),
        float(" " in value),
        float(value.isalpha()),
        float(after[:1] == "@" or before[-1:] in ("@", "/")),
        float(bool(TEST_PATHS.search(path or ""))),
        float(bool(CONFIG_PATHS.search(path or ""))),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of values given to credential names, and of other long runs of key characters with a digit.

    Spans are in text order and don't overlap; closing punctuation of unquoted values is left out.
    """
    found = []
    for m in _ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;)"))
        if end > start:
            found.append((start, end))
    taken, k = found.copy(), 0
    for m in _CANDIDATE.finditer(text):
        value = m[0].strip(".-")
        if len(value) >= 16 and any(c.isdigit() for c in value):
            start = m.start() + m[0].index(value)
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= start + len(value):
                found.append((start, start + len(value)))
    return sorted(found)


def starter_findings(count: int = 6000, seed: int = 7) -> pd.DataFrame:
    """Labelled findings made by rule, to train on until reviewed ones exist.

    Columns: ``value``, ``before``, ``after``, ``path``, ``is_secret``.
    """
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word() -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(2, 9)))

    def characters(alphabet: str, n: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    every = letters + letters.upper() + "0123456789"
    hexadecimal = lambda: characters("0123456789abcdef", rng.choice((32, 40, 40, 64)))
    secret = (
        hexadecimal,
        lambda: characters(every, rng.randint(20, 64)),
        lambda: base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode(),
        lambda: rng.choice(("AKIA", "ghp_", "sk-", "xoxb-", "AIza", "glpat-")) + characters(every, rng.randint(16, 40)),
    )
    symbols = "!#$%&*+-?@^_"
    password = (
        lambda: word() + rng.choice(("", "_", "-")) + characters("0123456789", rng.randint(1, 4)) + characters(symbols, rng.randint(0, 2)),
        lambda: word().capitalize() + characters("0123456789", rng.randint(1, 4)) + word() + characters(symbols, 1) + characters("0123456789", rng.randint(0, 2)),
        lambda: characters(every + symbols, rng.randint(8, 24)),
        lambda: characters(rng.choice((letters, letters + letters.upper())), rng.randint(20, 40)),
    )
    # what stands after such names without being a credential
    plain = (
        lambda: word(),
        lambda: word().capitalize(),
        lambda: " ".join(word() for _ in range(rng.randint(2, 8))),
        lambda: rng.choice(("None", "null", "true", "false", "str", "string", "required", "********", "xxxxxx", "changeme", "example")),
        lambda: f"{word()}.{word()}" + rng.choice(("", "()", f"('{word()}')", f"[{word()}]")),
        lambda: rng.choice(("${%s}", "$%s", "{{ %s }}", "<%s>", "%%(%s)s")) % rng.choice((word(), word().upper(), f"{word()}_{word()}".upper())),
        lambda: rng.choice(("your", "example", "test", "dummy")) + rng.choice("-_") + rng.choice(("password", "token", "secret", "key")),
    )
    harmless = (
        lambda: (hexadecimal(), rng.choice(("commit ", "sha256:", "md5 = ", 'etag: "', "integrity=", "checksum "))),
        lambda: (hexadecimal(), f"{word()} "),
        lambda: (str(uuid.UUID(int=rng.getrandbits(128))), rng.choice(("id: ", 'uuid = "', "build ", f"{word()} "))),
        lambda: (characters("0123456789", rng.randint(16, 19)), rng.choice(("order ", "invoice: ", f"{word()} ", f"{word()}, "))),
        lambda: (f"{word()}.{word()}{rng.randint(0, 99)}.example.{rng.choice(('com', 'org'))}", rng.choice(("@", "https://", f"{word()} "))),
        lambda: ("_".join(word() for _ in range(4)) + str(rng.randint(0, 999)), rng.choice((f"{word()} ", "key = ", "name: "))),
        lambda: ("/".join(word() for _ in range(4)) + f"/{rng.randint(1, 99)}.html", rng.choice((" ", 'href="', f"{word()} "))),
        lambda: (rng.choice(("your-token-here-", "changeme-changeme-", "xxxxxxxxxxxxxxxx", "example-secret-key-")) + str(rng.randint(1, 99)), rng.choice(("token = ", 'password: "', "secret="))),
    )
    rows = []
    for k in range(count):
        told = " ".join(word() for _ in range(rng.randint(0, 6))) + " "
        path = rng.choice((None, "src12", f"{word()}/{word()}.py", f"{word()}/.env", f"{word()}.yml", f"tests/{word()}.json"))
        name = rng.choice(sorted(SECRET_WORDS))
        name = rng.choice((name, f"{word()}_{name}", name.upper(), f"{word()}_{name}".upper()))
        given = rng.choice((' = "', '="', ": ", "=", ' : "', " = '"))
        close = given[-1] if given[-1] in "\"'" else rng.choice(" \n")
        if k % 4 == 1:
            lead = rng.choice((given, " "))
            rows.append((rng.choice(secret)(), told + name + lead, rng.choice(('"', " ", "\n")), path, 1))
        elif k % 4 == 3:
            rows.append((rng.choice(password)(), told + name + given, close, path, 1))
        elif k % 4 == 2:
            rows.append((rng.choice(plain)(), told + name + given, close, path, 0))
        else:
            value, lead = rng.choice(harmless)()
            rows.append((value, told + lead, rng.choice(('"', " ", "\n", ".")), path, 0))
    table = pd.DataFrame(rows, columns=["value", "before", "after", "path", "is_secret"])
    flip = table["value"].str.upper()
    upper = np.arange(len(table)) % 7 == 0
    return table.assign(value=table["value"].where(~upper, flip))


def fit_secret_forest(findings: pd.DataFrame | None = None) -> TreeModel:
    """Fit on labelled findings, a table that fits in memory; by default on the starter set."""
    rows = starter_findings() if findings is None else findings
    x = [features(r.value, r.before, r.after, r.path) for r in rows.itertuples()]
    return random_forest(np.array(x), rows["is_secret"].to_numpy(float))


def _scored(model: TreeModel, texts: list[str | None], paths: list[str | None]) -> Iterator[tuple[int, int, int, float]]:
    """Text number, start, end and score of every candidate."""
    places, rows = [], []
    for i, (text, path) in enumerate(zip(texts, paths)):
        for start, end in candidates(text or ""):
            places.append((i, start, end))
            rows.append(features(text[start:end], text[max(0, start - NEAR) : start], text[end : end + NEAR], path))
    if rows:
        for place, score in zip(places, model.predict(np.array(rows)).tolist()):
            yield *place, score


def secret_findings(documents: DataFrame, model: TreeModel, path: str = "source") -> DataFrame:
    """One row per secret: place (code points), score and hash of the value, never the value."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            yield pd.DataFrame(
                [
                    (ids[i], start, end, score, hashlib.sha256(texts[i][start:end].encode()).hexdigest())
                    for i, start, end, score in _scored(model, texts, batch["path"].tolist())
                    if score >= REPORT_SCORE
                ],
                columns=["doc_id", "start", "end", "score", "value_sha256"],
            )

    rows = documents.select("doc_id", "text", F.col(path).alias("path"))
    return rows.mapInPandas(run, f"doc_id {kind}, start long, end long, score double, value_sha256 string")


def without_secrets(model: TreeModel, text: str = "text", path: str = "source") -> Column:
    """The text with every secret replaced by ``MASK``; null stays null."""

    @F.pandas_udf(StringType())
    def masked(texts: pd.Series, paths: pd.Series) -> pd.Series:
        out = texts.tolist()
        found = [f for f in _scored(model, out, paths.tolist()) if f[3] >= REPORT_SCORE]
        for i, start, end, _ in reversed(found):
            out[i] = out[i][:start] + MASK + out[i][end:]
        return pd.Series(out, dtype=object)

    return masked(text, path)
