"""Secrets and personal data in made-up texts; no value below is real."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from goalline.llm import personal_data, secrets

# The patterns as they are meant, without the shortcuts of the library.
MEANT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        turned = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(sum(divmod(d, 10)) for d in turned) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_pattern_spans_equal_a_plain_search():
    rng = random.Random(2)
    bits = ["@", "a", ".", "b-", "1", "25", "4", "+", " ", "(", ")", "-", "_x", "é", "4111111111111111", "10.0.0.1", "x@y.z"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 16)))
        plain = [
            (m.start(), k, m.end())
            for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(MEANT[kind], text)
            if passes(kind, m[0])
        ]
        assert personal_data.pattern_spans(text) == sorted(plain)


@pytest.fixture(scope="module")
def field(documents):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = {
        i: f"phone +1 {digits(3)} 555 {digits(4)} card {digits(16)} at 10.0.{i % 250}.1, mail u{i}@mail.example.com, order {digits(8)}"
        for i in range(300)
    }
    return personal_data.fit_field(documents(texts))


def test_a_number_found_once_is_found_again_in_other_forms(documents, field):
    texts = {
        1: "call +1 706 555 3138 today, or later just 706-555-3138",
        2: "item 706-555-3138 alone",
        3: "jo.do@mail.example.com, that is jo.do (at) mail (dot) example (dot) com",
    }
    found = {r.doc_id: r for r in personal_data.personal_data(documents(texts), field).collect()}
    assert found[1].spans == "phone:5:20,phone:42:54" and found[1].n_phone == 1
    assert found[2].spans == "" and found[2].n_phone == 0
    assert found[3].spans == "email:0:22,email:32:71"


def test_personal_data_of_odd_texts(documents, odd_texts, field):
    rows = personal_data.personal_data(documents(odd_texts), field).collect()
    assert sorted(r.doc_id for r in rows) == sorted(odd_texts) and all(r.spans == "" for r in rows)
    assert personal_data.personal_data(documents({}), personal_data.fit_field(documents({}))).count() == 0


def test_forest_holds_on_findings_it_never_saw():
    model, unseen = secrets.fit_secret_forest(), secrets.starter_findings(2000, seed=99)
    x = np.array([secrets.features(r.value, r.before, r.after, r.path) for r in unseen.itertuples()])
    assert ((model.predict(x) >= 0.5) == (unseen["is_secret"] == 1)).mean() > 0.98


def test_secrets_are_reported_and_masked(documents, odd_texts):
    made_up = "9f1c37e05ab2468d9f1c37e05ab2468d01234567"
    texts = {
        100: f'é config token = "{made_up}" and more',
        101: f"fixed in commit {made_up} yesterday",
        102: "order 4952935900253052 from mail3.example.com",
    }
    model, table = secrets.fit_secret_forest(), documents(texts | odd_texts)
    found = secrets.secret_findings(table, model).collect()
    assert [(r.doc_id, texts[r.doc_id][r.start : r.end]) for r in found] == [(100, made_up)]
    masked = {r.doc_id: r.text for r in table.withColumn("text", secrets.without_secrets(model)).collect()}
    assert masked == texts | odd_texts | {100: f'é config token = "{secrets.MASK}" and more'}


def test_values_of_credential_names_are_judged_whatever_they_look_like():
    # made up for the test
    reported = {
        'password = "hunter2!"': "hunter2!",
        'db_password="Tr0ub4dor&3"': "Tr0ub4dor&3",
        'token: "qwmzkdhfuvbxnplrtyaseioc"': "qwmzkdhfuvbxnplrtyaseioc",
        "API_KEY=9f1c37e05ab2468d9f1c37e05ab2468d01234567": "9f1c37e05ab2468d9f1c37e05ab2468d01234567",
    }
    harmless = [
        "password: str",
        'password = os.environ["PW"]',
        "token = get_token()",
        'secret = ""',
        "the secret: we never told anyone",
        "sha256 = 9f1c37e05ab2468d9f1c37e05ab2468d",
        "commit=9f1c37e05ab2468d9f1c37e05ab2468d01234567",
    ]
    texts, model = [*reported, *harmless], secrets.fit_secret_forest()
    found = [(texts[i], texts[i][a:b]) for i, a, b, score in secrets._scored(model, texts, [None] * len(texts)) if score >= 0.5]
    assert found == list(reported.items())


def test_candidates_do_not_overlap():
    rng = random.Random(6)
    bits = ["token", "secret=", " = ", '"', "'", "a1" * 9, "=", "==", ":", " ", "b", "\n", "password: ", ").", "é"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 20)))
        found = secrets.candidates(text)
        assert all(a < b for a, b in found) and all(b <= c for (_, b), (c, _) in zip(found, found[1:]))


def test_repeats_of_a_number_need_a_full_form_somewhere(documents, field):
    often = " and ".join(["706-555-3138"] * 40)
    texts = {1: "part 4471 2209 8813, again 4471 2209 8813", 2: f"{often}, in full +1 706 555 3138", 3: often}
    found = {r.doc_id: r.spans for r in personal_data.personal_data(documents(texts), field).collect()}
    assert found[1] == found[3] == "" and found[2].count("phone") == 41
