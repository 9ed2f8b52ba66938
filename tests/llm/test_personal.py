"""Strict spans against the plain patterns, and what the trees add. All personal data here is made up."""

from __future__ import annotations

import random
import re

from agora.llm.personal import KINDS, personal_data, sampled, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(number[::-1])]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    out = []
    for n, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((n, *m.span()))
    return out


def test_strict_spans_equal_the_patterns():
    rng = random.Random(0)
    parts = ["a@b.c", "x.y@", "@b.co", "a@b", "..", "@", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "0001.02.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (017) 555-7713", "+", "+49 ", "7", " ", "é", "-", "a", "00", ".5", "+12345678901234567", "a@b..c", "%@-.-"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert strict_spans(text) == plain(text), text
    assert strict_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_unusual_spelling_is_added_and_plain_numbers_stay(documents):
    rng = random.Random(1)
    texts = [None, "", "no data"]
    for k in range(400):
        number = f"{rng.randrange(200, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"
        texts.append(f"é call +1 ({number} now, {rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)} "
                     f"cost {rng.randrange(10**6, 10**7)} items on 2026-01-{k % 28 + 1:02}")
    docs = documents([(k, t, None, None, None, 1) for k, t in enumerate(texts)] + [(3, texts[3], None, None, None, 1), (None, texts[4])], "base int")
    rows = personal_data(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[4 if r.doc_id is None else r.doc_id] or ""
        assert [tuple(s) for s in r.base] == plain(text)
        spans = sorted((s.start, s.end) for s in [*r.base, *r.added])
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert not any("2026" in text[s.start:s.end] for s in r.added)
    assert personal_data(docs.limit(0)).count() == 0
    assert [len(r.added) for r in personal_data(documents([texts[5]])).collect()] == [0]


def test_common_unusual_spellings_are_found(documents):
    rng = random.Random(2)
    texts, odd = [], {}
    for k in range(900):
        area, middle, last = rng.randrange(200, 999), rng.randrange(100, 999), rng.randrange(1000, 9999)
        name, host = rng.choice(["kim", "lee.b", "j_x"]) + str(k), rng.choice(["host.example.org", "example.com"])
        card = next(c for c in (f"4{rng.randrange(10**14):014}{d}" for d in [*range(10)] * 99) if luhn(c))
        ip = [str(rng.randrange(256)) for _ in range(4)]
        if k % 3:  # two unusual spellings for each strict one
            odd[k] = [f"{name} (at) {host.replace('.', ' (dot) ')}", f"1 ({area}) {middle}-{last}", ".".join(card[i:i + 4] for i in (0, 4, 8, 12)), " . ".join(ip)]
            found = odd[k]
        else:
            found = [f"{name}@{host}", f"+1 ({area}) {middle}-{last}", card, ".".join(ip)]
        wrong_card = f"4111.1111.1111.{next(n for n in range(rng.randrange(1000, 9999), 10**4 + 9) if not luhn(f'411111111111{n}'))}"
        texts.append(f"so {found[0]} or {found[1]} and {found[2]} then {found[3]} of {rng.randrange(10**6, 10**12)} items, 2026-01-{k % 28 + 1:02} {k % 24:02}, "
                     f"list {k}, {k + 1}, {k + 2}, {k + 3} and {wrong_card} end")
    missed = wrong = 0
    for r in personal_data(documents(texts)).collect():
        added = {texts[r.doc_id][s.start:s.end] for s in r.added}
        missed += len(set(odd.get(r.doc_id, [])) - added)
        wrong += len(added - set(odd.get(r.doc_id, [])))
    assert missed <= 24 and wrong <= 24, (missed, wrong)


def test_copies_do_not_crowd_out_other_candidates(spark):
    rows = [(1.0, [3.0, 7.0])] * 500 + [(label, [float(kind), float(k)]) for label in (0.0, 1.0) for kind in range(4) for k in range(9)]
    got = sampled(spark.createDataFrame(rows, "label double, features array<double>"), 80).collect()
    assert len(got) == 72 and {(r.kind, r.label, r.vectors) for r in got} == {(kind, label, 9) for kind in range(4) for label in (0.0, 1.0)}
    assert [round(r.n) for r in got if r.label and r.features == [3.0, 7.0]] == [501]
    few = sampled(spark.createDataFrame(rows, "label double, features array<double>"), 16).collect()
    assert len(few) == 16 and round(sum(r.n for r in few)) == len(rows)


def test_all_candidates_count(spark):
    rows = spark.range(24_000).selectExpr("double(id % 2) label", "array(double(id % 3), double(id)) features")
    got = sampled(rows)
    assert got.count() == 24_000 and got.where("n = 1 and vectors = 4000").count() == 24_000
