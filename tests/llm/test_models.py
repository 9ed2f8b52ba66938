"""Learned models on held-out rows. The languages and the toxic words are made up for the test."""

from __future__ import annotations

import random

from agora.llm import language, toxicity

SYLLABLES = {"xa": "ka to mi re", "xb": "ölü çar şem ğun", "xc": "str vlk prst krk"}


def texts(n, seed, insults=False):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(rng.randrange(8, 60))]
        toxic = int(insults and rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Zlorp!", "grumfik", "grumfiken"]))
        rows.append((k, " ".join(words), lang, toxic))
    return rows


def test_language_of_held_out_and_odd_texts(documents):
    model = language.train(documents([r[:3] for r in texts(300, 1)] + [(900, None, "xa"), (901, "kato", None), (None, "kato", "xb")]))
    new = [r[:3] for r in texts(150, 2)]
    odd = [(1000, None), (1001, ""), (1002, "12 !? 🎉"), (1003, "katomi " * 20_000)]
    docs = documents(new + odd)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in new) >= 148
    assert [(got[k].lang_pred, got[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred == "xa" and all(0 <= r.score <= 1 for r in got.values())
    assert {r.doc_id for r in language.accepted(docs, model).collect()} <= set(got) - {1000, 1001, 1002}
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.accepted(docs, nothing).count() == len(new) + 1


def test_toxic_texts_of_held_out_rows(spark, documents):
    rows = texts(1200, 3, insults=True)
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents([r[:2] for r in rows]), labels)
    new = texts(300, 4, insults=True)
    got = {r.doc_id: r.score for r in toxicity.score(documents([r[:2] for r in new] + [(900, None), (901, "")]), model).collect()}
    assert sum((got[r[0]] >= 0.5) == r[3] for r in new) >= 290
    assert got[900] == got[901] < 0.5
    unlearned = toxicity.train(documents(["a"]).limit(0), labels)
    assert {r.score for r in toxicity.score(documents(["a", None]), unlearned).collect()} == {0.5}
