"""Phrase counts and scores against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from agora.llm.collocations import CUT_EVERY, collocations, parse


def plain(rows, least, covered, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 100 * a >= covered * c[p[i:i + size]]}
        rows = []
        for p in phrases.keys() - inner:
            score, k = min((2_000_000 * phrases[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -phrases[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def rows(seed, texts, prose):
    rng = random.Random(seed)
    passage = prose(150, seed=seed, vocabulary=900)
    made = [(" ".join(rng.choice([prose(rng.randrange(1, 80), seed=k, vocabulary=12), passage, "Straße, ÉTÉ\tété\x85 a.b;c\n", "New YORK city"])
                      for _ in range(rng.randrange(6))), rng.choice(["de", "en", None])) for k in range(texts)]
    return made + made[:20] + [(None, "de"), ("", "en"), (" \t\n", None), ("x " * 30_000, "en"), ("one", "fr"), ("und", "und")]


def test_phrases_equal_plain_counts(documents, prose):
    made = rows(1, 150, prose)
    docs = documents([(None, text, lang, None, None, 7) for text, lang in made], "chunk int")
    for least, covered, top in ((30, 80, 2000), (3, 50, 40), (1, 100, 500)):
        got = sorted(tuple(r) for r in collocations(docs, least, covered, top).collect())
        assert got == plain(made, least, covered, top)
    assert collocations(docs.limit(0)).count() == 0


def test_counts_past_single_precision_stay_exact(spark):
    from agora.llm.collocations import ranked
    big = (1 << 62) - 57
    counts = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 2)], "lang string, phrase string, words int, a long")
    totals = spark.createDataFrame([("en", big + 9)], "lang string, n long")
    assert [r.score for r in ranked(counts, totals, 80, 10).collect()] == [2_000_000 * big // (2 * big + 3)]


def test_a_shared_passage_gives_shared_chunks(documents, prose):
    passage = prose(60 * CUT_EVERY, seed=3, vocabulary=10_000)
    chunks = parse(documents([prose(k + 5, seed=k) + " " + passage + " " + prose(9, seed=-k) for k in range(20)])).collect()
    shared = [c for c in chunks if c.times == 20]
    assert len(shared) > 20 and sum(c.own for c in shared) > 50 * CUT_EVERY
    assert sum(c.own * c.times for c in chunks) == sum(k + 5 + 60 * CUT_EVERY + 9 for k in range(20))
