"""Counts against plain versions, and junk told from ordinary text by its tokens."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log2

from sentencepiece import SentencePieceProcessor

from agora.llm.fertility import judged, measured

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain(text, model):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
    tokens = [t for w in words for t in model.encode(w)]
    spread = -sum(n / len(tokens) * log2(n / len(tokens)) for n in Counter(tokens).values())
    return ([len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(tokens)],
            [sum(map(len, words)) / max(1, len(tokens)), sum(map(model.is_byte, tokens)) / max(1, len(tokens)), spread / log2(min(max(2, len(tokens)), model.vocab_size()))])


def test_counts_equal_plain_versions(documents, prose):
    model, rng = SentencePieceProcessor(model_file=VOCABULARY), random.Random(2)
    parts = ["a", "b b b b b b", "the cat sat on the mat", "\n", "\n\n", " x\n", "x\n", "été über", "\U0001f995", "|#|", "\t<>", "\r", "\x85", "漢字", "#*$%&", prose(300)]
    texts = [None, "", " \n", *("".join(rng.choice(parts) + rng.choice([" ", ""]) for _ in range(rng.randrange(40))) for _ in range(300)), "go " * 200_000]
    docs = documents([(k, t, None, None, None, 3) for k, t in enumerate(texts)], "n_words int")
    rows = measured(docs, VOCABULARY, cached_words=50).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts, shares = plain(texts[r.doc_id], model)
        assert list(r[2:8]) == counts, texts[r.doc_id]
        assert all(abs(a - b) < 1e-9 for a, b in zip(r[8:], shares))
    assert judged(docs.limit(0), VOCABULARY).count() == 0


def test_junk_is_rejected_and_ordinary_text_stays(documents):
    rng = random.Random(3)
    words = "the old river ran past a small town where people sold bread and fish on every market day until winter came with heavy snow".split()
    texts = {k: " ".join(rng.choice(words) for _ in range(rng.randrange(150, 220))) for k in range(400)}
    junk = {400 + k: " ".join("".join(rng.choice("qxzjvk0123") for _ in range(9)) for _ in range(180)) for k in range(20)}
    odd = {500: None, 501: "", 502: "nine words are too few for any text here", 503: "one two three four five six " * 30}
    rows = [(k, t, "en") for k, t in (texts | junk | odd).items()] + [(600 + k, texts[0], "en") for k in range(300)]  # one text very often
    got = {r.doc_id: r for r in judged(documents(rows + [(None, texts[1], None)]), VOCABULARY).collect()}
    assert len(got) == len(rows) + 1
    assert not any(got[k].kept for k in junk) and not any(got[k].base_failed for k in junk)
    assert all(got[k].base_failed and not got[k].kept for k in odd)
    assert sum(got[k].kept for k in texts) >= 390 and got[None].kept
