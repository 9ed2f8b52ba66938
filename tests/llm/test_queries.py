"""The jobs over whole tables against plain versions of what they return, digests included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from agora.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Personal data made up for the test, and numbers that only look like it.
PERSONAL = ["write to ann.lee@mail.example.org or bob@x-y.example, not @home", "host 10.0.0.255, version 1.2.3.4.5, no 10.0.0.256",
            "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +44 (20) 7946-0958 or +1 2", "é+49 30 123456789 x@y.z 0000000000001.2.3.4"]


@pytest.fixture(scope="module")
def texts(prose) -> dict[int, str | None]:
    rng = random.Random(5)
    passage, long = prose(60, seed=900, vocabulary=10_000), prose(400, seed=901, vocabulary=10_000)
    rows = [prose(rng.randrange(1, 120), seed=k, vocabulary=3_000) for k in range(60)]
    rows += [f"{prose(20, seed=k)} {passage} {prose(9, seed=k + 1)}" for k in range(3)] + [long, long + " end", long.upper(), long]
    rows += PERSONAL + [None, "", " \n", "one", "One two", "0" * 5000 + "1.2.3.4", "Ünïcode ʼwords\x1f日本語 İI x " * 20]
    return {3 * k + 1: t for k, t in enumerate(rows)}


@pytest.fixture(scope="module")
def items(texts) -> dict[str, str | None]:
    words = LETTERS.findall(texts[1 + 3 * 60])
    return {"b10": " ".join(words[25:45]).upper(), "b9": "; ".join(words[40:50]), "short": "One, TWO", "none": "...", "null": None, "absent": "zz " * 12}


@pytest.fixture(scope="module")
def folder(spark, documents, texts, items, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("tables"))
    documents([(k, t, "en", "a") for k, t in texts.items()]).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_linked(ids, links) -> dict[int, int]:
    """The smallest id that each id reaches."""
    found = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_copies(spark, folder, texts):
    prints = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = smallest_linked(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, folder).collect()}
    assert got == {k: (f"{p:016x}", groups[k]) for k, p in prints.items()}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder, texts):
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all((p.lstrip("0") or "0").isdigit() and len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                                          for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    for r in queries.personal_spans(spark, folder).collect():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[r.doc_id] or "") if holds(m[0])] for kind, (p, holds) in rules.items()}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values())), r.doc_id
        assert r.base_sha256 == sha(",".join(sum(spans.values(), [])))
        assert set(sum(spans.values(), [])) <= set(r.spans.split(","))


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want, start = {}, 0
    for k, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[k] = (start, len(ids), crc32(array("I", ids).tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_files(spark, folder).collect()} == want


def test_benchmark_passages(spark, folder, texts, items):
    windows = defaultdict(set)
    for item, text in items.items():
        words = LETTERS.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    hits = 0
    for r in queries.benchmark_contamination(spark, folder).collect():
        words = LETTERS.findall((texts[r.doc_id] or "").translate(LOWER))
        hit, found = set(), set()
        for i in range(len(words)):
            for n in {len(w) for w in windows}:
                if names := windows.get(tuple(words[i:i + n])) if i + n <= len(words) else None:
                    hit |= set(range(i, i + n))
                    found |= names
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
        hits += bool(hit)
    assert hits >= 4


def test_repeated_passages(spark, folder, texts):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    times = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    removed = 0
    for r in queries.repeated_passages(spark, folder).collect():
        own = words[r.doc_id]
        gone = {i + j for i in range(len(own) - 34) if times[tuple(own[i:i + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
        removed += len(gone)
    assert removed > 1000


def test_near_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = {k: (centres[k % 12] + rng.normal(size=16) * 0.35).tolist() for k in range(150)}
    rows |= {200: None, 201: [0.0] * 16, 202: [float("nan")] * 16, 203: [None] + [1.0] * 15}
    spark.createDataFrame([(k, v, k % 3) for k, v in rows.items()], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in rows.items() if k < 200}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.9]
    counts, groups = Counter(k for pair in links for k in pair), smallest_linked(rows, links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.near_embeddings(spark, str(tmp_path)).collect()}
    assert links and got == {k: (counts[k], groups[k], groups[k] == k) for k in rows}
