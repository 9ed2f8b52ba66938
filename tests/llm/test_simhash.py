"""Fingerprints and their groups against a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from agora.llm.components import components
from agora.llm.simhash import _variants, first_of_each, links, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, size=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(200, 260)]
    pairs = chain + star + [(900, 900), (7000, 6000), (6000, 7000)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = smallest_reachable({x for p in pairs for x in p if p[0] != p[1]}, [p for p in pairs if p[0] != p[1]])
    assert got == want
    assert components(spark.createDataFrame([(5, 5)], "a long, b long")).count() == 0


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(1)
    values = {0, -1, 1, (1 << 63) - 1}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 30)):
            values.add((x if x < 1 << 63 else x - (1 << 64)))
            for _ in range(rng.randrange(1, 5)):
                x ^= 1 << rng.randrange(64)
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (3, 2, 0, 5):
        close = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        want = {k: v for k, v in smallest_reachable(values, close).items() if any(k in p for p in close)}
        got = {r.node: r.component for r in components(links(frame, distance, block=8)).collect()}
        assert got == want


def test_groups_of_documents(documents, prose):
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one two", "ONE two three", "É é ü", "x" * 40_000]
    for k in range(25):
        words = prose(200, seed=k, vocabulary=5000).split()
        for _ in range(4):
            texts.append("  ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = {r.doc_id: r for r in near_duplicates(documents(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    close = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(range(len(texts)), close)
    assert {k: r.component_id for k, r in rows.items()} == want
    assert len(set(want.values())) < len(texts) - 25


def test_one_row_of_each_group_stays(documents, prose):
    rows = [(3, prose(90)), (2, prose(90)), (2, prose(90)), (2, prose(90, seed=8)), (None, prose(90)), (None, prose(80, seed=9)),
            (None, prose(80, seed=9)), (9, None), (8, ""), (1, prose(70, seed=4))]
    docs = documents([r + (None, None, None, 1) for r in rows], "component_id long")
    kept = first_of_each(docs, near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(2, prose(90)), (2, prose(90, seed=8)), (0, prose(80, seed=9)), (8, ""), (1, prose(70, seed=4))])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_table_of_a_step_goes_to_every_task(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    plan = components(chain)._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_a_fingerprint_has_few_variants():
    kept = _variants(3)
    assert len(kept) == 10 and all((k & (1 << 64) - 1).bit_count() >= 24 for k in kept)
