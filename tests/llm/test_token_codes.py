"""Token folders: whole texts through the tokenizer, an exact round trip and single tokens."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from agora.llm.token_codes import LEVELS, WordEncoder, decode_all, encode_ids, read_tokens, tokens_at, write_tokens
from agora.llm.words import small_batches

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
#: Made up to hold what could split otherwise than at white space.
TEXTS = ["The cat's hat, isn't it?", "", None, " \t\n", "A.B.C... ,,,x. y, 12,345.6. it.", "É ẞ İstanbul naïve ÀÉ. é H̱ ẖ.",
         "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", "a b c　d", "́x ý", "日本語 текст 🎉🎉", "'S 'll. o'",
         "CamelCase HTTP2 don't. (x) x) ...", "z" * 30_000, "word " * 5000, "ǅ ŉ ﬁ Å K"]


def test_codes_give_back_all_ids_and_any_id():
    rng = np.random.default_rng(0)
    for top in (2, 200, 50_000, 1 << 20, (1 << 32) - 1):
        for n in (1, 511, 512, 513, 5000):
            ids = rng.integers(0, top, n, endpoint=True).astype(np.uint32)
            code = encode_ids(ids)
            assert np.array_equal(decode_all(code), ids)
            places = rng.integers(0, n, 200)
            assert np.array_equal(tokens_at(code, places), ids[places])
    assert sum(LEVELS) == 32


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_words_give_the_ids_of_whole_texts(prose):
    encoder = WordEncoder(TOKENIZER)
    for text in [t or "" for t in TEXTS] + [prose(300)]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()])[0].tolist() == whole, text


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_folder_lists_documents_in_order(spark, documents, prose, tmp_path):
    from tokenizers import Tokenizer

    rows = list(enumerate(TEXTS + [prose(400, seed=k) for k in range(30)])) + [(3, " \t\n"), (None, "no id")]
    random.Random(0).shuffle(rows)
    docs = documents([r + (None, None, None, 1) for r in rows], "part int")
    write_tokens(docs, TOKENIZER, str(tmp_path / "ids"), partitions=3)
    got = sorted(read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    want = []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    write_tokens(docs.limit(0), TOKENIZER, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_tasks_receive_few_long_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.slice(0, 1).set_column(0, "n", pa.array([len(batch)]))

    small_batches(spark)
    long = spark.range(0, 40, 1, 1).selectExpr("id AS n", "repeat('x', 1000000) AS text")
    assert max(r.n for r in long.mapInArrow(sizes, "n long, text string").collect()) <= 10
