"""Toxic texts, found by a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of longer words, so that compounds of one
stem share a term. Each term has a weight, and terms that carry weight also have a short
vector: the product of two vectors adds to the score when both terms stand in one text. That
tells an insult beside a mention of a group from either alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.linear import Ftrl, sample_by_label
from agora.llm.phrases import IS_TERM, LOWER
from agora.llm.words import small_batches, text_slices, word_hashes, word_spans

BUCKETS = 1 << 20
#: Lengths in bytes of the word beginnings that count as terms of longer words.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
FACTORS = 4
#: Labelled documents of each class that the model is fitted on.
SAMPLE = 4000
EPOCHS = 6


@dataclass
class ToxicityModel:
    """``place`` gives each term bucket its row in ``weights`` and ``factors``; row 0 is for all without weight."""

    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by ``doc_id``.

    At most ``sample`` documents of each class are used; the shares of the classes come from
    all labels. Rows with a null teach nothing, and neither do labels that contradict each
    other. Without any labelled row every text scores 0.5.
    """
    known = (labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most and toxic in (0, 1)").select("doc_id", "toxic")
             .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = sample_by_label(known, "toxic", "doc_id", sample)
    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids of each class
            .mapInArrow(_term_rows, "doc_id long, toxic int, terms binary").toLocalIterator())
    examples = []
    for r in sorted(rows, key=lambda r: (r.doc_id, r.terms)):
        at, times = np.unique(np.frombuffer(r.terms, np.int32), return_counts=True)
        examples.append((r.toxic, at, times.astype(float)))
    return _fitted(examples, sizes)


def _fitted(examples: list[tuple[int, np.ndarray, np.ndarray]], sizes: dict[int, int]) -> ToxicityModel:
    place = np.zeros(BUCKETS, np.int32)
    toxic = sum(e[0] for e in examples)
    # The sample may hold the classes in other shares than the labels do.
    shift = np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)) - np.log((toxic + 0.5) / (len(examples) - toxic + 0.5))
    rng = np.random.default_rng(0)
    linear, bias = Ftrl((BUCKETS,), rate=0.3, lasso=3.0, ridge=0.1), Ftrl((1,), rate=0.1, lasso=0, ridge=0)
    one = np.array([0])
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            label, at, _ = examples[k]
            error = _chance(linear.weights(at).sum() + bias.weights()[0]) - label
            linear.learn(at, np.full(len(at), error))
            bias.learn(one, np.array([error]))

    used = np.flatnonzero(linear.weights())
    place[used] = np.arange(1, len(used) + 1)
    weights = np.concatenate([[0.0], linear.weights(used)])
    factors = np.concatenate([np.zeros((1, FACTORS)), rng.normal(0, 0.05, (len(used), FACTORS))])
    offset, squares = float(bias.weights()[0]), np.full((len(used) + 1, FACTORS + 1), 1e-2)
    small = [(label, p[p > 0]) for label, at, _ in examples for p in [place[at]]]
    for _ in range(EPOCHS):
        for k in rng.permutation(len(small)):
            label, at = small[k]
            own = factors[at]
            total = own.sum(axis=0)
            error = _chance(offset + weights[at].sum() + (total @ total - (own * own).sum()) / 2) - label
            slope = np.column_stack([np.full(len(at), error), error * (total - own)]) + 1e-4 * np.column_stack([weights[at], own])
            squares[at] += slope ** 2
            step = 0.05 * slope / np.sqrt(squares[at])
            weights[at] -= step[:, 0]
            factors[at] -= step[:, 1:]
            offset -= 0.01 * error
    return ToxicityModel(place, weights, factors, offset + shift if examples else 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each whole text is toxic: ``doc_id, score``, one row per input row.

    Needs ``doc_id`` and ``text``. Null and empty texts have no terms and get the score of a
    text of which nothing is known.
    """
    small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scored, sent=sent), "doc_id long, score double")


def _chance(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: the text and the number of each distinct word in it, and all words' terms (-1: none)."""
    for first, last, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, IS_TERM)
        _, which, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        pairs = np.unique(np.repeat(np.arange(last - first), np.diff(firsts)) << 32 | number)
        starts, ends = starts[which], ends[which]
        order = np.argsort(starts)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        starts, ends = starts[order], ends[order]
        terms = [(word_hashes(data, starts, ends) >> np.uint64(44)).astype(np.int32)]
        for n in BEGINNINGS:
            long = ends - starts > n
            part = np.full(len(starts), -1, np.int32)
            # Another constant than the whole word's: "idiot" and "idiot..." are two terms.
            part[long] = ((word_hashes(data, starts[long], starts[long] + n) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int32)
            terms.append(part)
        yield first, last, pairs >> 32, pairs & 0xFFFFFFFF, np.array(terms)[:, back]


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for first, last, text, number, terms in _terms(batch.column("text")):
            edges = np.searchsorted(text, np.arange(last - first + 1))
            for a, b in zip(edges[:-1], edges[1:]):
                own = terms[:, number[a:b]].ravel()
                found.append(np.unique(own[own >= 0]).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int32()),
                                          pa.array(found, pa.binary())], names=["doc_id", "toxic", "terms"])


def _scored(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    model = sent.value
    for batch in batches:
        out = np.full(batch.num_rows, model.bias)
        for first, last, text, number, terms in _terms(batch.column("text")):
            place = np.where(terms >= 0, model.place[terms], 0)[:, number]
            # Each term counts once in a text, whatever number of its words have it.
            at = np.unique((text << 32 | place)[place > 0])
            text, place = at >> 32, at & 0xFFFFFFFF
            factors = model.factors[place]
            own = np.bincount(text, model.weights[place] - (factors * factors).sum(axis=1) / 2, last - first).astype(float)
            for f in range(factors.shape[1]):
                own += np.bincount(text, factors[:, f], last - first) ** 2 / 2
            out[first:last] += own
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_chance(out))], names=["doc_id", "score"])
