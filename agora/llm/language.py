"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed n-grams of one to three letters, word bounds included.
The model is trained with follow-the-regularised-leader and elastic-net penalties, so most
n-grams end with no weight. A part of the sample is set aside to fit one temperature, which
turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.linear import Ftrl, sample_by_label
from agora.llm.words import small_batches, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Documents that the weights are fitted on, over all languages.
SAMPLE = 4000
EPOCHS = 4
SCALE = 10.0


@dataclass
class LanguageModel:
    """``weights`` holds one row per n-gram bucket, with the inverse document frequency applied."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            out[k] = ord(low) if len(low := c.lower()) == 1 else k
    return out


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: n-gram buckets, one row per order (BUCKETS: none), and the texts' bounds."""
    for first, last, data, offsets in text_slices(column, 1 << 18):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        letters, bounds = _letters()[points], before[offsets]
        keep = letters > 0
        keep[1:] |= letters[:-1] > 0
        kept = np.concatenate([[0], np.cumsum(keep)])
        letters, bounds = letters[keep].astype(np.uint64), kept[bounds]
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(letters))
        rows, code = [], np.zeros(len(letters), np.uint64)
        for n in ORDERS:
            code = code * np.uint64(0x9E3779B97F4A7C15)
            code[:len(letters) - n + 1] += letters[n - 1:]
            bucket = ((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int32)
            bucket[(left < n) | ((letters == 0) & (n == 1))] = BUCKETS
            rows.append(bucket)
        yield first, last, np.array(rows), bounds


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows with ``doc_id, text, lang``; rows with a null in any of them teach nothing.

    Document frequencies come from all of these rows, the weights from a sample of at most
    ``sample``, split evenly over the languages. Without rows the model knows no language.
    """
    small_batches(docs.sparkSession)
    known = docs.select("doc_id", "text", "lang").dropna()
    frequencies = (known.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
                   .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0)
    counts = np.zeros(BUCKETS + 1)
    for r in frequencies:
        counts[r.bucket] = r.n
    rarity = SCALE * np.log((counts[-1] + 1) / (counts + 1))
    rarity[-1] = 0
    chosen = sample_by_label(known.select("doc_id", "lang"), "lang", "doc_id", max(1, sample // len(languages)))
    few = F.broadcast(chosen.select("doc_id").distinct())  # at most ``sample`` ids
    rows = known.join(few, "doc_id", "left_semi").mapInArrow(_counted, "doc_id long, lang string, buckets binary, shares binary")
    examples = [(languages.index(r.lang), b := np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32) * rarity[b])
                for r in sorted(rows.toLocalIterator(), key=lambda r: (r.doc_id, r.lang, r.buckets))]
    np.random.default_rng(0).shuffle(examples)
    return _fitted(languages, examples, rarity)


def _fitted(languages: list[str], examples: list[tuple[int, np.ndarray, np.ndarray]], rarity: np.ndarray) -> LanguageModel:
    aside = len(examples) // 5
    model = Ftrl((BUCKETS + 1, len(languages)), rate=0.5, lasso=0.05, ridge=0.1)
    bias = Ftrl((1, len(languages)), rate=0.1, lasso=0, ridge=0.1)
    one = np.array([0])
    for _ in range(EPOCHS):
        for label, at, x in examples[aside:]:
            error = _softmax(x @ model.weights(at) + bias.weights()[0])
            error[label] -= 1
            model.learn(at, x[:, None] * error)
            bias.learn(one, error[None])
    weights, offset = model.weights(), bias.weights()[0]
    # Copies of what was learned from would look too certain; a floor keeps the temperature honest.
    scores = [(label, x @ weights[at] + offset) for label, at, x in examples[:aside] or examples]
    loss = lambda t: -sum(np.log(_softmax(s / t)[label] + 1e-12) for label, s in scores)
    temperature = min(np.geomspace(0.2, 20, 60), key=loss)
    return LanguageModel(languages, (weights * rarity[:, None]).astype(np.float32), offset, float(temperature))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``doc_id, text_key, lang_pred, score``.

    Needs ``doc_id`` and ``text``. Texts without letters, null and empty ones included, are
    ``und`` with score 0, and so are all texts if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(partial(_identified, sent=sent), "doc_id long, text_key long, lang_pred string, score double"))


def accepted(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is known with a probability of at least ``least``.

    If the model knows no language, all texts with letters stay.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_accepted, sent=sent, least=least), docs.schema)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; the last entry counts the texts."""
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for first, last, grams, bounds in _grams(batch.column("text")):
            for a, b in zip(bounds[:-1], bounds[1:]):
                seen = np.zeros(BUCKETS + 1, bool)
                seen[grams[:, a:b]] = True
                seen[-1] = True
                total += seen
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1, dtype=np.int32)), pa.array(total)], names=["bucket", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for _, _, grams, bounds in _grams(batch.column("text")):
            for a, b in zip(bounds[:-1], bounds[1:]):
                counts = np.bincount(grams[:, a:b].ravel(), minlength=BUCKETS + 1)[:-1]
                at = np.flatnonzero(counts)
                buckets.append(at.astype(np.int32).tobytes())
                shares.append((counts[at] / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("lang"), pa.array(buckets, pa.binary()),
                                          pa.array(shares, pa.binary())], names=["doc_id", "lang", "buckets", "shares"])


def _predictions(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its language (-1: unknown) and its probability."""
    best, sure = np.full(len(column), -1), np.zeros(len(column))
    for first, _, grams, bounds in _grams(column) if model.languages else ():
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        sums = sum(np.add.reduceat(model.weights[row], bounds[full]) for row in grams)
        n = sum(np.add.reduceat((row < BUCKETS).astype(np.int64), bounds[full]) for row in grams)
        chances = _softmax((sums / np.maximum(n, 1)[:, None] + model.bias) / model.temperature)
        full, chances = full[n > 0], chances[n > 0]
        best[first + full], sure[first + full] = chances.argmax(axis=1), chances.max(axis=1, initial=0)
    return best, sure


def _identified(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    names = [*sent.value.languages, UNKNOWN]
    for batch in batches:
        best, sure = _predictions(batch.column("text"), sent.value)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array([names[k] for k in best], pa.string()),
                                          pa.array(sure, pa.float64())], names=["doc_id", "text_key", "lang_pred", "score"])


def _accepted(batches: Iterator[pa.RecordBatch], sent: Broadcast, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best, sure = _predictions(batch.column("text"), sent.value)
        yield batch.filter(pa.array((best >= 0) & (sure >= least)))
