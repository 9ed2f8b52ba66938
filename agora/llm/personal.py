"""Personal data in texts: fixed patterns, and what boosted trees find to look like them.

Strict patterns give e-mail addresses, IP addresses, card and phone numbers that are always
reported. Looser patterns propose further, overlapping spans of each kind. To learn which of
these are personal data in unusual spelling, the strict matches are respelled: without "+",
with other separators, or with "at" and "dot" in words. Gradient-boosted trees learn to tell
them from candidates that have the form of none. Candidates of the same form teach nothing, as
they may be either. On examples set aside, a threshold for each kind is set so that nearly all
above it are respelled matches; the candidates above it are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.linear import sample_by_label
from agora.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")
#: The share of examples above a threshold that are respelled strict matches.
CONFIRMED = 0.97
#: Steps between chances 0 and 1 that a threshold can take.
STEPS = 10_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
STRICT = {
    # No address starts inside a run of digits, so none is tried from there.
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": re.compile(r"[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,64}){1,5}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?[.:,] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])[+(]{0,2}[0-9][0-9 ()./-]{5,20}[0-9](?![0-9])"),
}
CUES = {
    "email": re.compile(r"e-?mail|contact|write", re.I), "ip": re.compile(r"\bip\b|host|server|addr", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I), "phone": re.compile(r"phone|tel|call|mobil|fax", re.I),
}
SPAN = "struct<kind:int,start:int,end:int>"
FOUND = (f"doc_id long, text_key long, base array<{SPAN}>, "
         "others array<struct<kind:int,start:int,end:int,form:string,features:array<double>>>, "
         "known array<struct<form:string,features:array<double>>>")


def personal_data(docs: DataFrame, sample: int | None = None) -> DataFrame:
    """Spans of personal data in each whole text.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id, text_key``, and
    ``base`` and ``added``, arrays of ``kind`` (a number in KINDS), ``start`` and ``end`` in
    code points, end exclusive. ``base`` has the strict matches, leftmost first and free of
    overlap within a kind; ``added`` what the trees selected, free of overlap with any other
    span. Null and empty texts have neither. All distinct candidates train the trees and set the
    thresholds, or at most ``sample`` of them if that is given; without examples of both classes there
    is nothing to learn, and nothing is added.
    """
    small_batches(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(_candidates, FOUND).checkpoint()
    others = (found.select("doc_id", "text_key", F.explode("others").alias("o"))
              .select("doc_id", "text_key", "o.*"))
    known = found.select(F.explode("known").alias("k")).select("k.*")
    selected = _selected(others, known, sample)
    if selected is None:
        return found.select("doc_id", "text_key", "base", F.array().cast(f"array<{SPAN}>").alias("added"))
    spans = (selected.groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
             .agg(F.array_sort(F.collect_set(F.struct((-F.col("chance")).alias("rank"), "kind", "start", "end"))).alias("spans")))
    free = F.aggregate(
        "spans", F.array().cast(f"array<{SPAN}>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: (k.start < s.end) & (s.start < k.end)), kept)
        .otherwise(F.concat(kept, F.array(F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))))
    return (found.join(spans.select("own_id", "own_key", free.alias("added")),
                       found.doc_id.eqNullSafe(F.col("own_id")) & (found.text_key == F.col("own_key")), "left")
            .select("doc_id", "text_key", "base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added")))


def _selected(others: DataFrame, known: DataFrame, sample: int | None) -> DataFrame | None:
    """The candidates above their kind's threshold, with their chance."""
    unlike = others.join(known.select("form").distinct(), "form", "left_anti")
    examples = unlike.select(F.lit(0.0).alias("label"), "features").unionByName(known.select(F.lit(1.0).alias("label"), "features"))
    rows = sampled(examples, sample).withColumn("vector", array_to_vector("features")).checkpoint()
    seen = {r.label: r.n for r in rows.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(seen) < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=4, seed=0).fit(rows.where("number % 4 > 0"))
    chance = F.element_at(vector_to_array("probability"), 2)
    # Of fewer than four vectors none can be set aside; all of them judge.
    judged = (trees.transform(rows.where("number % 4 = 0 or vectors < 4"))
              .groupBy("kind", "label", (F.floor(chance * STEPS) / STEPS).alias("chance")).agg(F.sum("n").alias("n")).collect())
    limits = [_threshold([(r.chance, r.label, r.n) for r in judged if r.kind == k]) for k in range(len(KINDS))]
    scored = trees.transform(others.withColumn("vector", array_to_vector("features"))).withColumn("chance", chance)
    return scored.where(F.col("chance") >= F.element_at(F.array(*map(F.lit, limits)), F.col("kind") + 1))


def sampled(examples: DataFrame, sample: int | None = None) -> DataFrame:
    """All distinct ``features``, or at most ``sample`` in equal parts for every kind and ``label``.

    ``n`` is how many examples a row stands for, and ``weight`` its share of its kind and label;
    ``number`` counts the ``vectors`` of these. Copies, however many, take no other vector's place.
    """
    distinct = (examples.groupBy("label", "features").agg(F.count("*").alias("copies")).withColumn("kind", F.col("features")[0].cast("int"))
                .withColumn("side", F.col("kind") * 2 + F.col("label").cast("int")).checkpoint())
    totals = distinct.groupBy("side").agg(F.sum("copies").alias("total"))
    side = Window.partitionBy("side")
    chosen = distinct if sample is None else sample_by_label(distinct, "side", "features", max(1, sample // (2 * len(KINDS))))
    return (chosen
            .withColumn("weight", F.col("copies") / F.sum("copies").over(side)).withColumn("vectors", F.count("*").over(side))
            .withColumn("number", F.row_number().over(side.orderBy(F.xxhash64("features"), "features")))
            .join(totals, "side").withColumn("n", F.col("weight") * F.col("total"))
            .select("kind", "label", "features", "n", "weight", "number", "vectors"))


def _threshold(judged: list[tuple[float, float, float]]) -> float:
    """The lowest chance from which on nearly all examples are personal data; 2 if there is none."""
    best, right, seen = 2.0, 0.0, 0.0
    for chance, alike in groupby(sorted(judged, reverse=True), key=lambda x: x[0]):
        for _, label, n in alike:
            right, seen = right + label * n, seen + n
        if right >= CONFIRMED * seen and chance > 0.5:
            best = chance
    return best


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """The (kind, start, end) of strict matches, by kind and start."""
    out, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, sign) if start < sign else None
        if match:
            out.append((0, start, match.end()))
        at = match.end() if match else sign + 1
    for kind, pattern in STRICT.items():
        out += [(KINDS.index(kind), *m.span()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return out


def _holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in found.split(".")))
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _luhn(digits: list[int]) -> bool:
    return sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0


def respelled(kind: int, found: str) -> list[str]:
    """Unusual spellings of a strict match that the loose pattern of its kind takes as a whole.

    Cards and phone numbers keep separators: a bare run of digits may be any number.
    """
    groups = re.findall("[0-9]+", found)
    if KINDS[kind] == "email":
        name, host = found.rsplit("@", 1)
        out = [name + at + host.replace(".", dot) for at, dot in (
            (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."), (" [at] ", "."), ("(at)", "."), ("[at]", "."),
            ("@", " (dot) "), ("@", " [dot] "), ("@", "(dot)"), ("@", "[dot]"))]
    elif KINDS[kind] == "ip":
        out = [" . ".join(groups), ". ".join(groups)]
    elif KINDS[kind] == "card":
        digits = "".join(groups)
        out = [mark.join(digits[k:k + 4] for k in range(0, len(digits), 4)) for mark in "./"]
    else:
        local = groups[1:] if len(groups[0]) <= 3 and sum(map(len, groups[1:])) >= 9 else groups
        out = [found[1:], "00" + found[1:]] + [mark.join(part) for part in (groups, local) for mark in "-. /"]
        out += [f"({local[0]}) " + "-".join(local[1:])]
        out = [x for x in out if len(re.findall("[0-9]+", x)) > 1]
    return [x for x in dict.fromkeys(out) if LOOSE[KINDS[kind]].fullmatch(x)]


def _form(kind: int, text: str, start: int, end: int) -> str:
    """What respelled matches share with each other, but not with most numbers: lengths of digit groups, checks, and a free stand."""
    found, free = text[start:end], not (text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum())
    parts = re.sub("[^ .,:]", "", found) if KINDS[kind] == "ip" else "-".join(str(len(g)) for g in re.findall("[0-9]+", found)) if kind else ""
    return f"{KINDS[kind]} {free} {_sound(kind, found)} {parts}"


def _sound(kind: int, found: str) -> bool:
    """Whether a span holds in any spelling: number ranges, check digits, or a host that ends in letters."""
    if KINDS[kind] == "email":
        return re.search(r"[^\W\d_]{2,}$", found) is not None
    return _holds(KINDS[kind], ".".join(re.findall("[0-9]+", found)))


def _features(kind: int, text: str, start: int, end: int) -> list[float]:
    """Checks and format of the span, and what stands around it; its kind comes first."""
    found, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 1]
    digits = sum(c in "0123456789" for c in found)
    groups = re.findall("[0-9]+", found)
    sizes = [len(g) for g in groups] or [0]
    return [float(x) for x in (
        kind, _sound(kind, found), digits, len(groups), max(sizes), sizes[0], sizes[-1], found.count("."), found.count(","), found.count(":"),
        found.count("-"), found.count("/"), found.count(" "), "(" in found, "@" in found,
        before[-1:].isspace() or not before, before[-1:].isalnum(), after.isspace() or not after, after.isalnum(),
        bool(CUES[KINDS[kind]].search(before)))]


def _example(kind: int, text: str, start: int, end: int) -> dict[str, str | list[float]]:
    return {"form": _form(kind, text, start, end), "features": _features(kind, text, start, end)}


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hint = re.compile(r"[0-9@]|[\[(]at[\])]")
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    example = [("form", pa.string()), ("features", pa.list_(pa.float64()))]
    for batch in batches:
        base, others, known = [], [], []
        for k in range(batch.num_rows):
            text = batch.column("text")[k].as_py() or ""
            strict = strict_spans(text) if hint.search(text) else []
            loose = {(n, *m.span()) for n, kind in enumerate(KINDS) for m in LOOSE[kind].finditer(text)} if hint.search(text) else set()
            base.append([{"kind": n, "start": a, "end": b} for n, a, b in strict])
            known.append([_example(n, (before := text[max(0, a - 30):a]) + new + text[b:b + 1], len(before), len(before) + len(new))
                          for n, a, b in strict for new in respelled(n, text[a:b])])
            others.append([{"kind": n, "start": a, "end": b} | _example(n, text, a, b) for n, a, b in sorted(loose)
                           if not any(a < d and c < b for _, c, d in strict)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(base, pa.list_(pa.struct(span))),
             pa.array(others, pa.list_(pa.struct([*span, *example]))), pa.array(known, pa.list_(pa.struct(example)))],
            names=["doc_id", "text_key", "base", "others", "known"])
