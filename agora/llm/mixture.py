"""Mixing sources to target shares of words, by Pareto order sampling.

Every source gets a number of words to contribute. If that is more than the source has, all
of its documents first enter as often as they do for certain: the whole part of the expected
copies. The rest is a sample of fixed size: each document draws a number from its id, the odds
of that draw are divided by the odds of its inclusion, and the documents with the smallest
ratios enter until the source's words are reached.

Where the sample ends is found from a histogram of the ratios, so no source, however large,
is ever sorted as a whole. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Steps of the histogram, and documents looked at beyond the step where the sample ends.
STEPS = 1 << 16
RESERVE = 200
#: Times the gap left by a document that does not fit is filled from those behind it.
FILLS = 5


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
            preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How often each document enters a mix of the sources.

    Needs ``doc_id, text, source``; other columns are read by ``preference`` only. Sources in
    code-point order, null last, take the ``weights`` in turn and divide ``share`` times all
    words; no source gives more than ``most`` times its words, and what it cannot give goes to
    the others by weight. ``preference`` (default: all alike) scales a document's expected
    copies against others of its source.

    Returns one row per input row: ``doc_id, text_key`` (a hash of the text), ``size`` (words),
    ``source_size, target, copies, taken`` (words the mix takes). Texts without words, null ones
    included, have size 0 and enter with the whole copies alone. The same documents give the
    same mix; rows repeated in the input draw alike.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    wish = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    sized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").alias("name"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"), words.alias("size"), wish.alias("wish"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))).alias("draw")).checkpoint()
    expected = F.least(F.coalesce(F.try_divide(F.col("target") * F.col("wish"), F.col("wished")), F.lit(0.0)), F.lit(float(most)))
    chance = F.col("expected") - F.col("whole")
    ratio = F.try_divide(F.col("draw") * (1 - F.col("chance")), (1 - F.col("draw")) * F.col("chance"))
    drawn = (sized.join(targets(sized, weights, share, most), "source")
             .withColumn("expected", expected).withColumn("whole", F.floor("expected")).withColumn("chance", chance)
             .withColumn("order", F.when(F.col("chance") > 0, ratio / (1 + ratio)).otherwise(1.0))
             .withColumn("step", F.floor(F.col("order") * STEPS)))

    in_order = Window.partitionBy("source").orderBy("step")
    steps = (drawn.groupBy("source", "step").agg(
                F.sum("size").alias("words"), F.count("*").alias("n"), F.max("target").alias("target"),
                F.sum(F.col("size") * F.col("whole")).alias("certain"))
             .withColumn("wanted", F.col("target") - F.sum("certain").over(Window.partitionBy("source")))
             .withColumn("words_to", F.sum("words").over(in_order)).withColumn("n_to", F.sum("n").over(in_order))
             .withColumn("inside", F.col("words_to") <= F.col("wanted")))
    ends = (steps.groupBy("source").agg(
                F.max("wanted").alias("wanted"), F.coalesce(F.max(F.when(F.col("inside"), F.col("step"))), F.lit(-1)).alias("last_inside"),
                F.coalesce(F.max(F.when(F.col("inside"), F.col("words_to"))), F.lit(0)).alias("words_inside"),
                F.coalesce(F.max(F.when(F.col("inside"), F.col("n_to"))), F.lit(0)).alias("n_inside")))
    reserve = (steps.select("source", "step", "n", "n_to").join(ends, "source")
               .where((F.col("step") > F.col("last_inside")) & (F.col("n_to") - F.col("n") < F.col("n_inside") + RESERVE))
               .groupBy("source").agg(F.max("step").alias("last_reserve")))
    placed = drawn.join(ends.join(reserve, "source", "left"), "source")
    border = (F.col("chance") > 0) & (F.col("step") > F.col("last_inside")) & (F.col("step") <= F.coalesce("last_reserve", F.lit(-1)))
    chosen = _filled(placed.where(border).withColumn("left", F.col("wanted") - F.col("words_inside")))
    rest = placed.where(~border).withColumn("chosen", F.col("step") <= F.col("last_inside"))
    columns = ["doc_id", "text_key", "size", "source_size", "target", "whole", "chosen", "chance"]
    copies = F.col("whole") + (F.col("chosen") & (F.col("chance") > 0)).cast("long")
    return (rest.select(columns).unionByName(chosen.select(columns)).withColumn("copies", copies)
            .select("doc_id", "text_key", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Each source's words and target: the level at which all targets, cut at ``most`` times the source, add up."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fullest = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("name").alias("name"),
                                          F.sum(F.col("size") * F.col("wish")).alias("wished")))
    number = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    weighted = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(most)).withColumn("fills_at", F.col("most") / F.col("weight")))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fullest), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))
    return (weighted.withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "wished", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _filled(border: DataFrame) -> DataFrame:
    """Choose documents in order while they fit; then go on behind the first that does not.

    In the end, the first document that is too long but brings the source nearer to its target enters too.
    """
    source = Window.partitionBy("source").orderBy("order", "doc_id", "text_key")
    so_far, whole = source.rowsBetween(Window.unboundedPreceding, 0), source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    border = border.withColumn("chosen", F.lit(False))
    for _ in range(FILLS):
        fits = ~F.col("chosen") & (F.col("size") <= F.col("left"))
        border = (border.withColumn("fits", fits).withColumn("run", F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(so_far))
                  .withColumn("now", F.col("fits") & (F.col("run") <= F.col("left")))
                  .withColumn("chosen", F.col("chosen") | F.col("now"))
                  .withColumn("left", F.col("left") - F.sum(F.when(F.col("now"), F.col("size")).otherwise(0)).over(whole)))
    nearer = ~F.col("chosen") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left"))
    first = Window.partitionBy("source", "nearer").orderBy("order", "doc_id", "text_key")
    return (border.withColumn("nearer", nearer)
            .withColumn("chosen", F.col("chosen") | (F.col("nearer") & (F.row_number().over(first) == 1))))


def mixed(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as they enter the mix; repeated rows share the larger number."""
    copies = (mix.where("copies > 0").groupBy(F.col("doc_id").alias("mix_id"), F.col("text_key").alias("mix_key"))
              .agg(F.max("copies").cast("int").alias("mix_copies")))
    joined = docs.join(copies, docs.doc_id.eqNullSafe(F.col("mix_id")) & (F.xxhash64(docs.text) == F.col("mix_key")))
    repeated = joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return repeated.select([docs[c] for c in docs.columns])
