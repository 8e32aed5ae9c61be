"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight. A source
whose share passes its cap (``max_epochs`` times its own words) is clamped there,
and the excess goes to the others by weight, until no share is above its cap.

A source's documents are then taken as many whole times as fit its target. The
words still missing come from a seeded order of its documents: those up to the cut
once more, and the document at the cut in part. Whether a document lies before the
cut follows from its own hash, so applying the mix needs no shuffle of texts.

Memory: the driver holds one row per source, which is the size of the weights table
that the caller writes. Everything per document stays distributed.

Defined cases: null text has 0 words, and is repeated with its source; null is a source of its own; sources without a
weight, and empty ones, get nothing; rows that repeat a document id share its part.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.llm.shared import SPACE, word_count

#: The seeded order is cut in so many slots, so that only one slot of a source is ever sorted.
SLOTS = 4096

PLAN_SCHEMA = ("source string, source_size long, target double, whole long, "
               "cut_slot long, cut_hash long, cut_words long")


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    """Target of each source: its weight's share of ``budget``, at most ``max_epochs`` times its size."""
    caps = {s: max_epochs * sizes[s] for s in sizes}
    targets = {s: 0.0 for s in sizes}
    free = {s for s in sizes if caps[s] > 0 and weights.get(s, 0) > 0}
    left = float(budget)
    while free:
        per_weight = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * per_weight >= caps[s]}
        if not over:
            return targets | {s: weights[s] * per_weight for s in free}
        targets |= {s: float(caps[s]) for s in over}
        left -= sum(caps[s] for s in over)
        free -= over
    return targets


def _order(doc_id: Column, seed: int) -> tuple[Column, Column]:
    """Slot and hash of a document in the seeded order of its source."""
    h = F.xxhash64(doc_id, F.lit(seed))
    return F.pmod(h, F.lit(SLOTS)), h


def mixing_plan(docs: DataFrame, weigh: Callable[[list], dict], share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """One row per source: its size and target in words, whole repetitions and the cut.

    ``weigh`` gets the list of sources, by code point with null last, and returns
    their weights. ``share`` is the budget in proportion to all words.
    """
    spark = docs.sparkSession
    slot, h = _order(F.col("doc_id"), seed)
    keyed = docs.select(F.col("source").alias("source"), slot.alias("slot"), h.alias("hash"),
                        F.col("text").alias("text"))
    slots = keyed.groupBy("source", "slot").agg(F.sum(word_count(F.col("text"))).alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - F.col("words")
    slots = slots.select("source", "slot", "words", before.alias("before")).persist()
    try:
        sizes = {r.source: r.words for r in slots.groupBy("source").agg(F.sum("words").alias("words")).collect()}
        names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
        targets = water_fill(sizes, weigh(names), share * sum(sizes.values()), max_epochs)
        rows = {}
        for s in names:
            whole = int(targets[s] // sizes[s]) if sizes[s] else 0
            rows[s] = (s, sizes[s], targets[s], whole, round(targets[s] - whole * sizes[s]))
        wanted = spark.createDataFrame(list(rows.values()), "wanted_source string, size long, target double, whole long, extra long")
        cuts = (slots.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("wanted_source")))
                .where((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("words")))
                .select("source", "slot", (F.col("extra") - F.col("before")).alias("missing")).collect())
    finally:
        slots.unpersist()
    at = spark.createDataFrame([tuple(c) for c in cuts], "cut_source string, cut_slot long, missing long")
    # Only the slot that holds a source's cut is sorted: one in SLOTS of its documents.
    inside = (keyed.join(F.broadcast(at), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("slot") == F.col("cut_slot")))
              .groupBy("source", "slot", "hash", "missing")
              .agg(F.sum(word_count(F.col("text"))).alias("words"), F.count(F.lit(1)).alias("copies")))
    run = F.sum("words").over(Window.partitionBy("source").orderBy("hash"))
    found = (inside.select("*", run.alias("run"))
             .where((F.col("run") >= F.col("missing")) & (F.col("run") - F.col("words") < F.col("missing")))
             .select("source", "slot", "hash",
                     F.expr("cast((missing - run + words) div copies as long)").alias("part")).collect())
    cut = {r.source: (r.slot, r.hash, r.part) for r in found}
    return spark.createDataFrame([rows[s][:4] + cut.get(s, (-1, 0, 0)) for s in names], PLAN_SCHEMA)


def _planned(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with its words, its source's plan and its part."""
    slot, h = _order(F.col("doc_id"), seed)
    # The original columns travel in one struct, so no name of theirs can clash with the plan's.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("of"),
                       word_count(F.col("text")).alias("size"), slot.alias("slot"), h.alias("hash"))
    # The plan has one row per source of the weights table, so it is small by construction.
    joined = rows.join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("source")), "left")
    here, cut = F.struct("slot", "hash"), F.struct(F.col("cut_slot").alias("slot"), F.col("cut_hash").alias("hash"))
    part = F.when(here < cut, F.col("size")).when(here == cut, F.least("cut_words", "size")).otherwise(F.lit(0))
    return joined.select("row", "size", "source_size", "target", "whole", part.cast("long").alias("part"))


def words_taken(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes of it."""
    return _planned(docs.select("doc_id", "source", "text"), plan, seed).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents repeated as planned; the last
    repetition of the document at a source's cut ends after the words still missing.

    Each repetition is a pass of its own over ``docs``. So copies of a document never lie side
    by side, and where ``docs`` is read from files they lie in different partitions. No text
    is shuffled for that.
    """
    words = F.regexp_extract_all("row.text", F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    last = F.when(F.col("part") == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.greatest(F.lit(1), F.col("part").cast("int"))), ""))
    planned = _planned(docs, plan, seed)
    passes = []
    for done in range((plan.agg(F.max("whole")).first()[0] or 0) + 1):
        taken = planned.where((F.col("whole") > done) | ((F.col("whole") == done) & (F.col("part") > 0)))
        text = F.when(F.col("whole") > done, F.col("row.text")).otherwise(last)
        passes.append(taken.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
    return reduce(DataFrame.union, passes)
