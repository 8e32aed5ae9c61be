"""Prefix trie of conversations, by collapsing whole conversations before taking prefixes.

A node of the trie is a distinct sequence of first turns; conversations that start with it
are its members. Training on a trie computes each shared prefix once.

1. Turns shrink to digests and word counts, so no text is shuffled.
2. Each turn's place and content give a random number, and a prefix is known by the XOR of
   its turns' numbers. Prefixes of prefixes can be combined, so a conversation with very
   many turns is worked on in blocks and not in one task.
3. Equal conversations collapse into one sequence with a weight and a list of who ends there.
4. Sequences that are proper prefixes of others drop out by an anti-join; the rest are leaves.
5. The prefixes of all sequences, with their weights, add up to the nodes. The first
   conversation of a node owns it. What a subtree holds is the sum over its members of what
   each owns from that depth on, so no step walks the tree level by level.

Defined cases: turns are ordered by number, null first, those with equal numbers by role,
then by digest; null role or text counts as empty; repeated rows are turns of their own;
rows without ``conv_id`` belong to no conversation and are left out; no conversations, no
nodes. Long texts cost their digest only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.llm.shared import stored, word_count, written

#: Turns of one conversation that a task adds up at once.
BLOCK = 4096
#: Conversation ids that are joined to one piece of text.
LISTED = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with their position in the conversation, from 0 on.

    Turns are sorted over all partitions, so those of a long conversation spread out too.
    A position is the place in the whole order less that of the conversation's first turn.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["conv_id", F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.sha2(text, 256)]
    row = F.monotonically_increasing_id()
    ordered = written(turns.where("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
                      .select("*", F.shiftright(row, 33).alias("_part"), row.bitwiseAND((1 << 33) - 1).alias("_place")))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition: a short list, whatever the number of turns.
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    placed = ordered.join(starts, "_part").withColumn("_place", F.col("_before") + F.col("_place"))
    first = stored(placed.groupBy("conv_id").agg(F.min("_place").alias("_first")))
    return (placed.join(first, "conv_id").withColumn("position", F.col("_place") - F.col("_first"))
            .select(*turns.columns, "position"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix: conv_id, depth, its key (a, b), its words, and the words of its last turn."""
    content = F.sha2(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))), 256)
    small = turns.select("conv_id", "turn", "role", content.alias("text"), word_count(F.col("text")).alias("n"))
    placed = in_order(stored(small)).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "n", F.xxhash64("position", "text").alias("a"),
        F.xxhash64("text", F.lit("second"), "position").alias("b"), F.floor(F.col("position") / BLOCK).alias("block"))
    placed = stored(placed)
    total = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = total.select("conv_id", "block", *[f(c).over(earlier).alias(f"_{c}")
                                                 for c, f in (("a", F.bit_xor), ("b", F.bit_xor), ("n", F.sum))])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth")
    own = placed.select("conv_id", "block", "depth", F.bit_xor("a").over(upto).alias("a"),
                        F.bit_xor("b").over(upto).alias("b"), F.sum("n").over(upto).alias("words"), F.col("n").alias("last"))

    def on(c: str, carry: str) -> Column:
        return F.col(c).bitwiseXOR(F.coalesce(carry, F.lit(0))).alias(c)

    return own.join(carried.where("block > 0"), ["conv_id", "block"], "left").select(
        "conv_id", "depth", on("a", "_a"), on("b", "_b"), (F.col("words") + F.coalesce("_n", F.lit(0))).alias("words"), "last")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids that end at each key.

    The ids of a popular key are sorted and joined to pieces in many tasks; one then digests
    the pieces in their order, holding one at a time.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, last = [], None
            for a, b, conv in zip(batch["a"], batch["b"], batch["conv_id"]):
                if last != (a, b) or len(rows[-1][3]) == LISTED:
                    rows.append((a, b, conv, []))
                    last = (a, b)
                rows[-1][3].append(str(conv))
            yield pd.DataFrame([(a, b, first, ",".join(ids)) for a, b, first, ids in rows],
                               columns=["a", "b", "first", "ids"])

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if key == (a, b):
                    digest.update(b",")
                else:
                    if key:
                        rows.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(rows, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    listed = (ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id")
              .sortWithinPartitions("a", "b", "conv_id").mapInPandas(pieces, "a long, b long, first long, ids string"))
    return (listed.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInPandas(digests, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` names further conversations (conv_id), which may have no turns. They
    end at the root.

    conv_id        smallest member
    depth          number of turns
    parent_conv_id conv_id of the parent; null at the root
    n_convs        members
    n_children     nodes one turn longer
    n_leaves       nodes without children in the subtree
    saved_tokens   words of the subtree that need no second computation: each node's last
                   turn counts once less than it has members
    ends_sha256    digest of the ids of members that end here, ascending and comma-joined
    """
    prefixes = stored(_prefixes(turns))
    whole = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("a", "b", "depth", "words"), "depth").alias("s"))
    whole = whole.select("conv_id", "s.*")
    if conversations is not None:
        empty = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        none = F.lit(0).cast("long")
        whole = whole.unionByName(empty.select("conv_id", *[none.alias(c) for c in ("a", "b", "depth", "words")]))
    whole = stored(whole)
    root = whole.agg(F.min("conv_id")).first()[0]

    # Equal conversations as one sequence, which the smallest of them stands for.
    sequences = stored(whole.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("depth").alias("length"),
        F.first("words").alias("total")))
    kept = stored(prefixes.join(sequences.select("conv_id", "length"), "conv_id"))
    nodes = stored(kept.groupBy("a", "b").agg(F.min("conv_id").alias("owner"), F.max(F.col("depth") < F.col("length")).alias("inner")))
    inner = nodes.where("inner").select("a", "b")
    if not kept.isEmpty():
        inner = inner.union(inner.sparkSession.range(1).select(F.lit(0).cast("long"), F.lit(0).cast("long")))
    leaves = sequences.join(inner, ["a", "b"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A sequence owns the prefixes that no smaller one has: all from some depth on.
    owned = kept.join(nodes.select("a", "b", "owner"), ["a", "b"])
    own = F.col("owner") == F.col("conv_id")
    start = owned.groupBy("conv_id").agg(
        F.min(F.when(own, F.col("depth"))).alias("start"),
        F.min(F.when(own, F.col("words") - F.col("last"))).alias("before"),
        F.max_by(F.when(~own, F.col("owner")), F.when(~own, F.col("depth"))).alias("above"))
    sequences = stored(sequences.join(start, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", "weight", "length", "total", F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce("start", F.col("length") + 1).alias("start"), F.coalesce("before", "total").alias("before"),
        F.coalesce("above", F.lit(root)).alias("above")))

    roots = sequences.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words", "last")])
    members = kept.select(*roots.columns).unionByName(roots).join(sequences, "conv_id")
    depth, first = F.col("depth"), F.col("start")
    shorter = F.col("words") - F.col("last")                   # words before this turn
    saved = F.col("weight") * (F.col("total") - shorter) - (F.col("total") - F.greatest(shorter, F.col("before")))
    parent = F.when(depth == first, F.col("above")).when(depth > first, F.col("conv_id"))
    found = members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max(parent).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(((depth + 1 >= first) & (depth < F.col("length"))).cast("long")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    ends = _end_digests(whole)
    return found.join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
