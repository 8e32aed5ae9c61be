"""Find licence notices in documents by an exact set-similarity join.

Texts are cut into overlapping blocks of words. A block matches a notice when it holds at
least the notice's threshold share of its distinct words. The join finds every such pair
without comparing every block to every notice:

* the words of all notices are put in one global order, from the rarest in the corpus to
  the most frequent, and blocks and notices become word lists in that order;
* prefix filter: a matching block must hold one of the notice's first words, those beyond
  which too few would be left, so only blocks with such a word are looked up;
* length filter: the block must hold as many notice words as the threshold asks for;
* positional filter: from the first shared word on, enough words must be left in both.

A phrase is a notice whose words must all be there; the places where they stand one after
another are then counted exactly. Blocks overlap by more than the longest phrase.

Only DataFrame functions run. The notices are a fixed list, so the side that is broadcast,
and the word counts that reach the driver (one per notice word), never grow with the data.

Defined cases: null text counts as empty; an empty or wordless text has no words and no labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: digits, letters and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEP, BLOCK = 64, 128


@dataclass(frozen=True)
class Notice:
    """Words to look for. ``threshold`` is the share of distinct words that a block must hold;
    with ``phrase`` all of them must stand one after another."""

    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def least(self) -> int:
        """Number of distinct words that a match must hold."""
        return -int(-(len(set(self.words)) * round(self.threshold * 100)) // 100)


PHRASES = (
    Notice("mit", "mit license", 1.0, True),
    Notice("apache", "apache license", 1.0, True),
    Notice("gpl", "general public license", 1.0, True),
)

#: Names of the Creative Commons licences. Each name goes on from that of plain attribution, so
#: their words must stand in order, and plain attribution shows by what follows it.
CREATIVE_COMMONS = {
    "cc-by": ("cc by 4 0", "cc by license", "creative commons attribution 4 0", "creative commons attribution international",
              "creative commons attribution license"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution no derivatives"),
}

#: Opening sentences of common licences, in lower case without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", 0.94),
    # Shares all but two words of the notice above.
    Notice("boost", "any person or organization obtaining a copy of the software and accompanying documentation covered by "
                    "this license", 0.9),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                  "fee is hereby granted"),
    Notice("all-rights-reserved", "all rights reserved", 1.0, True),
) + tuple(Notice(label, name, 1.0, True) for label, names in CREATIVE_COMMONS.items() for name in names)


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    # The Kelvin sign is the one letter outside ASCII whose lower case is a plain ASCII word
    # character; another letter takes its place.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def _places(block: Column, phrase: Column) -> Column:
    """Offsets below STEP at which the phrase's words stand one after another in the block."""
    offsets = F.sequence(F.lit(0), F.least(F.lit(STEP), F.size(block)) - 1)
    return F.filter(offsets, lambda k: F.slice(block, k + 1, F.size(phrase)) == phrase)


def rarest_first(docs: DataFrame, notices: tuple[Notice, ...]) -> list[str]:
    """All notice words in the global order: by the number of documents that hold them."""
    known = sorted({w for n in notices for w in n.words})
    held = (docs.select(F.explode(F.array_intersect(F.lit(known), words(F.col("text")))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("docs")).collect())
    count = {r.word: r.docs for r in held}
    return sorted(known, key=lambda w: (count.get(w, 0), w))


def license_labels(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                   notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, the phrases' places (n_base, first_word, last_word),
    base_labels from ``phrases``, labels from both lists, and score, the best containment."""
    if any(len(n.words) > STEP for n in phrases + notices):
        raise ValueError(f"a notice may have at most {STEP} words")
    spark, every = docs.sparkSession, phrases + notices
    order = rarest_first(docs, every)
    rank = {w: k for k, w in enumerate(order)}
    index, firsts = [], set()
    for k, n in enumerate(every):
        listed = sorted(set(n.words), key=rank.get)
        prefix = listed[:len(listed) - n.least + 1]
        firsts.update(prefix)
        index += [(w, at, k, listed, n.words, n.least, n.phrase, n.phrase and n in phrases) for at, w in enumerate(prefix)]
    index = spark.createDataFrame(index, "word string, at int, notice int, listed array<string>, in_order array<string>, "
                                         "least int, phrase boolean, base boolean")

    # Every document keeps its first block, so that those without any match stay in the result.
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    blocks = texts.select("doc_id", "row", F.size("words").alias("n_words"), F.explode(F.transform(
        starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, BLOCK).alias("block")))).alias("b")) \
        .select("doc_id", "row", "n_words", "b.start", "b.block")
    looked_up = F.array_intersect(F.lit(sorted(firsts, key=rank.get)), F.col("block"))
    blocks = blocks.withColumn("shared", looked_up).where((F.size("shared") > 0) | (F.col("start") == 0))
    listed = F.when(F.size("shared") > 0, F.array_intersect(F.lit(order), F.col("block")))
    probes = blocks.withColumn("held", listed).select("*", F.explode_outer("shared").alias("probe"))

    common = F.array_intersect("held", "listed")
    left_in_block = F.size("held") - F.array_position("held", F.col("probe")).cast("int") + 1
    enough = (F.size("held") >= F.col("least")) & (F.least(left_in_block, F.size("listed") - F.col("at")) >= F.col("least"))
    # The notices are a fixed list of a few hundred words.
    pairs = probes.join(F.broadcast(index), (F.col("probe") == F.col("word")) & enough, "left")
    # A pair may share several first words; it counts at the first one.
    matched = pairs.withColumn("common", common).withColumn(
        "found", (F.size("common") >= F.col("least")) & (F.element_at("common", 1) == F.col("probe")))
    places = F.when(F.col("found") & F.col("phrase"), _places(F.col("block"), F.col("in_order")))
    hits = matched.withColumn("places", places).withColumn(
        "hit", F.col("found") & (~F.col("phrase") | (F.size("places") > 0)))
    base = F.col("hit") & F.col("base")
    bit = F.when(F.col("hit"), F.expr("shiftleft(1L, notice)"))
    found = hits.groupBy("doc_id", "row").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(base, F.col("start") + F.element_at("places", 1))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start") + F.element_at("places", -1))).cast("long").alias("last_word"),
        F.coalesce(F.bit_or(bit), F.lit(0)).alias("bits"),
        F.coalesce(F.max(F.when(F.col("hit"), F.size("common") / F.size("listed"))), F.lit(0.0)).alias("score"))

    def labels(of: tuple[Notice, ...]) -> Column:
        named = F.array(*[F.when(F.col("bits").bitwiseAND(F.lit(1 << k)) != 0, F.lit(n.label)) for k, n in enumerate(of)])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        labels(phrases).alias("base_labels"), labels(every).alias("labels"), "score")
