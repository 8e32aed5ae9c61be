"""Document fingerprints from closed syncmers.

A k-mer of a text is a closed syncmer if the smallest of its inner s-mers lies at its
first or last place. Whether it is one depends on its own characters alone, so texts
that share a passage choose the same anchors in it, whatever surrounds it.

A fingerprint holds the ``ANCHORS`` distinct anchors with the smallest hashes and all others
with a hash below ``BOUND``, written in the order of the text. So it grows with a long text,
and a passage that two texts share leaves anchors in both, however long they are. The likeness of two fingerprints is the share of their
common sample of anchors that both hold in the same order (the longest common chain),
scaled to the share of text in common: 1 for equal texts, about 0.5 for texts that have
half in common, near 0 for unrelated ones.

Defined cases: null text counts as empty; an empty text has an empty fingerprint, which is
like another empty one only; a text too short for an anchor stands as one anchor itself.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K, S = 16, 8
ANCHORS = 128
#: One anchor in 16 has a hash below this.
BOUND = 1 << 28
#: Characters handled at once; longer texts are read in pieces that overlap by a k-mer.
PIECE = 1 << 18

FINGERPRINT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def _syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and places of the closed syncmers of a text, its smallest hashes first."""
    hashes, places = [], []
    for at in range(0, max(1, len(text) - K + 1), PIECE):
        h = np.frombuffer(text[at:at + PIECE + K - 1].encode("utf-32-le", "replace"), np.uint32)
        if len(h) < K:
            break
        h = (h + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        for width, odd in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F)):
            h = h[:-width] * np.uint32(odd) + h[width:]                     # now over 2 * width characters
        inner = (h ^ (h >> np.uint32(13))) * np.uint32(0x2C1B3C6D)
        least, width = inner, 1
        while width < K - S + 1:
            step = min(width, K - S + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        n = len(least)
        place = np.flatnonzero((inner[:n] == least) | (inner[K - S:K - S + n] == least))
        whole = h[place] * np.uint32(0x165667B1) + h[place + S]
        whole = (whole ^ (whole >> np.uint32(16))) * np.uint32(0x7FEB352D)
        whole ^= whole >> np.uint32(15)
        if len(whole) > 4 * ANCHORS:
            # Only the smallest can stay; a few more than needed leave room for repeated ones.
            few = np.flatnonzero(whole <= max(np.partition(whole, 4 * ANCHORS)[4 * ANCHORS], np.uint32(BOUND)))
            if len(np.unique(whole[few])) >= ANCHORS:
                whole, place = whole[few], place[few]
        hashes.append(whole)
        places.append(place + at)
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    anchors, first = np.unique(np.concatenate(hashes), return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(anchors, np.uint32(BOUND))))
    return anchors[:kept], np.concatenate(places)[first[:kept]]


def fingerprint(text: str) -> str:
    """Anchors of a text in its order, eight hex digits each."""
    if not text:
        return ""
    anchors, places = _syncmers(text)
    if not len(anchors):
        return f"{xxhash.xxh32_intdigest(text.encode('utf-8', 'replace')):08x}"
    return anchors[np.argsort(places, kind="stable")].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of text in common, from anchors that both hold in the same order."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4").tolist() for f in (a, b))
    at = {h: k for k, h in enumerate(y)}
    # Both fingerprints are complete among the ANCHORS smallest of the two, and below BOUND.
    sample = sorted(at.keys() | set(x))
    sample = sample[:max(min(ANCHORS, max(len(x), len(y))), bisect_left(sample, BOUND))]
    last = sample[-1]
    chain: list[int] = []
    for place in (at[h] for h in x if h in at and h <= last):
        k = bisect_left(chain, place)
        chain[k:k + 1] = [place]
    return 2 * len(chain) / (len(sample) + len(chain))


def with_next_text(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """doc_id, text and next_text: the text of the document with the next smaller id.

    After the smallest id comes the largest. Ids are cut into ranges at ids that occur, and
    the document at a cut goes to both ranges that it parts, so every document meets its
    successor within its own range.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    low = F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), low).alias("id"), "doc_id", "text")
    found = rows.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)], 100 * parts).alias("cuts"),
                     F.max("id").alias("most")).first()
    if found["most"] is None:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    cuts = np.array(sorted(set(found["cuts"]) - {found["most"]}), np.int64)

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """The range of an id (0 holds the smallest), and the one above too where it is a cut."""
        at = np.searchsorted(cuts, ids.to_numpy(np.int64), "left")
        cut = np.isin(ids.to_numpy(np.int64), cuts)
        return pd.Series([[a, a + 1] if c else [a] for a, c in zip(at.tolist(), cut.tolist())])

    # The largest id also closes range 0, as the successor of the smallest.
    own = rows.select("*", F.posexplode(ranges("id")).alias("extra", "range")).select("*", (F.col("extra") > 0).alias("closing"))
    first = rows.where(F.col("id") == F.lit(found["most"])).select(
        "*", F.lit(1).alias("extra"), F.lit(0).alias("range"), F.lit(True).alias("closing"))
    order = Window.partitionBy("range").orderBy("closing", F.desc("id"), F.xxhash64("text"))
    return (own.union(first).select("doc_id", "text", "closing", F.lead("text").over(order).alias("next_text"))
            .where(~F.col("closing")).drop("closing"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of an edited copy, and its likeness to that copy
    and to the next document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows, before = [], (None, "")
            for doc, text, following in zip(b["doc_id"], b["text"], b["next_text"]):
                text, following = text or "", following or ""
                changed = edited(text, following)
                own = before[1] if text == before[0] else fingerprint(text)
                other, after = fingerprint(changed), fingerprint(following)
                before = (following, after)
                rows.append((doc, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
                             own, other, likeness(own, other), likeness(own, after)))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in FINGERPRINT_SCHEMA.split(", ")])

    return with_next_text(docs).mapInPandas(run, FINGERPRINT_SCHEMA)
