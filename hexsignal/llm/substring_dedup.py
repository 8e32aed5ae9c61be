"""Remove passages that occur more than once in a corpus, found by parsing it into phrases.

A byte goes when it lies in a string of ``depth`` bytes that also starts somewhere else.

* Parse: a rolling hash triggers phrases. Each string of ``depth`` bytes is named after the
  smallest hash of ``GRAM`` bytes within it, its trigger. Neighbouring strings with the same
  trigger form a phrase. The choice depends on the string alone, so equal strings always have
  equal triggers at the same place.
* Dictionary: a trigger that occurs once rules out its whole phrase. A phrase whose text
  occurs again is repeated throughout. Of the rest, where a repeated passage begins or ends,
  the dictionary keeps each distinct text once.
* Corpus order to ``depth`` bytes: the strings that start within those texts are brought
  together with their equals, first in blocks of ``FINER`` starts, then one by one in the
  blocks that this leaves open. Equal hashes of 64 bits stand for equal strings.

Only phrases, about one for every 70 bytes, are shuffled for the whole corpus. Long repeats
need no more work than short ones, and a passage in very many documents is looked at once.

Defined cases: null text counts as empty; texts shorter than ``depth`` stay whole; rows that
repeat a document id are one document whose copies are treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsignal.llm.shared import written

GRAM = 32
FINER = 8
#: Bytes parsed at once; longer texts are parsed in pieces that overlap by a string.
PIECE = 1 << 18

_U = np.uint64
_BYTE = np.random.default_rng(20240301).integers(1, 1 << 63, 256, np.uint64)
_ODD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def phrases(byte: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, trigger's place and trigger's hash of each phrase."""
    h = _BYTE[byte]
    for level, odd in enumerate(_ODD):
        h = h[:-(1 << level)] * _U(odd) + h[1 << level:]
    h = (h ^ (h >> _U(31))) * _U(0xE7037ED1A0B428DB)
    low = (h >> _U(20) << _U(20)) | np.arange(len(h), dtype=np.uint64)
    width, full = 1, depth - GRAM + 1
    while width < full:
        step = min(width, full - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    at = (low & _U((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return first, np.diff(np.append(first, len(at))), at[first], h[at[first]]


def _hash(text: memoryview) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _mapped(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``rows`` of each row of ``df``, given its columns; the results are tuples as in ``schema``."""
    target = pa.schema([(f.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(),
                                        "string": pa.string()}[f.split()[1]]) for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for values in zip(*(iter(c) for c in batch.columns)):
                out.extend(rows(*(v.as_py() for v in values)))
                if len(out) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), target.types)], schema=target)
                    out.clear()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), target.types)], schema=target)

    return df.mapInArrow(run, schema)


def _parsed(docs: DataFrame, depth: int) -> DataFrame:
    """Phrases of all documents; ``core`` is the trigger's hash, ``body`` that of the phrase's text."""
    def rows(doc: int, text: str | None) -> Iterator[tuple]:
        raw = (text or "").encode("utf-8", "replace")
        view = memoryview(raw)
        for at in range(0, len(raw) - depth + 1, PIECE):
            part = np.frombuffer(raw, np.uint8, min(PIECE + depth - 1, len(raw) - at), at)
            first, n, trigger, core = phrases(part, depth)
            for f, k, t, c in zip((first + at).tolist(), n.tolist(), (trigger + at).tolist(), core.view(np.int64).tolist()):
                yield doc, f, k, t, c, _hash(view[f:f + k + depth - 1])

    return _mapped(docs.select(F.col("doc_id").cast("long"), "text"), rows,
                   "doc_id long, start long, n long, trigger long, core long, body long")


def _finer(texts: DataFrame, step: int, depth: int) -> DataFrame:
    """Split the starts of each dictionary text into blocks of ``step``, counted from the trigger.

    ``core`` is the hash of the bytes that all strings of a full block share, ``body`` that of
    the bytes which those present cover.
    """
    def rows(doc: int, start: int, n: int, trigger: int, again: bool, first: int, raw: bytes) -> Iterator[tuple]:
        view, p = memoryview(raw), start
        while p < start + n:
            low = trigger - (trigger - p) // step * step - step + 1          # first start of p's full block
            end = min(low + step, start + n)
            core = _hash(view[low + step - 1 - first:low + depth - first])
            body = core if step == 1 else _hash(view[p - first:end - 1 + depth - first])
            yield doc, p, end - p, trigger, again, core, body
            p = end

    return _mapped(texts.select("doc_id", "start", "n", "trigger", "again", "first", "bytes"), rows,
                   "doc_id long, start long, n long, trigger long, again boolean, core long, body long")


def _met(rows: DataFrame, weight: str) -> DataFrame:
    """Rows whose core occurs elsewhere too, with ``same``: whether all texts around it are equal."""
    cores = (rows.groupBy("core").agg(F.sum(F.expr(weight)).alias("times"), F.min("body").alias("low"), F.max("body").alias("high"))
             .where("times > 1").select("core", (F.col("low") == F.col("high")).alias("same")))
    return rows.join(cores, "core")


def repeated_starts(docs: DataFrame, depth: int = 200) -> DataFrame:
    """(doc_id, start, n): runs of places where a string of ``depth`` bytes starts that also starts elsewhere."""
    met = written(_met(_parsed(docs, depth), "1"))
    mixed = met.where("not same")
    texts = mixed.groupBy("core", "body").agg(F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in
                                                                                 ("doc_id", "start", "n", "trigger")])
    texts = written(texts)
    again = mixed.join(texts.where("times > 1").select("core", "body"), ["core", "body"])

    def cut(doc: int, text: str | None, parts: list[dict]) -> Iterator[tuple]:
        raw = (text or "").encode("utf-8", "replace")
        for p in parts:
            first = max(0, p["start"] - FINER)
            yield (doc, p["start"], p["n"], p["trigger"], p["again"], first,
                   raw[first:p["start"] + p["n"] + depth + FINER])

    wanted = texts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "trigger", (F.col("times") > 1).alias("again"))).alias("parts"))
    source = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("doc_id", "text", "parts")
    dictionary = written(_mapped(source, cut, "doc_id long, start long, n long, trigger long, again boolean, first long, bytes binary"))

    blocks = written(_met(_finer(dictionary, FINER, depth), "if(again, 2, 1)"))
    open_ = blocks.where("not same").select("doc_id", F.col("start").alias("s"), F.col("n").alias("m"), "trigger")
    inside = dictionary.join(open_, ["doc_id", "trigger"]).where("s >= start and s < start + n")
    inside = inside.select("doc_id", F.col("s").alias("start"), F.col("m").alias("n"), "trigger", "again", "first", "bytes")
    single = _met(_finer(inside, 1, depth), "if(again, 2, 1)")

    runs = [met.where("same"), again, blocks.where("same and not again"), single.where("not again")]
    out = runs[0].select("doc_id", "start", "n")
    for r in runs[1:]:
        out = out.union(r.select("doc_id", "start", "n"))
    return out


def without_repeats(docs: DataFrame, depth: int = 200) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left."""
    spans = repeated_starts(docs, depth).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def rest(doc: int, text: str | None, runs: list[dict] | None) -> Iterator[tuple]:
        raw = (text or "").encode("utf-8", "replace")
        kept, at, removed, count = [], 0, 0, 0
        end = -1
        for a, b in sorted((r["start"], r["start"] + r["n"] + depth - 1) for r in runs or ()):
            if a > end:
                kept.append(raw[max(at, 0):a])
                count += 1
                removed += b - a
            elif b > end:
                removed += b - end
            end = max(end, b)
            at = end
        kept.append(raw[at:])
        yield doc, len(raw), removed, count, b"".join(kept)

    source = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
    return _mapped(source.select("doc_id", "text", "runs"), rest,
                   "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
