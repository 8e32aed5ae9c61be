"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts are lower-cased and every n-gram of one to three characters is hashed to one of
``SLOTS`` columns. A column's value is its share of the text's n-grams times its inverse
document frequency, counted over all documents to learn from. The weights are trained with
follow-the-regularised-leader, whose L1 penalty sets the weights of uninformative columns
to zero and whose L2 penalty keeps the rest small. A temperature, fitted on a part of the
sample that the weights have not seen, turns their margins into calibrated probabilities.

The one bound is the sample for fitting: up to ``per_language`` documents of each language,
chosen by a hash of their id. They reach the driver as counts per column, never as texts.

Defined cases: a text that is null or has no letter is ``und`` with score 0; null languages
are not learned from; without anything to learn from every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.llm.shared import stored

SLOTS = 1 << 15
LONGEST = 3
UNKNOWN = "und"
#: Characters handled at once; longer texts are read in pieces that overlap by an n-gram.
PIECE = 1 << 18


def _slots(text: str) -> Iterator[np.ndarray]:
    """Column of every n-gram of the text, piece by piece."""
    text = text.lower()
    for at in range(0, max(1, len(text)), PIECE):
        codes = np.frombuffer(text[at:at + PIECE + LONGEST - 1].encode("utf-32-le", "replace"), np.uint32)
        gram = codes * np.uint32(0x9E3779B1) + np.uint32(1)
        for n in range(1, LONGEST + 1):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x85EBCA6B) + codes[n - 1:] * np.uint32(0xC2B2AE35) + np.uint32(n)
            own = gram[:PIECE]
            if len(own):
                yield (((own ^ (own >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)).astype(np.intp)
            if len(gram) < 2:
                break


def _counts(text: str) -> np.ndarray:
    total = np.zeros(SLOTS, np.int64)
    for slots in _slots(text):
        total += np.bincount(slots, minlength=SLOTS)
    return total


@dataclass
class LanguageModel:
    """``weights`` has a row per language and a place per column, inverse document frequency included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        z = margins / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for slots in _slots(text):
            total += [w.take(slots).sum() for w in self.weights]
            n += len(slots)
        p = self.probabilities(total / n + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit(samples: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, passes: int = 3, rate: float = 1.0,
        l1: float = 0.5, l2: float = 0.1, scale: float = 10.0) -> LanguageModel:
    """Fit to (columns, counts, language) of each sample; every fifth is kept for the temperature."""
    languages = sorted({s[2] for s in samples})
    k = len(languages)
    if not k:
        return LanguageModel([], np.zeros((0, SLOTS)), np.zeros(0))
    z, squares, w = (np.zeros((SLOTS + 1, k)) for _ in range(3))
    rows = [(np.append(c, SLOTS), np.append(scale * n / n.sum() * idf[c], 1.0), languages.index(s)) for c, n, s in samples]
    model = LanguageModel(languages, w, np.zeros(k))
    learn = [r for i, r in enumerate(rows) if i % 5] or rows
    for _ in range(passes):
        for c, x, y in learn:
            zc, sq = z[c], squares[c]
            root = np.sqrt(sq)
            # The leader so far, in closed form: L1 cuts small sums to zero, L2 shrinks the rest.
            wc = -np.sign(zc) * np.maximum(np.abs(zc) - l1, 0) / ((0.1 + root) / rate + l2)
            p = model.probabilities(x @ wc)
            p[y] -= 1
            g = x[:, None] * p
            new = sq + g * g
            z[c] = zc + g - (np.sqrt(new) - root) / rate * wc
            squares[c] = new
    w[:] = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((0.1 + np.sqrt(squares)) / rate + l2)
    rest = [r for i, r in enumerate(rows) if i % 5 == 0]
    margins, right = np.array([x @ w[c] for c, x, _ in rest]), np.array([y for _, _, y in rest])

    def loss(t: float) -> float:
        model.temperature = t
        return -np.log(model.probabilities(margins)[np.arange(len(right)), right] + 1e-12).mean()

    best = min(np.geomspace(0.5, 10, 31), key=loss)
    return LanguageModel(languages, np.ascontiguousarray((scale * idf[:, None] * w[:SLOTS]).T, np.float32), w[SLOTS].copy(), float(best))


def _document_frequency(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of documents that hold each column, over all of them, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, mark = np.zeros(SLOTS + 1, np.int64), 0, np.zeros(SLOTS, bool)
        for batch in batches:
            for text in batch.column(0):
                mark[:] = False
                for slots in _slots(text.as_py() or ""):
                    mark[slots] = True
                held[:SLOTS] += mark
                docs += 1
        held[SLOTS] = docs
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["slot", "docs"])

    rows = texts.mapInArrow(count, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas()
    held = np.zeros(SLOTS + 1, np.int64)
    held[rows["slot"].to_numpy(int)] = rows["docs"].to_numpy(int)
    return held[:SLOTS], int(held[SLOTS])


def language_model(docs: DataFrame, learn: Column, per_language: int = 1000) -> LanguageModel:
    """Fit on text and lang of the documents that meet ``learn``."""
    known = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    held, n = _document_frequency(known.select("text"))
    idf = np.log((1 + n) / (1 + held)) + 1
    numbers = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("lang") == s, F.lit(min(1.0, per_language / k))) for s, k in numbers.items()], F.lit(0.0))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))

    def columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, text, lang in zip(b["doc_id"], b["text"], b["lang"]):
                n = _counts(text or "")
                some = np.flatnonzero(n)
                if len(some):
                    rows.append((doc, some.astype(np.int32).tobytes(), n[some].astype(np.int32).tobytes(), lang))
            yield pd.DataFrame(rows, columns=["doc_id", "columns", "counts", "lang"])

    rows = stored(chosen.mapInPandas(columns, "doc_id long, columns binary, counts binary, lang string"))
    samples = [(np.frombuffer(r["columns"], np.int32), np.frombuffer(r["counts"], np.int32), r["lang"])
               for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator()]
    return fit(samples, idf)


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")
