"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each document is reduced to a few statistics of its whole text: letter, digit and symbol
shares, word lengths, repetition of words and lines. The trees are fitted to labelled
documents on the driver: about ``max_rows`` of them at most (the one bound here), chosen by a
hash of their id. Each statistic is cut in up to 64 bins, and a split is found from sums
of gradients per bin. The fitted trees are flattened into arrays and every batch of
documents walks all of them at once in numpy.

The texts are read once; the statistics are kept in the shared checkpoint folder between
fitting and scoring.

Defined cases: null text counts as empty, and an empty text gets a score like any other;
null labels are not learned from; without any usable label every score is 0.5.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.llm.shared import stored

STATISTICS = ("length", "words", "word_length", "upper", "digit", "symbol", "letter", "space", "line_end",
              "symbol_end", "no_letter_words", "distinct_words", "top_word", "next_repeats", "distinct_lines",
              "upper_words")

_KIND = np.full(256, 5, np.int64)                      # 5: bytes of characters outside ASCII
_KIND[:128] = 3                                        # 3: symbols
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 4


def statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lower, upper, digit, symbol, space, other = np.bincount(_KIND, byte, 6)
    size = max(1, len(raw))
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = text.split("\n")
    letters = max(1.0, lower + upper + other)
    return (np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, upper / letters, digit / size,
            symbol / size, letters / size, space / size, byte[10] / n,
            sum(c for w, c in counts.items() if not w[-1].isalnum() and w[-1] not in ".,") / n,
            sum(c for w, c in counts.items() if not w[0].isalnum() and len(w) < 4) / n,
            len(counts) / n, max(counts.values(), default=0) / n,
            sum(map(operator.eq, words, words[1:])) / n, len(set(lines)) / len(lines),
            sum(c for w, c in counts.items() if w.isupper()) / n)


@dataclass
class Trees:
    """Complete binary trees of one depth, level by level, as arrays of (tree, node)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows, inner = np.arange(len(x))[:, None], self.feature.shape[1]
        for _ in range(inner.bit_length()):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smooth: float = 1.0, least: float = 1.0) -> Trees:
    """Fit boosted trees for the logistic loss.

    ``smooth`` is added to each node's sum of second derivatives, ``least`` is the smallest
    such sum that a split may leave on either side.
    """
    inner, width = 2 ** depth - 1, 2 ** depth
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, width)), start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    code = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    cells = code + np.arange(x.shape[1]) * bins
    total = np.full(len(y), start)
    features, thresholds, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * x.shape[1] * bins + cells).ravel()
            shape = (n, x.shape[1], bins)
            sums = [np.bincount(at, np.repeat(v, x.shape[1]), n * x.shape[1] * bins).reshape(shape).cumsum(axis=2)
                    for v in (g, h)]
            (gl, hl), (gt, ht) = sums, [s[:, :, -1:] for s in sums]
            gain = gl ** 2 / (hl + smooth) + (gt - gl) ** 2 / (ht - hl + smooth) - gt ** 2 / (ht + smooth)
            gain[(hl < least) | (ht - hl < least)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, cut = divmod(int(b), bins)
                if gain[k, f, cut] > 1e-9 and cut < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = rate * np.bincount(node - inner, g, width) / (np.bincount(node - inner, h, width) + smooth)
        total += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array of statistics of every whole text."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.select("doc_id", measured("text").alias("statistics"))


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = 20_000) -> DataFrame:
    """doc_id and score of every document: the probability that its quality label is 1.

    ``labels`` has doc_id and quality (0 or 1); only labels whose doc_id meets ``learn``
    are learned from, about ``max_rows`` of them at most.
    """
    stats = stored(document_statistics(docs))
    known = labels.where(learn & F.col("quality").isNotNull()).select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (chosen.join(stats, "doc_id").select("doc_id", "statistics", F.col("quality").cast("double").alias("quality"))
            .toPandas().sort_values("doc_id"))
    x = np.array(rows["statistics"].tolist(), float).reshape(len(rows), len(STATISTICS))
    trees = fit_trees(x, rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            x = np.array(s.tolist(), float).reshape(len(s), len(STATISTICS))
            yield pd.Series(np.concatenate([trees.score(x[k:k + 2048]) for k in range(0, len(x), 2048)] or [np.zeros(0)]))

    return stats.select("doc_id", score("statistics").alias("score"))
