"""Find stretches of a text that repeat one phrase over and over, by recompression.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that no neighbouring word extends, at least ``3 * q`` words and ``SHORTEST`` words long.

1. A run with period q covers three places of the grid q, 2q, 3q, ... Neighbours on a grid
   whose next eight words are equal are candidates. All grids together have n log n places.
2. The words are compressed in turns: a block of one repeated symbol becomes a symbol, then
   pairs of unlike symbols do. This gives a grammar in which equal stretches have equal
   symbols but for a few at their edges.
3. Walking up and down the levels of that grammar tells how far two places agree, exactly,
   in logarithmic time. Done forwards and, on the reversed words, backwards, this extends
   each candidate to its run. No suffix array is built.

Texts of an Arrow batch are handled together, up to ``PIECE`` words at once, so that numpy
works on long arrays; each ends with a symbol of its own, which no run crosses.

Defined cases: null text counts as empty and has no runs; each row is handled alone, so
repeated rows have equal results. A text longer than ``PIECE`` is handled by itself, whole,
in memory that grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24
#: Words that are equal wherever a grid meets a run: the least of ``max(24, 3q) - 2q + 1`` is 9.
WINDOW = 8
PIECE = 1 << 20


class _Level:
    """One level of the grammar: its symbols and how they join into the next level's."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.first = self.parent = self.child = self.left = None

    def _join(self, first: np.ndarray) -> np.ndarray:
        self.first = first
        self.parent = np.cumsum(first) - 1
        self.child = np.flatnonzero(first)
        return self.child

    def blocks(self) -> np.ndarray:
        """Symbols of the next level, one for each block of a repeated symbol."""
        s = self.symbols
        start = self._join(np.concatenate(([True], s[1:] != s[:-1])))
        size = np.diff(np.append(start, len(s)))
        self.left = np.repeat(start + size, size) - np.arange(len(s))
        return _names(s[start], size)

    def pairs(self, seed: int) -> np.ndarray:
        """Symbols of the next level; half of all symbols, by hash, take in the next one of the other half."""
        s = self.symbols
        mixed = (s.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
        left = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)
        second = np.concatenate(([False], left[:-1] & ~left[1:]))
        start = self._join(~second)
        self.left = np.ones(len(s), np.int64)
        follower = np.where(np.append(second, False)[start + 1], np.append(s, -1)[start + 1], -1)
        return _names(s[start], follower)


def _names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers from -1 on, equal for equal pairs only."""
    return np.unique((a + 1) * (int(b.max()) + 2) + b + 1, return_inverse=True)[1]


def grammar(symbols: np.ndarray) -> list[_Level]:
    """Levels of the grammar of a sequence whose last symbol occurs once."""
    levels = [_Level(symbols)]
    while len(levels[-1].symbols) > 32 and len(levels) < 200:
        levels.append(_Level(levels[-1].blocks()))
        levels.append(_Level(levels[-1].pairs(len(levels))))
    levels[-1].left = np.ones(len(levels[-1].symbols), np.int64)
    return levels


def common_extension(levels: list[_Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from ``i`` on equal those from ``j`` on, for arrays of unlike places."""
    u, v = i.copy(), j.copy()
    reached = np.full(len(i), len(levels) - 1)
    rising = np.arange(len(i))
    for k, level in enumerate(levels[:-1]):
        a, b = u[rising], v[rising]
        # Places within a symbol of the next level go on to where one begins.
        inside = ~(level.first[a] & level.first[b]) & (level.symbols[a] == level.symbols[b])
        step = np.where(inside, np.minimum(level.left[a], level.left[b]), 0)
        a, b = a + step, b + step
        above = levels[k + 1].symbols
        on = level.first[a] & level.first[b]
        on &= above[level.parent[a]] == above[level.parent[b]]
        u[rising], v[rising] = np.where(on, level.parent[a], a), np.where(on, level.parent[b], b)
        reached[rising[~on]] = k
        rising = rising[on]
        if not len(rising):
            break
    for k in range(int(reached.max(initial=0)), -1, -1):
        level = levels[k]
        falling = np.flatnonzero(reached >= k)
        a, b = u[falling], v[falling]
        while True:
            same = level.symbols[a] == level.symbols[b]
            if not same.any():
                break
            step = np.where(same, np.minimum(level.left[a], level.left[b]), 0)
            a, b = a + step, b + step
        if k:
            a, b = levels[k - 1].child[a], levels[k - 1].child[b]
        u[falling], v[falling] = a, b
    return u - i


def _grid_candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which neighbours on a grid start with the same words, in arrays of bounded size."""
    ahead = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ahead ^= ahead >> np.uint64(32)
    for width, odd in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        ahead = ahead[:-width] * np.uint64(odd) + ahead[width:]
    places, periods, held = [], [], 0
    for q in range(1, longest // 3 + 1):
        grid = ahead[::q]
        found = np.flatnonzero(grid[:-1] == grid[1:])
        if len(found):
            places.append(found * q)
            periods.append(np.full(len(found), q))
            held += len(found)
            if held > PIECE:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a symbol of its own, and where each begins."""
    top = max(int(t.max(initial=0)) for t in texts) + 1
    words = np.concatenate([np.append(t, top + k) for k, t in enumerate(texts)])
    return words, np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs in order. A period's multiples give the same stretch, which counts once, with the smallest."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))] if len(runs) else runs


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """(start, length, period) of all runs of each text, ordered; texts are arrays of numbers from 0 on."""
    out = [np.empty((0, 3), np.int64)] * len(texts)
    longest = max((len(t) for t in texts), default=0)
    if longest < SHORTEST:
        return out
    words, begin = _joined(texts)
    hopeful = np.zeros(len(texts), bool)
    for at, _ in _grid_candidates(words, longest):
        hopeful[np.searchsorted(begin, at, "right") - 1] = True
    hopeful = np.flatnonzero(hopeful)
    if not len(hopeful):
        return out
    # The grammar need only cover texts that have candidates.
    words, begin = _joined([texts[k] for k in hopeful])
    forwards, backwards = grammar(words), grammar(np.append(words[:-1][::-1], words[-1]))
    n, found = len(words), []
    for at, q in _grid_candidates(words, longest):
        after = common_extension(forwards, at, at + q)
        before = common_extension(backwards, n - 1 - at - q, n - 1 - at)
        length = before + q + after
        found.append(_distinct(np.stack((at - before, length, q), 1)[length >= np.maximum(SHORTEST, 3 * q)]))
    runs = _distinct(np.concatenate(found))
    ends = np.searchsorted(runs[:, 0], np.append(begin[1:], n))
    for k, first, low, high in zip(hopeful, begin, np.append(0, ends[:-1]), ends):
        own = runs[low:high] - (first, 0, 0)
        out[k] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, with only the first repetition of each run's phrase."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _results(texts: pd.Series) -> Iterator[tuple[list, str]]:
    """Runs and collapsed text of each text, several texts at a time."""
    split, numbers, held, known = [], [], 0, {}

    def flush() -> Iterator[tuple[list, str]]:
        for words, runs in zip(split, runs_of(numbers)):
            yield [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], collapsed(words, runs)

    for text in texts:
        # Unlike str.split, bytes.split takes ASCII white space alone for gaps.
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if held and held + len(words) > PIECE:
            yield from flush()
            split, numbers, held, known = [], [], 0, {}
        split.append(words)
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        held += len(words)
    yield from flush()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (an array of start, length and period, in words) and the collapsed text of every document."""
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_results(texts)), columns=["runs", "collapsed"])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")


def summaries(found: DataFrame) -> DataFrame:
    """Number of runs, the run that repeats its phrase most often, and digests of runs and collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                 F.lit("\n"))), "")
    # Runs come in order, so a later one wins only if it repeats strictly more often.
    most = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.element_at("runs", 1),
                    lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    best = F.when(F.size("runs") > 0, most)
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
