"""Pack tokenised documents into fixed-length training sequences, online.

A document's whole windows become sequences of their own. Its remaining tail goes to
the partly filled window for which the sum of squared counts of windows per fill
level grows least (or to a new one), which keeps the levels even, so that matching
tails keep turning up. One array holds the count of open windows for each level.

Every partition packs its own documents as they stream by: no shuffle, and a lost
task repeats with the same result. The windows still open at a partition's end are
joined end to end and cut into full windows, and the last rest into powers of two,
which need no padding.

Memory: a task holds the pieces of its open windows, one batch of token ids, and a
bounded cache of words.

Defined cases: null text is empty; an empty document is the closing id alone.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")

#: White space by Unicode's definition, as the vocabulary's split pattern sees it.
_WS = r"\t-\r \x85\xa0  -     　"
#: The stretches of white space that form one token: all but the last character before a word.
_RUN = re.compile(rf"([{_WS}]{{2,}}(?=[{_WS}][^{_WS}])|[{_WS}]{{2,}}\Z)")


#: White space other than single spaces and line feeds needs the general way of splitting.
_RARE = re.compile(rf"[^\S \n]")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves,
    the others in order from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokenizer(dict):
    """Byte-level BPE ids of whole texts, one dictionary lookup per repeated word.

    The vocabulary splits texts into words before merging bytes, and a single space
    belongs to the word after it. So a text may be cut before such spaces and around
    line ends, and equal words always have equal ids. At most ``max_words`` are kept.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str, max_words: int = 600_000):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        # In this kind of vocabulary, ids are numbered in the order of merges.
        ranks = {bytes(map(letters.__getitem__, w)): k for w, k in vocabulary["model"]["vocab"].items() if w not in special}
        self.coder = tiktoken.Encoding("bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = [*special]
        self.word_ids = self.coder.encode_ordinary
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        if len(word) > 2 and word[-1] in ",." and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.word_ids(word)).tobytes()
        self[word] = ids
        return ids

    def _words(self, text: str) -> list[str]:
        if "\0" not in text and not _RARE.search(text):
            if not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")):
                return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        out: list[str] = []
        for k, part in enumerate(_RUN.split(text)):
            if k % 2:
                out.append(part)
                continue
            for n, line in enumerate(part.split("\n")):
                first, *others = line.split(" ")
                out += ["\n"] * (n > 0) + [first] * (first != "") + [" " + w for w in others]
        return out

    def encode(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special):
            return np.array(self.coder.encode(text, allowed_special="all"), np.uint32)
        if len(self) > self.max_words:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self._words(text))), np.uint32)


class SumOfSquares:
    """Open windows by fill level, and the choice of the level for the next piece."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece in its best window; returns the window's pieces once it is full."""
        if length == self.size:
            return [piece]
        n = self.count
        # Change of the sum of squares when a window moves from level h to h + length.
        change = 2 * (n[length:] - n[:self.size + 1 - length]) + 2
        change[-1] = 1 - 2 * n[self.size - length]    # a full window leaves the levels
        change[n[:len(change)] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * n[length] + 1                 # a new window
        level = int(change.argmin())
        window = []
        if level:
            window = self.open[level].pop()
            n[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        n[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return None

    def rest(self) -> list[tuple]:
        """Pieces of all windows still open, fullest first."""
        return [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]


def _powers(n: int) -> list[int]:
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def _cut(pieces: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Lay pieces end to end and cut them into full windows, the last rest into powers of two."""
    left = sum(len(p[2]) for p in pieces)
    lengths = iter([size] * (left // size) + _powers(left % size))
    window, room = [], 0
    for doc, start, ids, total in pieces:
        while len(ids):
            if not room:
                if window:
                    yield window
                window, room = [], next(lengths)
            window.append((doc, start, ids[:room], total))
            start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
    if window:
        yield window


def packed(docs: DataFrame, tokenizer_file: str | None = None, size: int = 1024) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    ``tokenizer_file`` must exist on every executor; by default it is ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names there.
    """
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        levels, sequence, rows = SumOfSquares(size), TaskContext.get().partitionId() << 36, []

        def close(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)], names)
            rows.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(words.encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                full = len(ids) // size * size
                for start in range(0, full, size):
                    close([(doc, start, ids[start:start + size], len(ids))])
                if full < len(ids):
                    done = levels.place((doc, full, ids[full:].copy(), len(ids)), len(ids) - full)
                    if done:
                        close(done)
            yield flush()
        for window in _cut(levels.rest(), size):
            close(window)
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)
