"""N-gram Jaccard join: groups of documents whose sets of word shingles nearly agree.

The overlaps of all documents are the product of the document-by-shingle incidence matrix
with its transpose. The product is taken in blocks of columns, and sizes bound which pairs
can matter:

* Two sets that reach the threshold differ in at most ``most`` shingles, a bound that
  follows from their sizes. With the columns dealt into more than ``most`` blocks, such sets
  agree entirely on some block. So only pairs that share a whole block are looked at, and a
  shingle, line or passage that is common to very many documents makes no pairs by itself.
  The sizes also bound from below how many blocks a set shares with any linked one. Sets that
  share fewer blocks with all others together are out before their shingles are fetched.
* For the pairs left, overlaps are accumulated over all columns, one block of them after
  another, and held against the threshold.

Equal sets count as one. First each set is compared to those with which it shares most
blocks, which joins large groups of near copies without taking all their pairs. Then the
groups that this left in different components are multiplied whole, in chunks of bounded
size. So no link between different components is missed.

Defined cases: null text counts as empty; a document without words is linked with nothing;
one with fewer words than a shingle has its whole sequence as its only shingle; rows that
repeat a document id are judged by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.llm.components import components
from hexsignal.llm.shared import stored, written

#: Sets of a group that are multiplied at once, and shingles per step of the product.
CHUNK, COLUMNS = 500, 2048
#: Groups of up to so many sets are taken pair by pair, so that sizes can rule pairs out.
PAIRED = 16

_U = np.uint64
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_POWER = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles. Words lie between ASCII white space;
    A-Z count as a-z."""
    byte = np.frombuffer((text or "").encode("utf-8", "replace").lower().strip(), np.uint8)
    value = _BYTE[byte]
    starts = np.flatnonzero((value != 0) & np.append(True, value[:-1] == 0)[:len(value)])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(byte)) - np.repeat(starts, np.diff(np.append(starts, len(byte))))
    value *= _POWER[place & 4095] * (_U(2) * (place >> 12).astype(np.uint64) + _U(1))
    word = _mix(np.add.reduceat(value, starts))
    if len(word) < words:
        return _mix((word * _POWER[:len(word)]).sum(keepdims=True) + _U(len(word)))
    last = len(word) - words + 1
    total = sum(word[k:last + k] * _POWER[words + k] for k in range(words))
    return np.unique(_mix(total))


def most_different(size: int, percent: int) -> int:
    """Most shingles that may lie in just one of two linked sets of up to ``size`` shingles."""
    return (100 - percent) * 2 * size // (100 + percent)


def spare_blocks(most: int) -> int:
    """Blocks of columns beyond those that ``most`` differences ask for: so many may be empty in both sets."""
    return 2 + most // 8


def size_classes(percent: int, longest: int = 1 << 40) -> np.ndarray:
    """Largest size of each class of sizes. Sets too small to be linked to a different one come first."""
    limits = [next(n for n in range(longest) if (100 - percent) * (2 * n + 1) >= 100 + percent) - 1]
    while limits[-1] < longest:
        limits.append(max(limits[-1] + 1, limits[-1] * 3 // 2))
    return np.array(limits)


def block_hashes(s: np.ndarray, percent: int, limits: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For every size class where a set may meet a linked one: the class, the fewest blocks that
    the two share, and a hash for each column block of the set."""
    largest = 100 * len(s) // percent
    first, last = np.searchsorted(limits, [len(s), largest], "left")
    sums = np.append(_U(0), _mix(s ^ _U(0x5851F42D4C957F2D)).cumsum(dtype=np.uint64))
    for c in range(max(1, first), last + 1):
        most = most_different(int(limits[c]), percent)
        spare = spare_blocks(most)
        n = most + 1 + spare
        at = np.append(np.append(0, np.searchsorted(s, np.arange(1, n, dtype=np.uint64) * _U((1 << 64) // n))), len(s))
        block = np.arange(n, dtype=np.uint64) + _U(int(c) << 40)
        own = _mix((sums[at[1:]] - sums[at[:-1]]) * _U(0xDA942042E4DD58B5) + _mix(block))
        filled = at[1:] > at[:-1]
        empty = int((~filled).sum())
        differ = (100 - percent) * (len(s) + min(int(limits[c]), largest)) // (100 + percent)
        # Linked sets agree on n - differ blocks. If no more than spare are empty, those that are not are enough.
        yield c, n - differ - min(empty, spare), own[filled] if empty <= spare else own


def _spanning_links(keys: list[int], roots: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Links that join the sets of a group across components: enough to connect whatever is linked.

    The group's incidence matrix is multiplied by its transpose, ``COLUMNS`` shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    owner, column = owner[often[column]], (often.cumsum() - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), COLUMNS):
        at = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[at], column[at] - first] = 1
        common += block @ block.T
    linked = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes - common)
    label = np.unique(roots, return_inverse=True)[1]
    for k in range(len(sets)):
        others, first = np.unique(np.where(linked[k], label, label[k]), return_index=True)
        for other, j in zip(others.tolist(), first.tolist()):
            if other != label[k]:
                yield keys[k], keys[j]
        label[np.isin(label, others)] = label[k]


def _key(s: np.ndarray) -> int:
    """A set's 64-bit identity."""
    return int(_mix(_mix(s).sum(keepdims=True, dtype=np.uint64) + _U(len(s))).astype(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and the set's identity (set_key) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, len(s), _key(s)) for doc, text in _texts(batch) for s in (shingles(text, words),)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 3, ["doc_id", "n_shingles", "set_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def _block_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_key, size_class, least, block) for each column block of each set; copies within a batch count once."""
    limits = size_classes(percent)
    schema = pa.schema([("set_key", pa.int64()), ("size_class", pa.int32()), ("least", pa.int32()),
                        ("blocks", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), []
            for _, text in _texts(batch):
                s = shingles(text, words)
                if len(s) and (key := _key(s)) not in seen:
                    seen.add(key)
                    rows += [(key, c, least, own.view(np.int64)) for c, least, own in block_hashes(s, percent, limits)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(schema.types)],
                                             schema=schema)

    found = docs.select("doc_id", "text").mapInArrow(run, "set_key long, size_class int, least int, blocks array<long>")
    return found.select("set_key", "size_class", "least", F.explode("blocks").alias("block"))


def _shared_blocks(rows: DataFrame) -> DataFrame:
    """(set_key, block) for the blocks that different sets share, of sets that share enough of them to be linked."""
    same = Window.partitionBy("block")
    met = (rows.select("*", F.min("set_key").over(same).alias("low"), F.max("set_key").over(same).alias("high"))
           .where("low <> high"))
    sets = met.groupBy("set_key", "size_class", "least").agg(F.collect_set("block").alias("blocks"))
    return sets.where(F.size("blocks") >= F.col("least")).select("set_key", F.explode("blocks").alias("block"))


def _sets_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_key, hashes) of the wanted sets, each from the text of one document that has it."""
    one = sets.groupBy("set_key").agg(F.min("doc_id").alias("one_id")).join(wanted, "set_key", "left_semi")
    # Written, so that its size is known: while few documents are wanted, the texts need no shuffle.
    one = written(one.select("one_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingles(text, words) for _, text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([_key(s) for s in hashes], pa.int64()),
                                              pa.array([s.tobytes() for s in hashes], pa.binary())], ["set_key", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(one, F.col("doc_id").eqNullSafe(F.col("one_id")))
    return texts.select("doc_id", "text").mapInArrow(run, "set_key long, hashes binary").dropDuplicates(["set_key"])


def _links(members: DataFrame, hashes: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between components among the sets that share ``part``; parts are of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, {}

        def found() -> pa.RecordBatch:
            links = list(_spanning_links(list(rows), np.array([r for r, _ in rows.values()]), [s for _, s in rows.values()],
                                         percent)) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            for p, key, root, s in zip(*(c.to_pylist() for c in batch.columns)):
                if p != part:
                    yield found()
                    part, rows = p, {}
                rows[key] = root, np.frombuffer(s, np.uint64)
        yield found()

    rows = members.join(hashes, "set_key").select("part", "set_key", "root", "hashes")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "u long, v long")


def _few(placed: DataFrame, percent: int) -> DataFrame:
    """Parts for the sets of small groups: one set with all its partners that the sizes allow.

    Linked sets agree on all blocks of their class but those that their differences can break.
    """
    a = placed.select("block", *[F.col(c).alias(f"a_{c}") for c in ("set_key", "root", "n_shingles")])
    b = placed.select("block", *[F.col(c).alias(f"b_{c}") for c in ("set_key", "root", "n_shingles")])
    ordered = F.struct("a_n_shingles", "a_set_key") < F.struct(F.col("b_n_shingles").alias("a_n_shingles"), F.col("b_set_key").alias("a_set_key"))
    near = F.col("a_n_shingles") * 100 >= F.col("b_n_shingles") * percent
    pairs = a.join(b, "block").where((F.col("a_root") != F.col("b_root")) & ordered & near)
    limit = F.array_min(F.filter(F.lit(size_classes(percent).tolist()), lambda x: x >= F.col("b_n_shingles")))
    rate, whole = 100 - percent, 100 + percent
    least = F.floor(limit * 2 * rate / whole) + 1 - F.floor((F.col("a_n_shingles") + F.col("b_n_shingles")) * rate / whole)
    pairs = pairs.groupBy(*[f"{x}_{c}" for x in "ab" for c in ("set_key", "root", "n_shingles")]).count().where(F.col("count") >= least)
    one = F.struct(F.col("a_set_key").alias("set_key"), F.col("a_root").alias("root"))
    two = F.struct(F.col("b_set_key").alias("set_key"), F.col("b_root").alias("root"))
    return (pairs.select(F.col("a_set_key").alias("part"), F.explode(F.array(one, two)).alias("m"))
            .select("part", "m.set_key", "m.root").distinct())


def _many(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Parts for large groups: each is cut into chunks, and every two of them meet in one part.

    A family of near copies makes a group for almost every block, each without a few of its
    members. Groups with the same smallest set are therefore taken as one. All of its sets
    share a block with that smallest set, so families do not grow together into chains.
    """
    members = stored(placed.join(groups.select("block", "smallest"), "block").select("smallest", "set_key", "root").distinct())
    chunks = members.groupBy("smallest").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    own = F.expr("pmod(xxhash64(set_key), chunks)")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    parts = members.join(chunks, "smallest").select("smallest", "set_key", "root", own.alias("own"), other.alias("other"))
    return parts.select(F.xxhash64("smallest", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "set_key", "root")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. component_id is the smallest document id that
    links lead to.
    """
    sets = stored(shingle_sets(docs, words))
    blocks = stored(_shared_blocks(_block_rows(docs, words, percent)))
    # The member with the smallest exclusive-or with the block's hash: another one for each block.
    mixed = F.col("set_key").bitwiseXOR(F.col("block"))
    heads = blocks.groupBy("block").agg(F.min(mixed).alias("low"), F.max(mixed).alias("high")).where("low <> high")
    shared = stored(blocks.join(heads, "block").select("block", "set_key", F.col("low").bitwiseXOR(F.col("block")).alias("head")))
    hashes = stored(_sets_of(docs, sets, shared.select("set_key").distinct(), words))

    # First every set meets its likeliest partners: those with the same head in most blocks.
    counted = shared.groupBy("set_key", "head").agg(F.count(F.lit(1)).alias("n")).where("set_key <> head")
    best = counted.groupBy("set_key").agg(F.max_by("head", F.struct("n", "head")).alias("head"))
    wide = best.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    stars = best.join(wide, "head").select("head", "set_key", F.expr("pmod(xxhash64(set_key), chunks)").alias("chunk"))
    heads = wide.select("head", F.col("head").alias("set_key"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    part = F.xxhash64("head", "chunk").alias("part")
    roots = components(_links(stars.union(heads).select(part, "set_key", F.col("set_key").alias("root")), hashes, percent))

    # Then exactly the sets of a group that are still in different components are compared.
    root = F.coalesce("root", "set_key").alias("root")
    placed = (shared.join(roots, F.col("set_key") == F.col("node"), "left").select("block", "set_key", root)
              .join(sets.select("set_key", "n_shingles").distinct(), "set_key"))
    groups = placed.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                                         F.min("set_key").alias("smallest")).where("low <> high")
    parts = _few(placed.join(groups.where(F.col("n") <= PAIRED).select("block"), "block"), percent).union(
        _many(placed, groups.where(F.col("n") > PAIRED)))
    more = stored(_links(parts, hashes, percent))
    if not more.isEmpty():
        # The stars found so far stand for all links before these.
        roots = components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).union(more))

    members = sets.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    smallest = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return members.where("n_shingles > 0").join(smallest, "root").select("doc_id", "n_shingles", "component_id").union(empty)


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group, with all their columns."""
    dropped = near_duplicates(docs, words, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id"))
    dropped = written(dropped)
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti").select(*docs.columns)
