"""Exact deduplication of documents with an extendible-hash index on shared files.

1. Every normalised text gets a 64-bit key. The leading bits of a key name its slot in
   a directory. The directory doubles, and a bucket splits in two by its next bit, until
   no bucket holds more than ``capacity`` distinct keys.
2. Texts meet their equals in an aggregate by (bucket, key, text). It compares whole
   texts byte by byte and combines copies before the shuffle, so that a text which fills
   a third of the table travels once per task. Different texts of one key form a chain.
3. The index (bucket, key, place in the chain, digest, first document, copies) is written
   to files in the shared checkpoint folder, where each task owns a range of buckets.
4. Documents find their bucket through the directory, and look up their key in that bucket.
   Spark splits popular keys of that join.

Only DataFrame functions run. The driver holds the directory, one number per slot, and
every task gets a copy. It has at most ``2 ** MAX_DEPTH`` slots (16 MB). Beyond ``capacity``
times as many distinct texts, buckets grow instead of splitting, and results stay exact.

Defined cases: null text counts as empty; of equal texts the document with the smallest
id stays; rows that repeat a document id with equal text share one verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.llm.shared import written

#: The directory doubles at most so many times.
MAX_DEPTH = 20


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty text."""
    # A single space needs no replacement, which leaves the pattern few matches.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def slot_of(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth).cast("long") if depth else F.lit(0).cast("long")


def split_buckets(loads: dict[int, int], depth: int, capacity: int) -> list[int]:
    """Directory of ``2 ** depth`` slots, each with its bucket's first slot.

    ``loads`` counts distinct keys per slot at full depth. The directory starts with one
    bucket; a bucket over capacity splits by its next bit.
    """
    total = [0]
    for slot in range(1 << depth):
        total.append(total[-1] + loads.get(slot, 0))
    directory = [0] * (1 << depth)
    todo = [(0, 1 << depth)]
    while todo:
        first, width = todo.pop()
        if width > 1 and total[first + width] - total[first] > capacity:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            directory[first:first + width] = [first] * width
    return directory


def _directory(keyed: DataFrame, capacity: int) -> tuple[int, list[int]]:
    """Depth and buckets for these keys: the directory doubles while a slot is overfull."""
    keys = keyed.select("key").distinct().persist()
    try:
        depth = 0
        while True:
            loads = {r.slot: r.n for r in keys.groupBy(slot_of(F.col("key"), depth).alias("slot"))
                     .agg(F.count(F.lit(1)).alias("n")).collect()}
            most = max(loads.values(), default=0)
            if most <= capacity or depth >= MAX_DEPTH:
                return depth, split_buckets(loads, depth, capacity)
            depth = min(MAX_DEPTH, depth + max(1, (most // capacity).bit_length()))
    finally:
        keys.unpersist()


def in_buckets(keyed: DataFrame, capacity: int) -> DataFrame:
    """``keyed`` with the bucket that the directory names for each key."""
    depth, directory = _directory(keyed, capacity)
    slots = keyed.sparkSession.createDataFrame(list(enumerate(directory)), "slot long, bucket long")
    return keyed.join(F.broadcast(slots), slot_of(F.col("key"), depth) == F.col("slot")).drop("slot")


def build_index(placed: DataFrame) -> DataFrame:
    """Write the index of distinct texts and return a reader over its files.

    ``placed`` has doc_id, text, key and bucket. Columns of the index: bucket, key, chain
    (place among texts of the same key), chained (whether the key has several), text_sha256,
    keep_id, group_size.
    """
    chains = (placed.groupBy("bucket", "key", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    same_key = Window.partitionBy("bucket", "key")
    index = chains.select("*", F.row_number().over(same_key.orderBy("text_sha256")).alias("chain"),
                          (F.count(F.lit(1)).over(same_key) > 1).alias("chained"))
    return written(index.repartitionByRange("bucket", "key"))


def _keyed(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    text = normalised(F.col("text"))
    key = F.xxhash64(text)
    if key_bits < 64:
        key = F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)
    return docs.select("doc_id", text.alias("text"), key.alias("key"))


def duplicate_groups(docs: DataFrame, capacity: int = 10_000, key_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the digest of its text."""
    placed = in_buckets(_keyed(docs, key_bits), capacity)
    index = build_index(placed).select(
        F.col("bucket").alias("index_bucket"), F.col("key").alias("index_key"), "chained",
        F.col("text_sha256").alias("index_sha256"), "keep_id", "group_size")
    wanted = placed.select("doc_id", "bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    # Where a key has one text, all its documents were found equal byte by byte.
    found = wanted.join(index, (F.col("bucket") == F.col("index_bucket")) & (F.col("key") == F.col("index_key"))
                        & (~F.col("chained") | (F.col("text_sha256") == F.col("index_sha256"))))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame, capacity: int = 10_000) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = written(duplicate_groups(docs, capacity).where(~F.col("kept")).select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
