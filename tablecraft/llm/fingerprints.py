"""Grouping near copies of texts by 64-bit similarity fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have it.
Two fingerprints that differ in at most three bits share at least five of their eight bytes,
so three bytes of one half of the fingerprint agree at the same positions.  Eight postings per
fingerprint (half, and which of its four bytes is left out) therefore bring every such pair
together.  A crowded posting is split by every two of the other five bytes, of which such a
pair shares at least two; the members of these finer postings differ in three bytes at most.
Candidates of a posting are kept if they share five positional bytes in all, then checked bit
by bit.  Groups of linked fingerprints are found by repeatedly pointing every
fingerprint at the smallest one around it, as joins.  Only distinct fingerprints take part,
so any number of equal texts costs one entry, and a posting gives links that connect its
members, not all pairs.

Missing or repeated values: a missing or empty text, or one without words, has fingerprint
zero and links like any other.  Documents without an id never name a group unless no member
has one; repeated rows get equal results.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.storage import checkpointed

SEED = 42
MOST_BITS = 3
#: Postings up to this many fingerprints compare neighbours at growing distance, larger ones search outward.
SMALL = 32
#: Postings of more fingerprints are split into finer ones.
CROWDED = 4096


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits over the hashes of all runs of ``words`` words; A-Z count as a-z."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    size = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), np.uint64, size)
    total = np.zeros(64, np.int64)
    for part in np.array_split(hashes, size // 65536 + 1):
        total += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > size).tobytes(), "big", signed=True)


def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints share enough positional bytes and then differ in few enough bits."""
    apart = a ^ b
    close = np.zeros(apart.shape, bool)
    shared = (apart[..., None].view(np.uint8) == 0).sum(-1) >= 8 - MOST_BITS
    close[shared] = np.bitwise_count(apart[shared]) <= MOST_BITS
    return close


def links_of(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the distinct fingerprints of a large posting as all its pairs would."""
    left, source, target = group, [], []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            reached = []
            for part in np.array_split(front, len(front) * len(left) // (1 << 22) + 1):
                near = linked(part[:, None], left[None, :]) if len(part) else np.zeros((0, len(left)), bool)
                hit = near.any(0)
                source.append(part[near[:, hit].argmax(0)] if hit.any() else part[:0])
                target.append(left[hit])
                reached.append(left[hit])
                left = left[~hit]
            front = np.concatenate(reached)
    return np.concatenate([*source, group[:0]]), np.concatenate([*target, group[:0]])


def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside the postings of one partition, whose rows are sorted by posting."""
    def solve(key: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], np.diff(key) != 0])[:len(key)])
        size = np.diff(np.append(first, len(key)))
        a, b = [], []
        small = np.repeat(size <= SMALL, size)
        for step in range(1, min(SMALL, int(size.max(initial=0)))):
            at = np.flatnonzero((key[:-step] == key[step:]) & small[step:])
            at = at[linked(mark[at], mark[at + step])]
            a.append(mark[at])
            b.append(mark[at + step])
        for i in np.flatnonzero(size > SMALL):
            x, y = links_of(mark[first[i]:first[i] + size[i]])
            a.append(x)
            b.append(y)
        a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    key, mark = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        key = np.concatenate([key, batch["posting"].to_numpy()])
        mark = np.concatenate([mark, batch["mark"].to_numpy().view(np.uint64)])
        open_ = np.searchsorted(key, key[-1])  # the last posting may go on in the next batch
        if open_:
            yield solve(key[:open_], mark[:open_])
            key, mark = key[open_:], mark[open_:]
    if len(key):
        yield solve(key, mark)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to) for every node of the links ``a > b``.

    Alternates two steps until nothing changes: each node's larger neighbours are pointed at
    the smallest node around it, then each node and its smaller neighbours are.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    size = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = checkpointed(small.union(least.select("a", "root")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == size:
            return edges.toDF("node", "root")
        size = now


def byte_masks(places: range, size: int) -> list[int]:
    """Masks (signed integers) of every ``size`` of the bytes at ``places``."""
    masks = (sum(255 << 8 * p for p in some) for some in combinations(places, size))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def postings(marks: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``mark`` and ``posting`` for each posting that a fingerprint is listed in."""
    literal = lambda masks: F.array(*map(F.lit, masks))
    posting = F.xxhash64("mask", F.col("mark").bitwiseAND(F.col("mask")))
    listed = (marks.select("mark", F.explode(literal(byte_masks(range(4), 3) + byte_masks(range(4, 8), 3))).alias("mask"))
              .withColumn("posting", posting))
    full = listed.groupBy("posting").count().where(F.col("count") > crowded).select("posting", F.lit(True).alias("full"))
    others = F.filter(literal(byte_masks(range(8), 2)), lambda two: two.bitwiseAND(F.col("mask")) == 0)
    finer = F.transform(others, lambda two: two.bitwiseOR(F.col("mask")))
    return (listed.join(full, "posting", "left")
            .select("mark", F.explode(F.when(F.col("full"), finer).otherwise(F.array("mask"))).alias("mask"))
            .select("mark", posting.alias("posting")))


def near_copies(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``key``, ``mark`` (the fingerprint as a signed integer) and ``component`` of every row.

    ``component`` is the smallest id among all documents reachable through links.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words) for x in batch["text"]]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "mark": pa.array(found, pa.int64())})

    marked = checkpointed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                          .mapInArrow(marks, "id long, mark long"))
    distinct = marked.groupBy("mark").agg(F.min("id").alias("first"))
    edges = (postings(distinct.select("mark"), crowded)
             .repartition("posting").sortWithinPartitions("posting", "mark").select("posting", "mark")
             .mapInArrow(links, "a long, b long").where("a > b").distinct())
    roots = smallest_reachable(checkpointed(edges))
    rooted = distinct.join(roots, distinct["mark"] == roots["node"], "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("mark", "component")
    return marked.join(named, "mark").select(F.col("id").alias(key), "mark", "component")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of ``docs`` with the smallest id of each group of near copies, once; one without an id if no member has one."""
    keyed = docs.withColumn("_row", F.xxhash64(key, text))  # ids may be missing, or shared by different texts
    groups = near_copies(keyed, key="_row", text=text).select("_row", "component").distinct()
    first = (groups.join(keyed.select("_row", key).distinct(), "_row").groupBy("component")
             .agg(F.min(F.struct(F.col(key).isNull(), key, "_row")).alias("first")).select("first._row"))
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row", key]).drop("_row")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest id in its group of near copies."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
