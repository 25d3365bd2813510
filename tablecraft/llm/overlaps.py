"""Grouping documents whose sets of word shingles largely overlap.

Two documents are linked if their sets share at least ``percent`` of their union.  Documents with equal sets
count as one from the start.  Agreeing smallest hashes (MinHash) in one of several bands bring
candidates together.  An odd sketch then sorts out most of them: it folds one sample for
each of many bins of hashes into a bitmap of parities, so the samples that two sets don't share
show as differing bits, and high similarities are told apart precisely.  What may be similar forms
clusters, and inside them links are confirmed on the full sets.

A cluster of many near copies is not compared pair by pair: the most central member is compared
with all, then only members that are not yet in the largest group are.  Clusters of more than
``crowded`` sets are dealt into parts.  Each part is solved together with the most central member of
every part, and the few sets left outside the largest group are compared with all parts.

Missing or repeated values: a document without words has an empty set and is linked with nothing;
repeated rows get equal results, and a document without an id names a group only if no member has one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.blocks import Block, binaries, spread
from tablecraft.llm.fingerprints import smallest_reachable
from tablecraft.llm.hashing import U, mix, piece_hash, prefix_sums
from tablecraft.sources.storage import checkpointed

#: With these, one link in 50 million at a similarity of 0.85 shares no band.
BANDS, BAND_ROWS = 24, 4
BINS = BITS = 1024
#: Documents whose shingles are sorted at once; their number takes the upper 8 bits of a hash.
ROWS = 256
CROWDED = 4096
FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | U(1)


def shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of up to ``ROWS`` texts, sorted by row, and the number of each row."""
    block = Block(pa.table({"id": np.arange(batch.num_rows), "text": batch["text"]}), "id", "text")
    found, _, _, first = block.words(lower=True)
    sums, size = prefix_sums(found), np.diff(first)
    row = np.repeat(np.arange(batch.num_rows), np.maximum(size - words + 1, np.minimum(size, 1)))
    at = spread(first[:-1], np.bincount(row, minlength=batch.num_rows))
    hashes = mix(piece_hash(sums, at, at + np.minimum(size, words)[row]))
    both = np.unique(row.astype(np.uint64) << U(56) | hashes >> U(8))
    return mix(both & U((1 << 56) - 1)), np.bincount((both >> U(56)).astype(np.int64), minlength=batch.num_rows)


def odd_sketches(found: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """A bitmap per row: each bin of hashes flips the bit that its smallest hash names."""
    bin_ = row * BINS + (found >> U(54)).astype(np.int64)
    order = np.lexsort((found, bin_))
    least = order[np.flatnonzero(np.diff(bin_[order], prepend=-1))]
    flips = np.bincount(row[least] * BITS + (mix(found[least]) % U(BITS)).astype(np.int64), minlength=rows * BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(rows, BITS), axis=1)


def most_differing(n: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """How many bits of the sketches of two linked sets with ``n`` and ``other`` shingles may differ; -1 if the sizes rule out a link."""
    union, apart = (n + other) / (1 + percent / 100), 1 - percent / 100
    usual = BINS * (1 - np.exp(-union / BINS)) * apart * (2 - np.exp(-np.minimum(n, other) / BINS))
    likely = BITS / 2 * (1 - np.exp(-2 * (usual + 10 * np.sqrt(usual)) / BITS))
    return np.where(100 * np.minimum(n, other) >= percent * np.maximum(n, other), np.minimum(likely, 2 * apart * union + 1e-6), -1)


def maybe_linked(sketch: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets ``a`` and ``b`` may be linked, by their sketches (rows of 64-bit words) and sizes."""
    return np.bitwise_count(sketch[a] ^ sketch[b]).sum(-1, dtype=np.int64) <= most_differing(n[a], n[b], percent)


def words_of(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def candidates(percent: int):
    """Links between sets that share a band and may be similar; rows come sorted by band."""
    def solve(band: np.ndarray, set_: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        end = np.searchsorted(band, band, "right")
        at = np.arange(len(band))
        for step in range(1, 9):  # small postings: all pairs
            at = at[(at + step < end[at])]
            near = at[maybe_linked(sketch, n, at, at + step, percent)]
            a.append(near)
            b.append(near + step)
        first = np.flatnonzero(np.diff(band, prepend=band[0] - 1))
        for i, j in zip(first, end[first]):
            left = np.arange(i, j) if j - i > 9 else at[:0]
            while len(left):  # large ones: reach outward from one member after the other
                front, left = [left[0]], left[1:]
                while front and len(left):
                    one = front.pop()
                    near = maybe_linked(sketch, n, np.full(len(left), one), left, percent)
                    a.append(np.full(near.sum(), one))
                    b.append(left[near])
                    front += left[near].tolist()
                    left = left[~near]
        a, b = set_[np.concatenate(a)], set_[np.concatenate(b)]
        return pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            new = [batch["band"].to_numpy(), batch["set"].to_numpy(), batch["n"].to_numpy().astype(np.int64), words_of(batch["sketch"])]
            open_ = [np.concatenate(x) for x in zip(open_, new)] if open_ else new
            done = np.searchsorted(open_[0], open_[0][-1]) if len(open_[0]) else 0  # the last band may go on
            if done:
                yield solve(*(x[:done] for x in open_))
                open_ = [x[done:] for x in open_]
        if open_ and len(open_[0]):
            yield solve(*open_)
    return links


class Cluster:
    """The full sets of some documents."""

    def __init__(self, table: pa.Table):
        self.set, self.n = table["set"].to_numpy(), table["n"].to_numpy().astype(np.int64)
        self.sketch = words_of(table["sketch"])
        _, self.member = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_inverse=True)
        self.first = np.cumsum(self.n) - self.n
        # Central members consist of shingles that many others have as well.
        self.central = np.add.reduceat(np.bincount(self.member)[self.member], self.first) / self.n

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that connect the sets as all their links would."""
        out, group, open_ = [], np.arange(len(self.n)), np.ones(len(self.n), bool)
        has, one = np.zeros(self.member.max() + 1, bool), int(self.central.argmax())
        while True:
            open_[one] = False
            others = np.flatnonzero(open_ & (group != group[one]))
            others = others[maybe_linked(self.sketch, self.n, np.full(len(others), one), others, percent)]
            if len(others):
                own = self.member[self.first[one]:self.first[one] + self.n[one]]
                has[own] = True
                size = self.n[others]
                shared = np.add.reduceat(has[self.member[spread(self.first[others], size)]], np.cumsum(size) - size, dtype=np.int64)
                has[own] = False
                others = others[100 * shared >= percent * (self.n[one] + size - shared)]
                out += [(self.set[one], self.set[x]) for x in others]
                group[np.isin(group, group[others])] = group[one]
            left = np.flatnonzero(open_)
            if not len(left):
                return out
            left = left[group[left] != np.bincount(group[left]).argmax()]  # the largest group needs no comparison with itself
            if not len(left):
                return out
            one = int(left[self.central[left].argmax()])


def clusters_of(table: pa.Table) -> Iterator[Cluster]:
    """The clusters in a table, which may hold a set twice."""
    table = table.group_by(["cluster", "set"], use_threads=False).aggregate([(c, "first") for c in ("n", "sketch", "shingles")]).rename_columns(
        ["cluster", "set", "n", "sketch", "shingles"]).sort_by("cluster")
    first = np.flatnonzero(np.diff(cluster := table["cluster"].to_numpy(), prepend=cluster[0] - 1))
    for i, j in zip(first, [*first[1:], len(cluster)]):
        yield Cluster(table.slice(i, j - i).combine_chunks())


def confirmed_links(members: DataFrame, percent: int, crowded: int) -> DataFrame:
    """Links ``a > b`` between sets of one cluster, confirmed on the full sets, that connect them as all links would."""
    def link(table: pa.Table) -> pa.Table:
        found = np.array([x for c in clusters_of(table) for x in c.links(percent)], np.int64).reshape(-1, 2)
        return pa.table({"a": found.max(1), "b": found.min(1)} if len(found) else {"a": found[:, 0], "b": found[:, 1]})

    def central(table: pa.Table) -> pa.Table:
        cluster = next(clusters_of(table))
        return table.take(pa.array(np.flatnonzero(table["set"].to_numpy() == cluster.set[cluster.central.argmax()])[:1]))

    columns = ["cluster", "set", "n", "sketch", "shingles"]
    solved = lambda parts: parts.groupBy("cluster_bin", "part", "other").applyInArrow(link, "a long, b long")
    size = members.groupBy("cluster").agg(F.ceil(F.count("*") / crowded).cast("int").alias("parts"))
    # Clusters of one part are solved many at a time.
    dealt = checkpointed(members.join(size, "cluster").withColumns({
        "cluster_bin": F.when(F.col("parts") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(997))),
        "part": F.pmod(F.xxhash64("set"), "parts").cast("int"), "other": F.lit(0)}))
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return solved(dealt)
    most_central = checkpointed(large.groupBy("cluster", "part").applyInArrow(central, large.schema))  # a row per part
    guests = most_central.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = checkpointed(solved(dealt.unionByName(guests)))
    roots = smallest_reachable(links).toDF("set", "root")
    grouped = large.select("cluster", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    main = grouped.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("main"))
    outside = grouped.join(main, "cluster").where("root != main").select("set", F.ceil(F.count("*").over(Window.partitionBy("cluster")) / crowded).alias("others"))
    queries = large.join(outside, "set").withColumn("other", (F.pmod(F.xxhash64("set"), "others") + 1).cast("int"))
    rounds = queries.groupBy("cluster").agg(F.max("other").alias("others"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    against = (large.unionByName(guests).join(rounds, "cluster").withColumn("other", F.explode(F.sequence(F.lit(1), "others")))
               .select(*columns, "cluster_bin", "part", "other")
               .unionByName(queries.withColumn("part", everywhere).select(*columns, "cluster_bin", "part", "other")))
    return links.union(solved(against))


def overlapping_documents(docs: DataFrame, percent: int = 85, words: int = 3, key: str = "doc_id", text: str = "text",
                          crowded: int = CROWDED) -> DataFrame:
    """``key``, ``n_shingles`` (distinct runs of ``words`` words, A-Z as a-z) and ``component`` of every row.

    ``component`` is the smallest id among all documents reachable through links.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                found, n = shingles(part, words)
                row, some = np.repeat(np.arange(len(n)), n), n > 0
                start = (np.cumsum(n) - n)[some]
                bands = np.zeros((len(n), BANDS), np.uint64)
                of_set = np.zeros(len(n), np.uint64)
                if len(start):
                    of_set[some] = mix(np.add.reduceat(mix(found), start) + n[some].astype(np.uint64))
                    for i, factor in enumerate(FACTORS):
                        band = i // BAND_ROWS
                        bands[some, band] = mix(bands[some, band] + np.minimum.reduceat(found * factor, start) + U(band))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["row"], pa.array(of_set.view(np.int64)), pa.array(n.astype(np.int32)), lists,
                     binaries(odd_sketches(found, row, len(n)).ravel(), np.full(len(n), BITS // 8))], ["id", "row", "set", "n", "bands", "sketch"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                found, n = shingles(part, words)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("cluster", "set", "n", "sketch")), binaries(found.view(np.uint8), 8 * n)],
                                                 ["cluster", "set", "n", "sketch", "shingles"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))  # ids may be missing, or shared by different texts
    marked = checkpointed(source.mapInArrow(mark, "id long, row long, set long, n int, bands array<long>, sketch binary"))
    one_each = checkpointed(marked.where("n > 0").groupBy("set").agg(
        F.min("id").alias("first"), F.min_by(F.struct("row", "n", "bands", "sketch"), "row").alias("x")).select("set", "first", "x.*"))
    listed = one_each.select("set", F.explode("bands").alias("band"))
    full = listed.groupBy("band").agg(F.count("*").alias("size"), F.min("set").alias("least")).where("size > 1")
    shared = checkpointed(listed.join(full, "band"))
    compared = (shared.where(F.col("size") <= crowded).select("band", "set").join(one_each.select("set", "n", "sketch"), "set")
                .select("band", "set", "n", "sketch").repartition("band").sortWithinPartitions("band", "set")
                .mapInArrow(candidates(percent), "a long, b long"))
    # Members of a crowded band are all taken for candidates.
    possible = compared.union(shared.where((F.col("size") > crowded) & (F.col("set") > F.col("least"))).select("set", "least")).distinct()
    clusters = smallest_reachable(checkpointed(possible)).toDF("set", "cluster")
    clusters = clusters.union(clusters.select("cluster", "cluster")).distinct()  # the smallest set of a cluster is its name
    wanted = one_each.select("set", "row", "n", "sketch").join(clusters, "set")
    members = source.select("row", "text").join(wanted, "row").dropDuplicates(["set"]).mapInArrow(
        full_sets, "cluster long, set long, n int, sketch binary, shingles binary")
    roots = smallest_reachable(checkpointed(confirmed_links(members, percent, crowded).distinct())).toDF("set", "root")
    rooted = one_each.join(roots, "set", "left").select("set", "first", F.coalesce("root", "set").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("set", "component")
    return (marked.where("n > 0").join(named, "set").select("id", "n", "component").union(marked.where("n = 0").select("id", "n", "id"))
            .select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), "component"))


def overlap_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of shingles, the smallest id in its group, and whether it stays as the group's first."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return overlapping_documents(docs).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
