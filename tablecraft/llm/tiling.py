"""Finding documents that contain test items, also with their sentences reordered.

Greedy string tiling: the longest run of words that a document and an item share is marked,
then the longest among the unmarked words, and so on; an item counts as contained if enough
of its words are marked.  Words are compared without case and punctuation.  Runs are found by
rolling hashes of ``shortest`` words (Karp-Rabin): a Spark join pairs the places where a
document and an item have the same hash, and neighbouring places form longer runs.  A bitmap
of fixed size with the items' hashes keeps all other places of the corpus out of that join.

Missing or repeated values: missing texts have no words; items of fewer than ``shortest``
words are never found; equal items under one id count once, and rows that share an id are
judged one by one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import Block
from tablecraft.llm.hashing import UNSPOKEN, mix, piece_hash, prefix_sums

BITMAP_BITS = 24


def seeds_of(shortest: int, known: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash and place of every run of ``shortest`` words; with a bitmap, only of those it holds."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                block = Block(pa.Table.from_batches([part]), "id", "text")
                words, _, _, first = block.words(lower=True, blank=UNSPOKEN)
                row = np.repeat(np.arange(len(block.ids)), np.diff(first))
                at = np.flatnonzero(row[:max(0, len(row) - shortest + 1)] == row[shortest - 1:])
                found = mix(piece_hash(prefix_sums(words), at, at + shortest)).view(np.int64)
                if known is not None:
                    some = known[found & ((1 << BITMAP_BITS) - 1)]
                    at, found = at[some], found[some]
                source = pa.array(row[at])
                yield pa.RecordBatch.from_arrays(
                    [*(block.table[c].combine_chunks().take(source) for c in ("id", "text_hash")), pa.array(found),
                     pa.array((at - first[row[at]]).astype(np.int32)), pa.array(np.diff(first)[row[at]].astype(np.int32))],
                    ["id", "text_hash", "seed", "at", "n_words"])
    return seeds


def tiles(doc: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches, as (document word, item word, length).

    ``doc`` and ``item`` hold the places of all equal runs of ``shortest`` words.
    """
    out = []
    while len(doc):
        order = np.lexsort((doc, item - doc))
        doc, item = doc[order], item[order]
        new = np.concatenate([[True], (np.diff(doc) != 1) | (np.diff(item) != 1)])
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(doc)))
        best = start[np.lexsort((doc[start], item[start], -length))[0]]
        size = int(length[np.searchsorted(start, best)]) + shortest - 1
        a, b = int(doc[best]), int(item[best])
        out.append((a, b, size))
        free = ((doc + shortest <= a) | (doc >= a + size)) & ((item + shortest <= b) | (item >= b + size))
        doc, item = doc[free], item[free]
    return out


def contained_items(docs: DataFrame, items: DataFrame, coverage: float = 0.5, shortest: int = 5, key: str = "doc_id",
                    item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that hold at least the share ``coverage`` of an item's words.

    Returns ``key``, ``item``, ``n_tiles``, ``covered`` and ``item_words`` (words), and ``coverage``.
    """
    out = "id long, text_hash long, seed long, at int, n_words int"
    plain = lambda table, name: table.select(F.col(name).cast("long").alias("id"), F.lower(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    wanted = plain(items, item).distinct().mapInArrow(seeds_of(shortest), out)
    places = wanted.select(F.col("seed").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).cast("int").alias("bit")).distinct().toArrow()
    known = np.zeros(1 << BITMAP_BITS, bool)
    known[places["bit"].to_numpy()] = True
    bits = np.packbits(known)

    def corpus_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from seeds_of(shortest, np.unpackbits(bits).astype(bool))(batches)

    found = plain(docs, key).mapInArrow(corpus_seeds, out).select("id", "text_hash", "seed", F.col("at").alias("doc_at"))
    matches = found.join(wanted.select(F.col("id").alias("item"), F.col("text_hash").alias("item_hash"), "seed",
                                       F.col("at").alias("item_at"), F.col("n_words").alias("item_words")), "seed")
    # A place matched in the item marks at most ``shortest`` words, so pairs with too few places are left out.
    pairs = (matches.groupBy("id", "text_hash", "item", "item_hash", "item_words")
             .agg(F.collect_set(F.struct("doc_at", "item_at")).alias("places"))
             .where(F.size(F.array_distinct("places.item_at")) * shortest >= F.col("item_words") * coverage))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = []
            for place in batch["places"]:
                both = place.values
                marked.append(tiles(both.field("doc_at").to_numpy().astype(np.int64), both.field("item_at").to_numpy().astype(np.int64), shortest))
            covered = np.array([sum(t[2] for t in m) for m in marked], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["item"], pa.array([len(m) for m in marked], pa.int64()), pa.array(covered),
                 batch["item_words"].cast(pa.int64()), pa.array(covered / np.maximum(batch["item_words"].to_numpy(), 1))],
                ["id", "item", "n_tiles", "covered", "item_words", "coverage"])

    return (pairs.select("id", "item", "item_words", "places")
            .mapInArrow(tile, "id long, item long, n_tiles long, covered long, item_words long, coverage double")
            .where(F.col("coverage") >= coverage).withColumnsRenamed({"id": key, "item": item}))


def documents_with_test_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item, in whatever order."""
    docs, items = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return contained_items(docs, items)
