"""Removing passages of words that already stand earlier in the corpus.

The corpus is read as a de Bruijn graph: every run of ``window`` consecutive words of one
document is an edge, and two edges follow each other where a document continues from one to
the next.  Edges found once are of no interest.  The repeated ones are cut into nonbranching
paths: an edge is joined to the next if every occurrence of either is followed or preceded
by the other, so all occurrences of a path are the same words in full.  Paths are then
matched by a Spark join on a cryptographic digest of their words, and the smallest coordinate
(document id, word number) of a path is its source; at every other coordinate its words are
removed.  The short hashes of edges only tell which may be repeated: if two collide, no word goes.

Missing or repeated values: a missing text has no words; a document without an id counts as
the last one; rows that share an id are at equal places, so neither removes the other's words.
Texts shorter than the window stay whole.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import Block, ask, binaries, covered, gathered, in_blocks, replies, send
from tablecraft.llm.hashing import U, mix, piece_hash, prefix_sums

PATHS = "_block int, digest binary, edges int, id long, start int, spots array<long>"
#: Bits of an edge's hash that are sent. Two edges with equal bits only cut paths shorter.
EDGE_BITS = 48
#: The words of so many paths are copied at once.
PART = 8192
#: Marks for the word after an edge: the text ends there, or several words follow.
END, MANY = 0, 1


def edges_of(block: Block, window: int):
    """Word hashes, first word of each row, row of each word, and first word and key of every edge."""
    words, _, _, first = block.words()
    row = np.repeat(np.arange(len(block.ids)), np.diff(first))
    at = np.flatnonzero(row[:max(0, len(row) - window + 1)] == row[window - 1:])
    return words, first, row, at, mix(piece_hash(prefix_sums(words), at, at + window)) >> U(64 - EDGE_BITS)


def remove_repeated_passages(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text",
                             keep: tuple[str, ...] = (), block_bytes: int = 8 << 20) -> DataFrame:
    """Each document without the words of windows that start earlier in the corpus.

    Returns ``key``, the columns in ``keep``, ``kept`` (the remaining words joined by a
    space, UTF-8), ``n_words`` and ``n_removed``.  Windows are judged on the input.
    """
    keep = tuple(c for c in keep if c not in (key, "kept", "n_words", "n_removed"))  # results replace columns of their name
    blocks, buckets = in_blocks(docs.select(key, text, *keep), key, text, block_bytes)

    def edges(table: pa.Table) -> pa.Table:
        words, first, row, at, keys = edges_of(Block(table, key, text), window)
        after = np.full(len(at), END, np.uint64)
        more = at + window < first[row[at] + 1]
        after[more] = np.maximum(words[at[more] + window] >> U(32), U(MANY + 1))
        order = np.argsort(keys)
        keys, after = keys[order], after[order]
        start = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])) if len(keys) else at
        if not len(start):
            return send(0, keys, [], EDGE_BITS, buckets)
        low, high = np.minimum.reduceat(after, start), np.maximum.reduceat(after, start)
        return send(table["_block"][0].as_py(), keys[start],
                    [np.diff(start, append=len(keys)), np.where(low == high, low, MANY)], EDGE_BITS, buckets)

    def merge(groups: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
        """0 for an edge found once, else twice its count, plus 1 if it has a single continuation."""
        count, after = values
        total = np.add.reduceat(count.astype(np.uint64), groups)
        low, high = np.minimum.reduceat(after, groups), np.maximum.reduceat(after, groups)
        return np.where(total > 1, 2 * total + ((low == high) & (low != MANY)), 0).astype(np.uint64)

    def paths(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, key, text)
        _, first, row, at, keys = edges_of(block, window)
        code = replies(answers)[np.unique(keys, return_inverse=True)[1]] if len(keys) else keys
        many = code > 0
        joined = np.zeros(len(at) + 1, bool)  # whether an edge continues the path of the one before
        joined[1:-1] = (many[1:] & (np.diff(at) == 1) & (row[at[1:]] == row[at[:-1]])
                        & (code[:-1] & U(1) > 0) & (code[:-1] >> U(1) == code[1:] >> U(1)))
        a = np.flatnonzero(many & ~joined[:-1])
        b = np.flatnonzero(many & ~joined[1:])
        length = at[b] - at[a] + 1
        words = path_words(block, at[a], at[b] + window).dictionary_encode()  # one number for each different path of the block
        number = words.indices.to_numpy()
        order = np.lexsort((at[a], number))
        number, length, spot = number[order], length[order], at[a][order]
        start = np.flatnonzero(np.diff(number, prepend=-1) != 0)
        spots = pa.ListArray.from_arrays(pa.array(np.append(start, len(number)), pa.int32()), pa.array(spot, pa.int64()))
        source = row[spot[start]]
        digests = [hashlib.blake2b(x, digest_size=16).digest() for x in words.dictionary.to_pylist()]
        return pa.table({"_block": pa.array(np.full(len(start), table["_block"][0].as_py() if table.num_rows else 0), pa.int32()),
                         "digest": pa.array(digests, pa.binary()), "edges": pa.array(length[start], pa.int32()), "id": block.ids[source],
                         "start": pa.array(spot[start] - first[source], pa.int32()), "spots": spots})

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        block = Block(table, key, text)
        _, begin, end, first = block.words()
        row = np.repeat(np.arange(len(block.ids)), np.diff(first))
        spots = repeats["spots"].combine_chunks()
        each = np.diff(spots.offsets.to_numpy()) if len(spots) else np.zeros(0, np.int64)
        at = spots.flatten().to_numpy()
        size, source, start = (np.repeat(repeats[c].to_numpy(), each) for c in ("edges", "source_id", "source_start"))
        later = (block.ids[row[at]] != source) | (at - first[row[at]] != start)
        gone = covered(len(begin), at[later], at[later] + size[later] + window - 1)
        data, lengths = joined_words(block, begin[~gone], end[~gone], row[~gone])
        return block.result([key, *keep], kept=binaries(data, lengths), n_words=np.diff(first),
                            n_removed=np.bincount(row[gone], minlength=len(block.ids)).astype(np.int64))

    answers = ask(blocks, edges, merge)
    found = (blocks.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(paths, PATHS)
             .repartition("digest"))
    # The aggregate reads every column of the paths, so that it and the join share one shuffle.
    sources = found.groupBy("digest").agg(
        F.min(F.struct("id", "start", "_block")).alias("source"), F.sum(F.size("spots")).alias("copies"))
    repeats = found.join(sources.where("copies > 1"), "digest").select(
        "_block", "edges", "spots", F.col("source.id").alias("source_id"), F.col("source.start").alias("source_start"))
    kinds = blocks.select(key, *keep).schema
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds), "kept binary, n_words long, n_removed long"])
    return blocks.groupBy("_block").cogroup(repeats.groupBy("_block")).applyInArrow(remove, out)


def path_words(block: Block, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words ``[start, end)`` of a block for each path, every word followed by a single space."""
    _, begin, stop, _ = block.words()
    place = np.concatenate([[0], np.cumsum(stop - begin + 1)])
    data = gathered(np.append(block.data, np.uint8(32)), begin, stop - begin + 1)
    data[place[1:] - 1] = 32
    at, size = place[start], place[end] - place[start]
    parts = [binaries(gathered(data, at[i:i + PART], size[i:i + PART]), size[i:i + PART]) for i in range(0, len(at), PART)]
    return pa.concat_arrays([pa.array([], pa.binary()), *parts])


def joined_words(block: Block, begin: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words of each row joined by single spaces, as one buffer with the length of each row."""
    size = end - begin + 1
    total = np.bincount(row, weights=size, minlength=len(block.ids)).astype(np.int64)
    if not len(begin):
        return np.zeros(0, np.uint8), total
    place = np.cumsum(size) - size
    data = gathered(np.append(block.data, np.uint8(32)), begin, size)
    data[place + size - 1] = 32
    last = np.flatnonzero(np.diff(row, append=-1) != 0)  # no space after the last word of a row
    return np.delete(data, place[last] + size[last] - 1), np.maximum(total - 1, 0)


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its words counted, those repeated from earlier removed, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    done = remove_repeated_passages(docs)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
