"""Removing byte strings that already occur in an earlier document.

A string of ``length`` bytes counts as repeated if it also starts in a document with a
smaller id.  Sorting all suffixes of a corpus would move several times its size, so only
those that can match are sorted.  In every window of ``length`` bytes the piece of half that
length with the smallest hash is its anchor; equal windows have equal anchors.  Anchors that
occur in one document alone are dropped with a few bytes each.  Around the others the text
itself goes to the bucket of the anchor, equal texts once per block, where the suffixes at
each window are merge-sorted.  Two suffixes are compared by the hashes of their prefixes: a
binary search finds how far they agree, and the next byte decides.  Neighbours that agree
over the full length are compared byte by byte, and the smallest document id of equal
windows is their source.  An anchor may stand between other words in very many documents.
The windows around such a crowded anchor go to the buckets of their own hashes one by one,
so that equal windows still meet but no task holds all that surrounds the anchor.

Missing or repeated values: a missing text is empty; a document without an id counts as the
last one; rows that share an id do not remove each other's bytes.  Shorter texts stay whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import (
    MESSAGE, REPLY, Block, ask, binaries, covered, gathered, in_blocks, received, replies, reply, send, unpack, unsqueeze)
from tablecraft.llm.hashing import SYMBOL, U, mix, piece_hash, prefix_sums

KEY_BITS = 48
#: About so many texts are compared at once.
PART = 8192
#: Anchors amid more different texts than this are compared window by window.
CROWDED = 32768


def anchored(block: Block, length: int) -> dict[str, np.ndarray]:
    """The windows of a block in runs that share an anchor.

    For each run: ``start`` (byte of its first window), ``count`` of windows, ``offset`` of the
    anchor from there, ``key`` of the anchor, ``text`` (a hash of all its bytes) and ``row``.
    """
    gram = length // 2
    reach = length - gram + 1
    parts = []
    for a, b in block.pieces():
        low, high = int(block.offsets[a]), int(block.offsets[b])
        if high - low < length:
            continue
        sums = prefix_sums(SYMBOL[block.data[low:high]])
        at = np.arange(high - low - gram + 1)
        grams = mix(piece_hash(sums, at, at + gram))
        place = U((1 << max(21, int(high - low).bit_length())) - 1)
        least = (grams & ~place) | at.astype(np.uint64)
        width = 1  # the smallest of ever longer stretches, up to all pieces of a window
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        row = np.repeat(np.arange(a, b), np.diff(block.offsets[a:b + 1]))
        valid = row[:len(least)] == row[length - 1:]
        new = valid.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
        start = np.flatnonzero(new)
        count = np.diff(np.append(np.cumsum(valid)[start] - 1, valid.sum()))
        anchor = (least[start] & place).astype(np.int64)
        parts.append((start + low, count, anchor - start, grams[anchor] >> U(64 - KEY_BITS),
                      mix(piece_hash(sums, start, start + count + length - 1) ^ count.astype(np.uint64)), row[start]))
    names = ("start", "count", "offset", "key", "text", "row")
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64)
    return {n: np.concatenate([np.zeros(0, t), *(p[i] for p in parts)]) for i, (n, t) in enumerate(zip(names, kinds))}


def changes(data: np.ndarray, start: np.ndarray, size: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Which pieces of a buffer, at least 8 bytes each, differ from the piece before in a hash, in size or in any byte."""
    new = np.ones(len(start), bool)
    if len(start):
        new[1:] = np.any([x[1:] != x[:-1] for x in (size, *hashes)], axis=0)
    same = np.flatnonzero(~new)
    eight = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))  # the next eight bytes at each place
    for i in range(0, int(size[same].max(initial=0)), 8):
        at = np.minimum(i, size[same] - 8)
        new[same] |= eight[start[same] + at] != eight[start[same - 1] + at]
    return new


def single_windows(data: np.ndarray, runs: dict[str, np.ndarray], length: int) -> dict[str, np.ndarray]:
    """The windows of ``runs`` as runs of one window each, whose ``key`` is a hash of the window instead of its anchor."""
    parts = []
    for i in range(0, len(runs["start"]), PART):
        start, count, offset, row = (runs[n][i:i + PART] for n in ("start", "count", "offset", "row"))
        size = count + length - 1
        sums = prefix_sums(SYMBOL[gathered(data, start, size)])
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(size) - size, count) + step
        text = mix(piece_hash(sums, at, at + length) ^ U(1))
        parts.append({"start": np.repeat(start, count) + step, "count": np.ones(len(at), np.int64), "offset": np.repeat(offset, count) - step,
                      "key": text >> U(64 - KEY_BITS), "text": text, "row": np.repeat(row, count)})
    return {n: np.concatenate([x[:0], *(p[n] for p in parts)]) for n, x in runs.items()}


def compared_runs(data: np.ndarray, runs: dict[str, np.ndarray], found: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The runs whose anchor was ``found`` in several documents (1 or 2), in single windows where it is crowded (2)."""
    single = single_windows(data, {n: x[found == 2] for n, x in runs.items()}, length)
    return {n: np.concatenate([x[found == 1], single[n]]) for n, x in runs.items()}


def distinct_runs(data: np.ndarray, runs: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of runs by key and text, the first run of each text in that order, and its number for each run."""
    order = np.lexsort((runs["row"], runs["text"], runs["key"]))
    new = changes(data, runs["start"][order], runs["count"][order] + length - 1, runs["text"][order], runs["key"][order])
    return order, order[new], np.cumsum(new) - 1


class Suffixes:
    """Suffixes of a buffer, compared over ``length`` bytes by the hashes of their prefixes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.sums = data, length, prefix_sums(SYMBOL[data])
        padded = np.append(data, np.zeros(8, np.uint8))
        self.heads = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # the next eight bytes at each place

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        same = piece_hash(self.sums, a, a + self.length) == piece_hash(self.sums, b, b + self.length)
        low[same] = self.length
        open_ = np.flatnonzero(~same)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            x, y = a[open_], b[open_]
            equal = piece_hash(self.sums, x, x + middle) == piece_hash(self.sums, y, y + middle)
            low[open_[equal]] = middle[equal]
            high[open_[~equal]] = middle[~equal]
            open_ = open_[high[open_] - low[open_] > 1]
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before that at ``b``."""
        head, other = self.heads[a], self.heads[b]
        out, open_ = head < other, np.flatnonzero(head == other)
        a, b = a[open_], b[open_]
        same = self.agree(a, b)
        tie = same == self.length
        same[tie] = 0
        out[open_] = np.where(tie, or_equal[open_], self.data[a + same] < self.data[b + same])
        return out

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order of the suffixes ``at`` inside each group, by merging ever longer sorted runs."""
        order = np.arange(len(at))
        first = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])[:len(at)])
        size = np.diff(np.append(first, len(at)))
        start, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while True:
            live = np.flatnonzero(size > width)
            if not len(live):
                return order
            inside = live - start[live]
            mine = inside // width
            left = mine % 2 == 0
            other = (mine + np.where(left, 1, -1)) * width
            low = np.minimum(other, size[live])
            high = np.minimum(other + width, size[live])
            begin, item = low.copy(), at[order[live]]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                past = self.before(at[order[start[live[open_]] + middle]], item[open_], ~left[open_])
                low[open_[past]] = middle[past] + 1
                high[open_[~past]] = middle[~past]
            place = np.where(left, mine, mine - 1) * width + inside % width + low - begin
            order[start[live] + place] = order[live]
            width *= 2

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes have the same bytes over the full length, read from the text itself."""
        same = piece_hash(self.sums, a, a + self.length) == piece_hash(self.sums, b, b + self.length)
        for i in range(self.length):
            same[same] = self.data[a[same] + i] == self.data[b[same] + i]
        return same


def repeated_windows(length: int, key, count, offset, ids, data) -> np.ndarray:
    """A bit for each window of each run: whether it also occurs in a document with a smaller id."""
    size = count + length - 1
    start = np.cumsum(size) - size
    suffixes = Suffixes(data, length)
    text = mix(piece_hash(suffixes.sums, start, start + size) ^ count.astype(np.uint64))
    order = np.lexsort((ids, text, key))
    new = changes(data, start[order], size[order], text[order], key[order])
    one, which = order[new], np.empty(len(order), np.int64)  # the run with the smallest id of each text
    which[order] = np.cumsum(new) - 1
    different = np.concatenate([[True], np.diff(key[one]) != 0])
    among = np.diff(np.append(np.flatnonzero(different), len(one)))[np.cumsum(different) - 1]
    bits = np.zeros(len(one), np.uint64)
    open_ = np.flatnonzero(among > 1)
    if len(open_):
        run = np.repeat(open_, count[one[open_]])
        step = np.arange(len(run)) - np.repeat(np.cumsum(count[one[open_]]) - count[one[open_]], count[one[open_]])
        at = start[one[run]] + step
        # Equal windows have the same anchor at the same distance.
        group = np.cumsum(different)[run] * (length + 1) + offset[one[run]] - step
        by = np.argsort(group, kind="stable")
        by = by[suffixes.sort(at[by], group[by])]
        fresh = np.ones(len(by), bool)
        fresh[1:] = (np.diff(group[by]) != 0) | ~suffixes.equal(at[by[1:]], at[by[:-1]])
        holder = ids[one[run]]
        least = np.minimum.reduceat(holder[by], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        hit = np.zeros(len(run), np.uint64)
        hit[by] = least < holder[by]
        bits[open_] = np.add.reduceat(hit << step.astype(np.uint64), np.flatnonzero(step == 0))
    everything = (U(1) << count.astype(np.uint64)) - U(1)
    return np.where(ids > ids[one[which]], everything, bits[which])


def remove_repeated_strings(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text",
                            keep: tuple[str, ...] = (), block_bytes: int = 4 << 20, crowded: int = CROWDED) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start in an earlier one.

    Returns ``key``, the columns in ``keep``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).  ``length`` lies between 8 and 120.
    """
    if not 8 <= length <= 120:
        raise ValueError("length must lie between 8 and 120 bytes")
    keep = tuple(c for c in keep if c not in (key, "kept", "n_bytes", "n_removed", "n_spans"))  # results replace columns of their name
    blocks, buckets = in_blocks(docs.select(key, text, *keep), key, text, block_bytes)

    def number(table: pa.Table) -> int:
        return table["_block"][0].as_py() if table.num_rows else 0

    def anchors(table: pa.Table) -> pa.Table:
        runs = anchored(Block(table, key, text), length)
        order = np.lexsort((runs["text"], runs["key"]))
        keys, hashes, row = (runs[n][order] for n in ("key", "text", "row"))
        new = np.concatenate([[True], np.diff(keys) != 0])[:len(keys)]
        start = np.flatnonzero(new)
        new[1:] |= hashes[1:] != hashes[:-1]
        several = np.minimum.reduceat(row, start) != np.maximum.reduceat(row, start) if len(keys) else new
        texts_around = np.diff(np.cumsum(new)[start], append=new.sum() + 1)
        return send(number(table), keys[start], [2 * texts_around + several], KEY_BITS, buckets)

    def spread(groups: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
        """0 for an anchor in one document, 1 for one in several, 2 if it is crowded too."""
        several = (np.diff(groups, append=len(values[0])) > 1) | (np.bitwise_or.reduceat(values[0], groups) & 1 > 0)
        return np.where(several, 1 + (np.add.reduceat(values[0].astype(np.int64) >> 1, groups) > crowded), 0).astype(np.uint8)

    def shared(block: Block, answers: pa.Table) -> dict[str, np.ndarray]:
        runs, found = anchored(block, length), replies(answers, 0, buckets)
        return compared_runs(block.data, runs, found[np.unique(runs["key"], return_inverse=True)[1]] if len(found) else found, length)

    def texts(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, key, text)
        runs = shared(block, answers)
        _, one, _ = distinct_runs(block.data, runs, length)
        size = runs["count"][one] + length - 1
        return send(number(table), runs["key"][one], [runs["count"][one], runs["offset"][one], block.ids[runs["row"][one]]],
                    KEY_BITS, buckets, (gathered(block.data, runs["start"][one], size), np.cumsum(size)))

    def compare(table: pa.Table) -> pa.Table:
        keys, sizes, parts = received(table)
        count, offset, ids = (np.concatenate([unpack(p[i]) for p in parts]).astype(np.int64) for i in range(3))
        data = np.concatenate([unsqueeze(p[3]) for p in parts])
        size = count + length - 1
        start, order = np.cumsum(size) - size, np.argsort(keys, kind="stable")
        changes = np.flatnonzero(np.diff(keys[order]) != 0) + 1
        edges = np.unique(np.append(changes[np.searchsorted(changes, np.arange(0, changes[-1:].sum(), PART))], [0, len(keys)]))
        bits = np.zeros(len(keys), np.uint64)
        for part in (order[a:b] for a, b in zip(edges[:-1], edges[1:])):  # whole anchors at a time, to save memory
            bits[part] = repeated_windows(length, keys[part], count[part], offset[part], ids[part],
                                          gathered(data, start[part], size[part]))
        return reply(table, sizes, bits)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, key, text)
        runs = shared(block, answers)
        order, one, which = distinct_runs(block.data, runs, length)
        ids, start = block.ids[runs["row"]], runs["start"][order]
        everything = (U(1) << runs["count"][order].astype(np.uint64)) - U(1)
        found = replies(answers, buckets).astype(np.uint64)
        bits = np.where(ids[order] > ids[one][which], everything, found[which]) if len(order) else everything
        whole = bits == everything
        parts = [start[some] + i for i in range(length - length // 2 + 1)
                 if len(some := np.flatnonzero(~whole & (bits >> U(i) & U(1) > 0)))]
        at = np.concatenate([start[whole], *parts])
        size = np.full(len(at), length)
        size[:whole.sum()] += runs["count"][order[whole]] - 1
        gone = covered(len(block.data), at, at + size)
        ends = np.zeros(len(gone) + 1, np.int32)
        np.cumsum(gone, out=ends[1:])
        removed = np.diff(ends[block.offsets])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[edge] = gone[edge]
        total, removed = np.diff(block.offsets), removed.astype(np.int64)
        np.cumsum(begins, out=ends[1:])
        spans = np.diff(ends[block.offsets]).astype(np.int64)
        return block.result([key, *keep], kept=binaries(block.data[~gone], total - removed), n_bytes=total,
                            n_removed=removed, n_spans=spans)

    first = ask(blocks, anchors, spread)
    second = (blocks.groupBy("_block").cogroup(first.groupBy("block")).applyInArrow(texts, MESSAGE)
              .groupBy("bucket").applyInArrow(compare, REPLY).withColumn("bucket", F.col("bucket") + buckets))
    kinds = blocks.select(key, *keep).schema
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds),
                     "kept binary, n_bytes long, n_removed long, n_spans long"])
    return (blocks.groupBy("_block").cogroup(first.union(second).groupBy("block")).applyInArrow(remove, out))


def strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's byte counts before and after removing strings known from earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    done = remove_repeated_strings(docs)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
