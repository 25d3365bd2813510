"""Asking the whole corpus about the keys of each document, without a row per key.

Documents are dealt into blocks of some megabytes by a hash of their id.  A block sends the
sorted distinct keys it holds (hashes of words, word windows, ...) to buckets of the key
space; a bucket merges the lists of all blocks and answers each in the order of its keys.
A key that fills a third of the corpus thus arrives once per block, not once per row, and
the lists take a few bytes per key.  All rounds read the same shuffled blocks.
"""

from __future__ import annotations

import ctypes
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.hashing import BLANK, word_bounds, word_hashes

LAST = np.iinfo(np.int64).max
PIECE = 1 << 19
MESSAGE = "bucket int, block int, payload binary"
REPLY = "block int, bucket int, reply binary"


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a column ``_block``, and the number of blocks, which follows the bytes of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    return docs.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n


def give_back_memory() -> None:
    """Return freed memory to the system, which a Python worker would else keep from task to task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class Block:
    """The rows of one block in an order that every round finds again.

    ``ids`` holds the document ids, a missing one as the largest integer; ``data`` all texts
    in UTF-8 with the text of row i at ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, table: pa.Table, key: str, text: str):
        give_back_memory()
        texts = pc.fill_null(table[text].combine_chunks().cast(pa.large_binary()), b"")
        ids = pc.fill_null(table[key].combine_chunks().cast(pa.int64()), LAST).to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            values = texts.to_pylist()
            order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], values[i])))
        self.table, self.ids = table.take(pa.array(order)), ids[order]
        texts = texts.take(pa.array(order))
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Runs of rows ``[a, b)`` with about a megabyte of text, so that temporary arrays stay small."""
        a = 0
        while a < len(self.ids):
            b = max(a + 1, int(np.searchsorted(self.offsets, self.offsets[a] + PIECE, "right")) - 1)
            yield a, b
            a = b


    def words(self, lower: bool = False, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end byte of every word, and the number of the first word of each row."""
        found, first = [], [np.zeros(1, np.int64)]
        for a, b in self.pieces():
            low = self.offsets[a]
            data, offsets = self.data[low:self.offsets[b]], self.offsets[a:b + 1] - low
            start, end = word_bounds(data, offsets, blank)
            found.append((word_hashes(data, start, end, lower), start + low, end + low))
            first.append(first[-1][-1] + np.searchsorted(start, offsets[1:]))
        hashes, start, end = (np.concatenate([x[i] for x in found]) for i in range(3))
        return hashes, start, end, np.concatenate(first)

    def result(self, columns: list[str], **more: pa.Array | np.ndarray) -> pa.Table:
        """The named input columns, followed by new ones."""
        values = {c: self.table[c] for c in columns if c not in more}
        return pa.table(values | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in more.items()})


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges ``[start, end)``."""
    steps = np.zeros(size + 1, np.int8)
    if len(start):
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        apart = start[1:] > end[:-1]
        steps[start[np.concatenate([[True], apart])]] = 1
        steps[end[np.concatenate([apart, [True]])]] = -1
    return np.cumsum(steps[:size], dtype=np.int8).view(bool)


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ..`` of ranges with the given sizes, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of a buffer that begin at ``start``, one after the other; no piece is empty."""
    if not len(start):
        return data[:0]
    place = np.cumsum(size) - size
    steps = np.ones(place[-1] + size[-1], np.int64)
    steps[0] = start[0]
    steps[place[1:]] = start[1:] - start[:-1] - size[:-1] + 1
    return data[np.cumsum(steps, out=steps)]


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive pieces of a buffer as binary values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers in the narrowest width that holds them all."""
    top = int(values.max()) if len(values) else 0
    width = next(w for w in (1, 2, 4, 8) if top < 1 << (8 * w))
    raw = values.astype(f"<u{width}").tobytes()
    return bytes([width]) + (zlib.compress(raw, 1) if width == 1 else raw)


def unpack(raw: bytes) -> np.ndarray:
    body = zlib.decompress(raw[1:]) if raw[0] == 1 else raw[1:]
    return np.frombuffer(body, f"<u{raw[0]}")


def answer_bytes(values: np.ndarray) -> bytes:
    """The answers to one block, compressed: most are the same small number."""
    return zlib.compress(pack(values), 1)


def answer_values(raw: bytes) -> np.ndarray:
    return unpack(zlib.decompress(raw))


def squeeze(data: np.ndarray) -> bytes:
    """A byte buffer, compressed."""
    return np.int64(len(data)).tobytes() + pa.compress(np.ascontiguousarray(data), "zstd", asbytes=True)


def unsqueeze(raw: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(raw[8:], int(np.frombuffer(raw, np.int64, 1)[0]), "zstd"), np.uint8)


def pack_all(*parts: bytes) -> bytes:
    """Several byte strings as one."""
    return np.array([len(parts), *map(len, parts)], "<i8").tobytes() + b"".join(parts)


def unpack_all(raw: bytes) -> list[bytes]:
    n = int(np.frombuffer(raw, "<i8", 1)[0])
    ends = 8 * (n + 1) + np.cumsum(np.concatenate([[0], np.frombuffer(raw, "<i8", n, 8)]))
    return [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]


def cuts(keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Where sorted keys of ``bits`` bits pass from one bucket to the next."""
    edges = [(i << bits) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]])


def send(block: int, keys: np.ndarray, values: list[np.ndarray], bits: int, buckets: int,
         texts: tuple[np.ndarray, np.ndarray] | None = None) -> pa.Table:
    """Messages with the sorted ``keys`` of a block and some integers for each.

    ``texts`` adds a byte string for each key: a buffer and where each string ends in it.
    """
    at = cuts(keys, bits, buckets)
    full = [i for i in range(buckets) if at[i] < at[i + 1]]
    rows = [pack_all(pack(np.diff(keys[at[i]:at[i + 1]], prepend=np.uint64(0))[1:]), keys[at[i]:at[i] + 1].tobytes(),
                     *(pack(v[at[i]:at[i + 1]]) for v in values),
                     *([squeeze(texts[0][texts[1][at[i] - 1] if at[i] else 0:texts[1][at[i + 1] - 1]])] if texts else []))
            for i in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int32()),
                     "payload": pa.array(rows, pa.binary())})


def received(table: pa.Table) -> tuple[np.ndarray, list[int], list[list[bytes]]]:
    """The keys sent to a bucket, how many each block sent, and the packed values of each block."""
    give_back_memory()
    rows = [unpack_all(x.as_py()) for x in table["payload"]]
    keys = [np.cumsum(np.concatenate([np.frombuffer(r[1], np.uint64), unpack(r[0])]), dtype=np.uint64) for r in rows]
    return np.concatenate(keys), [len(k) for k in keys], [r[2:] for r in rows]


def reply(table: pa.Table, sizes: list[int], values: np.ndarray) -> pa.Table:
    """``values`` given back to the blocks that sent the keys."""
    parts = np.split(values, np.cumsum(sizes)[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "reply": pa.array([answer_bytes(x) for x in parts], pa.binary())})


def ask(blocks: DataFrame, keys_of: Callable[[pa.Table], pa.Table],
        answer: Callable[[np.ndarray, list[np.ndarray]], np.ndarray],
        summary: Callable[[np.ndarray], list[int]] | None = None) -> DataFrame:
    """Replies to the messages that ``keys_of`` makes of each block.

    ``answer(groups, values)`` gets the entries of a bucket sorted by key, where ``groups``
    marks the first entry of each key, and returns an unsigned integer for each key.
    ``summary(answers)`` adds a reply to block -1 with some figures of the bucket.
    """

    def merge(table: pa.Table) -> pa.Table:
        keys, sizes, parts = received(table)
        values = [np.concatenate([unpack(p[i]) for p in parts]) for i in range(len(parts[0]))]
        order = np.argsort(keys, kind="stable")
        first = np.concatenate([[True], np.diff(keys[order]) != 0])
        found = answer(np.flatnonzero(first), [v[order] for v in values])
        back = np.empty(len(keys), found.dtype)
        back[order] = found[np.cumsum(first) - 1]
        out = reply(table, sizes, back)
        if summary:
            raw = answer_bytes(np.array(summary(found), np.uint64))
            more = pa.table({"block": pa.array([-1], pa.int32()), "bucket": table["bucket"][:1], "reply": pa.array([raw], pa.binary())})
            out = pa.concat_tables([out, more])
        return out

    return blocks.groupBy("_block").applyInArrow(keys_of, MESSAGE).groupBy("bucket").applyInArrow(merge, REPLY)


def replies(table: pa.Table, first: int = 0, end: int = 1 << 31) -> np.ndarray:
    """What the buckets ``[first, end)`` answered one block, in the order of its keys."""
    rows = sorted((b, x) for b, x in zip(table["bucket"].to_pylist(), table["reply"].to_pylist()) if first <= b < end)
    return np.concatenate([answer_values(x) for _, x in rows]) if rows else np.zeros(0, np.uint8)
