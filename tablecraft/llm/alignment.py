"""Aligning the tokens that two tokenizers make of the same texts.

Places where tokens of both end cut a text into groups.  To find them, every token points at
the farthest-right token of the other tokenizer that overlaps it; a token that ends together
with one of the other kind is the last of its group.  Replacing each pointer by the pointer of
its target doubles the reach of all at once, so after a few rounds every token points at the
last one of its group, which labels it.  Tokens of both kinds in one group are linked, and each
pair of token ids is rated by the number of documents in the whole corpus that hold it linked.

Tokenizers cut before a space that follows a word, so words are encoded and grouped once and
remembered.  Documents are read into chunks that hold each linked pair once; the pairs are
counted by an aggregate and joined back to the chunks.

Missing or repeated values: a missing or empty text, or one that a tokenizer changes, has no
tokens and links nothing.  Repeated rows and rows that share an id are documents of their own.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import pack, pack_all, spread, squeeze, unpack, unpack_all, unsqueeze
from tablecraft.llm.bytepairs import PATTERN
from tablecraft.sources.storage import checkpointed

SPACE = "▁"
#: A space after a word and before anything: no token reaches across its left edge.
CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Words after which a worker forgets them, to bound its memory.
REMEMBERED = 500_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For each token of both kinds, the number of the last token of the second kind in its group.

    ``a_end`` and ``b_end`` are the places where the tokens of a text end, in order; the last two are equal.
    """
    n = len(a_end)
    over_a, over_b = np.searchsorted(b_end, a_end), np.searchsorted(a_end, b_end)
    ahead = np.concatenate([n + over_a, over_b])
    final = n + np.flatnonzero(a_end[over_b] == b_end)
    ahead[final] = final
    while True:
        further = ahead[ahead]
        if (further == ahead).all():
            return ahead - n
        ahead = further


def entries(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, in order, and how often each occurs there."""
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


class Aligner:
    """Encodes words with two tokenizers, groups their tokens and remembers both.

    What is known of a word with the space before it lies at its number: ``texts`` (its groups,
    each followed by a semicolon), ``counts`` (tokens of both kinds, groups, links; all 0 for a word that a
    tokenizer changes) and, from ``first`` on, the ``pairs`` of ids that it links (the first id times the
    size of the second vocabulary, plus the second id) with how often they meet.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Byte-level vocabularies spell bytes as printable letters, the unprintable ones from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [i for i in range(256) if i not in plain]
        spelt = {chr(i): i for i in plain} | {chr(256 + i): x for i, x in enumerate(others)}
        known = {bytes(map(spelt.__getitem__, t)): i for t, i in vocabulary.items() if all(c in spelt for c in t)}
        self.a = Encoding("byte level", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.a_size = np.zeros(max(known.values()) + 1, np.int64)
        self.a_size[list(known.values())] = [*map(len, known)]
        self.b = SentencePieceProcessor(model_file=pieces)
        found = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(SPACE, " ").encode() for p in found]
        self.b_size = np.array([*map(len, self.b_bytes)])
        self.pair_range = len(self.a_size) * len(self.b_size)
        self.names = [b"%d" % i for i in range(max(len(self.a_size), len(self.b_size)))]
        self.cuttable = not any(re.search(f"[^\\s{SPACE}]{SPACE}", p) for p in found)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.texts: dict[str, bytes] = {}
        self.counts, self.first = np.zeros((0, len(COUNTS)), np.int64), np.zeros(1, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space before it."""
        return (CUT.split(text) if self.cuttable else [text]) if text else []

    def learn(self, words: list[str]) -> None:
        """Encode and group words that are not known yet."""
        b = self.b.encode(words, num_threads=1)
        same = [b"".join(map(self.b_bytes.__getitem__, x)) == b" " + w.encode() for x, w in zip(b, words)]
        a = [self.a.encode_ordinary(" " + w) if ok else [] for w, ok in zip(words, same)]
        b = [x if ok else [] for x, ok in zip(b, same)]
        n_a, n_b = (np.array([*map(len, x)]) for x in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        label = last_of_group(np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids]))
        last, group = np.unique(label, return_inverse=True)  # groups are numbered in order
        a_group, b_group = group[:len(a_ids)], group[len(a_ids):]
        ga, ia, na = entries(a_group, a_ids)
        gb, ib, nb = entries(b_group, b_ids)
        begin = np.searchsorted(gb, ga)
        size = np.searchsorted(gb, ga, "right") - begin
        left, right = np.repeat(np.arange(len(ga)), size), spread(begin, size)
        word = np.repeat(np.arange(len(words)), n_b)[last]  # of each group
        held = word[ga[left]]
        times = na[left] * nb[right]
        total = lambda at, values=None: np.bincount(at, weights=values, minlength=len(words)).astype(np.int64)
        # The ids of a group side by side: a comma follows each, but a bar the last of kind a and a semicolon that of kind b.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        mark = np.where(np.diff(side[order], append=-1) == 0, 0, 1 + side[order] % 2).tolist()
        signs = (b",", b"|", b";")
        parts = [self.names[i] + signs[m] for i, m in zip(np.concatenate([a_ids, b_ids])[order].tolist(), mark)]
        ends = np.cumsum(n_a + n_b).tolist()
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.texts.update((w, b"".join(parts[i:j])) for w, i, j in zip(words, [0, *ends], ends))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, total(word), total(held, times)], 1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(total(held))])
        self.pairs = np.concatenate([self.pairs, ia[left] * len(self.b_size) + ib[right]])
        self.times = np.concatenate([self.times, times])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and a digest of the groups for each text; row, pair of ids and number of meetings for all it links."""
        found = [self.words(t) for t in texts]
        if len(self.number) > REMEMBERED:
            self.forget()
        if new := set().union(*found).difference(self.number):
            self.learn(list(new))
        row = np.repeat(np.arange(len(texts)), [*map(len, found)])
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(found)), np.int64, len(row))
        whole = np.bincount(row[self.counts[at, 0] == 0], minlength=len(texts)) == 0  # a changed word leaves a text without tokens
        row, at = row[whole[row]], at[whole[row]]
        counts = np.stack([np.bincount(row, weights=c, minlength=len(texts)) for c in self.counts[at].T], 1).astype(np.int64)
        digests = [hashlib.sha256(b"".join(map(self.texts.__getitem__, w))[:-1]).hexdigest() if ok and w else "" for ok, w in zip(whole, found)]
        size = self.first[at + 1] - self.first[at]
        link, owner = spread(self.first[at], size), np.repeat(row, size)
        both = owner * self.pair_range + self.pairs[link]
        order = np.argsort(both)
        both = both[order]
        start = np.flatnonzero(np.concatenate([[True], np.diff(both) != 0])[:len(both)])
        times = np.add.reduceat(self.times[link[order]], start) if len(start) else link
        return counts, digests, *np.divmod(both[start], self.pair_range), times


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
                 chunk_bytes: int = 8 << 20) -> DataFrame:
    """Describe how the tokens of two tokenizers match in each text.

    ``byte_level`` is the path of a byte-level tokenizer file (kind a), ``pieces`` that of a
    sentence-piece model, which puts a space before a text (kind b); a text is given to the
    first with that space.  Every executor must be able to read both.  Returns ``key``, the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links between them, ``n_best`` (links whose
    pair is found linked in as many documents as any pair of its first id), ``count_sum`` (those numbers of
    documents, over all links) and ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``.
    """
    described = f"id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string"

    def chunk(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, counts, digests, sizes, pairs, times = zip(*parts)
        pair, which, held = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        documents = pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), *map(pa.array, np.concatenate(counts).T), pa.array(sum(digests, []), pa.string())], ["id", *COUNTS, "groups_sha256"])
        links = pack_all(pack(np.concatenate(sizes)), squeeze(np.frombuffer(pack(which), np.uint8)), pack(np.concatenate(times)))
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([pa.array([number]), whole(documents), pa.array([links], pa.binary()), whole(pa.array(pair)),
                                           whole(pa.array(held))], ["chunk", "documents", "links", "pair", "held"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, parts, size, number = aligner(byte_level, pieces), [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                texts = [t or "" for t in part["text"].to_pylist()]
                counts, digests, row, pair, times = tool.align(texts)
                parts.append((part["id"], counts, digests, np.bincount(row, minlength=len(texts)), pair, times))
                size += sum(map(len, texts))
                if size >= chunk_bytes:
                    yield chunk(number, parts)
                    parts, size, number = [], 0, number + 1
        if parts:
            yield chunk(number, parts)

    def rate(table: pa.Table, answers: pa.Table) -> pa.Table:
        documents = table["documents"].combine_chunks().flatten()
        size, which, met = unpack_all(table["links"][0].as_py())
        size, which, met = unpack(size), unpack(unsqueeze(which).tobytes()), unpack(met).astype(np.int64)
        order = np.argsort(answers["pair"].to_numpy())
        held, best = answers["held"].to_numpy()[order], answers["best"].to_numpy()[order]
        row = np.repeat(np.arange(len(size)), size)
        total = lambda values: pa.array(np.bincount(row, weights=values, minlength=len(size)).astype(np.int64))
        return pa.table({key: documents.field("id"), **{c: documents.field(c) for c in COUNTS},
                         "n_best": total(met * best[which]), "count_sum": total(met * held[which]), "groups_sha256": documents.field("groups_sha256")})

    second_ids = len(aligner(byte_level, pieces).b_size)
    read = checkpointed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        chunks, f"chunk long, documents array<struct<{described.replace(' long', ':long').replace(' string', ':string')}>>, "
                "links binary, pair array<long>, held array<long>"))
    found = read.select(F.col("chunk").alias("asked"), F.explode(F.arrays_zip("pair", "held")).alias("x")).select("asked", "x.pair", "x.held")
    counted = found.groupBy("pair").agg(F.sum("held").alias("held")).withColumn("a", F.expr(f"pair div {second_ids}"))
    most = F.broadcast(counted.groupBy("a").agg(F.max("held").alias("most")))  # a row for each id of the first vocabulary at most
    rated = counted.join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))
    answers = found.select("asked", "pair").join(rated, "pair")
    out = f"`{key}` long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string"
    return (read.select("chunk", "documents", "links").groupBy("chunk").cogroup(answers.groupBy("asked"))
            .applyInArrow(rate, out))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How byte-level tokens and sentence pieces match in every document."""
    docs, folder = spark.read.parquet(os.path.join(tables, "documents.parquet")), os.environ["TOKENIZER_DIR"]
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
