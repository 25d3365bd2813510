"""Repeated passages, strings and near copies against plain searches over small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tablecraft.llm import passages, suffixes
from tablecraft.llm.blocks import Block
from tablecraft.llm.fingerprints import near_copies, one_of_each_group, postings
from tablecraft.llm.passages import remove_repeated_passages
from tablecraft.llm.suffixes import remove_repeated_strings

LAST = 2**63 - 1
SCHEMA = "doc_id long, text string, kept string, _block string"


def made_up(seed: int = 3) -> list[tuple]:
    """Invented texts: shared passages, copies, ties, a repeated row, missing and empty ones."""
    draw = random.Random(seed)
    words = lambda n: [draw.choice(["thé", "of", "and", "rain", "stone", "river", "a", "leaf"]) for _ in range(n)]
    shared = [" ".join(words(12)) for _ in range(4)]
    rows = [(i, " ".join([*words(draw.randint(0, 9)), draw.choice(shared), *words(5), draw.choice(shared)]), "x", "y") for i in range(60)]
    rows += [(60, rows[3][1], None, None), (61, None, None, None), (62, "", "", ""), (None, rows[5][1], "n", None),
             (None, shared[0], None, None), rows[7], (63, "a" * 500, None, None), (64, "of " * 400, None, None)]
    return rows


def in_order(rows):
    return sorted((r[0] if r[0] is not None else LAST, r[1] or "") for r in rows)


def without_windows(units: dict, length: int, earlier) -> list:
    first = {}
    for i, (key, seq) in enumerate(units):
        for a in range(len(seq) - length + 1):
            first.setdefault(tuple(seq[a:a + length]), (key, a))
    out = []
    for key, seq in units:
        gone = set()
        for a in range(len(seq) - length + 1):
            if earlier(first[tuple(seq[a:a + length])], (key, a)):
                gone.update(range(a, a + length))
        out.append((key, len(seq), len(gone), [x for i, x in enumerate(seq) if i not in gone]))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_passages_match_a_plain_search(spark, block_bytes):
    rows = made_up()
    units = [(k, re.findall(r"[^\x20\x09-\x0D]+", t)) for k, t in in_order(rows)]
    want = sorted((k, n, m, " ".join(x).encode()) for k, n, m, x in without_windows(units, 6, lambda a, b: a < b))
    done = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=6, keep=("kept",), block_bytes=block_bytes)
    got = sorted((LAST if r[0] is None else r[0], r.n_words, r.n_removed, bytes(r.kept)) for r in done.collect())
    assert got == want


def test_different_passages_with_equal_hashes_stay(spark, monkeypatch):
    def collide(block, window):  # all edges look alike, as if every hash collided
        *places, keys = edges_of(block, window)
        return *places, np.ones_like(keys)
    edges_of = passages.edges_of
    texts = ["rain fell on the old stone", "a calm river ran past mills", "so rain fell on the old stone", "leaves turn red when nights grow"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(passages, "edges_of", collide)
    got = {r.doc_id: bytes(r.kept).decode() for r in passages.remove_repeated_passages(docs, window=6).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "so", 3: texts[3]}


@pytest.mark.parametrize("block_bytes, options", [(1 << 20, {}), (900, {}), (1 << 20, {"crowded": 2}), (900, {"crowded": 2}), (900, {"crowded": 0})])
def test_strings_match_a_plain_search(spark, block_bytes, options):
    rows = made_up(5)
    units = [(k, t.encode()) for k, t in in_order(rows)]
    want = sorted((k, n, m, bytes(x)) for k, n, m, x in without_windows(units, 20, lambda a, b: a[0] < b[0]))
    done = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length=20, block_bytes=block_bytes, **options)
    got = sorted((LAST if r[0] is None else r[0], r.n_bytes, r.n_removed, bytes(r.kept)) for r in done.collect())
    assert got == want


def test_texts_around_a_crowded_anchor_get_different_keys():
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghij", k=30))
    texts = [f"{word()} you have read and agree to the terms of this site {word()}" for _ in range(300)]
    block = Block(pa.table({"id": range(300), "text": texts}), "id", "text")
    runs = suffixes.anchored(block, 50)
    most = lambda r: np.unique(np.unique(np.stack([r["key"], r["text"]]), axis=1)[0], return_counts=True)[1].max()
    single = suffixes.compared_runs(block.data, runs, np.full(len(runs["key"]), 2), 50)
    assert most(runs) > 100 and most(single) == 1 and single["count"].sum() == runs["count"].sum()


def test_different_strings_with_equal_hashes_stay(monkeypatch):
    monkeypatch.setattr(suffixes, "mix", np.zeros_like)
    data = np.frombuffer(b"a river and a stone." b"a river and a leaf.." b"a river and a stone.", np.uint8)
    one = np.ones(3, np.int64)
    assert suffixes.repeated_windows(20, one.astype(np.uint64), one, 0 * one, np.arange(3), data).tolist() == [0, 0, 1]


@pytest.mark.parametrize("crowded", [4096, 1])
def test_near_copies_match_all_pairs(spark, crowded):
    rows = [r for r in made_up(8) if r[0] is not None]
    def mark(text):
        w = (text or "").encode().lower().split()
        runs = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    marks = sorted({(r[0], mark(r[1])) for r in rows})
    group = {k: k for k, _ in marks}
    for _ in marks:
        for a, x in marks:
            for b, y in marks:
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.mark % 2**64, r.component) for r in near_copies(docs, crowded=crowded).collect()}
    assert got == {(k, m, group[k]) for k, m in marks}
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("crowded", [10**6, 2])
def test_close_fingerprints_share_a_posting(spark, crowded):
    draw = random.Random(1)
    start = draw.getrandbits(63)
    marks = sorted({start ^ sum({1 << draw.randrange(63) for _ in range(draw.randint(0, 3))}) for _ in range(300)})
    listed = {}
    for r in postings(spark.createDataFrame([(m,) for m in marks], "mark long"), crowded).collect():
        listed.setdefault(r.mark, set()).add(r.posting)
    assert all(listed[a] & listed[b] for a in marks for b in marks if (a ^ b).bit_count() <= 3)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for done in (remove_repeated_passages(none), remove_repeated_strings(none), near_copies(none)):
        assert done.count() == 0
