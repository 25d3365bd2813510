"""Grouping by overlapping shingle sets against all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from tablecraft.llm import overlaps
from tablecraft.llm.hashing import U, mix

SCHEMA = "doc_id long, text string, component string, band string"


def made_up(seed: int = 2) -> list[tuple]:
    """Invented texts: exact and near copies of a few originals, chains, short texts, repeats, and missing or empty ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdéfgh", k=4))
    text = lambda n: [word() for _ in range(n)]
    texts = [" ".join(text(draw.randint(1, 90))) for _ in range(40)]
    for size in (30, 120, 400):
        original = text(size)
        for _ in range(40):
            copy = original[:]
            for _ in range(draw.randint(0, max(2, size // 18))):
                copy[draw.randrange(size)] = word()
            texts.append(draw.choice([" ", "  ", "\n"]).join(copy))
        chain = original[:]
        for _ in range(12):  # each is close to the one before only
            chain = chain[max(1, size // 14):] + text(max(1, size // 14))
            texts.append(" ".join(chain))
    texts += ["A b", "a B", "a", "A", "", None, " \n", texts[50].upper().replace("É", "é"), "x y z " * 500, "y z x " * 500]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows + [rows[3], (None, texts[45], None, None), (None, None, None, None), (7, "shared id", None, None), (None, "only here", None, None)]


def plain(rows: list[tuple], words: int = 3) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, *_), g in zip(rows, group):
        least[g] = min(least.get(g, np.inf), np.inf if key is None else key)
    return [(r[0], len(s), None if least[g] == np.inf else least[g]) for r, s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("crowded", [4096, 6])
def test_groups_match_all_pairs(spark, crowded):
    rows = made_up()
    in_order = lambda found: sorted(found, key=lambda r: [(x is None, x) for x in r])
    got = overlaps.overlapping_documents(spark.createDataFrame(rows, SCHEMA), crowded=crowded)
    assert in_order(map(tuple, got.collect())) == in_order(plain(rows))


@pytest.mark.parametrize("size", [3, 20, 200, 1000, 5000])
def test_sketches_never_part_linked_sets(size):
    draw, rows = np.random.default_rng(size), 300
    apart = int(0.15 * size / 0.925) // 2  # of each set, at a similarity of 0.85 or just above
    n = np.full(2 * rows, size)
    sets = []
    for _ in range(rows):
        values = mix(draw.integers(0, 1 << 63, size + apart, dtype=np.uint64) + U(1))
        sets += [values[:size], values[apart:]]
    sketch = overlaps.odd_sketches(np.concatenate(sets), np.repeat(np.arange(2 * rows), size), 2 * rows)
    sketch = np.ascontiguousarray(sketch).view(np.uint64)
    even = np.arange(0, 2 * rows, 2)
    assert overlaps.maybe_linked(sketch, n, even, even + 1, 85).all()
    assert size < 200 or not overlaps.maybe_linked(sketch, n, even[1:], even[:-1], 85).any()


def test_no_documents(spark):
    assert overlaps.overlapping_documents(spark.createDataFrame([], SCHEMA)).count() == 0
