"""Phrase mining against plain counts over small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablecraft.llm.phrases import Summary, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f string"


def made_up() -> list[tuple]:
    """Invented texts with fixed phrases, odd signs, long runs, ties, repeats, and missing or empty values."""
    draw = random.Random(11)
    words = ["rain", "STONE", "thé", "old", "of", "the", "new-york", "a\xa0b", "x"]
    fixed = ["by the way of the", "old stone", "once upon a time", "rain rain"]
    text = lambda: "".join(f"{draw.choice(fixed + words)}{draw.choice([' ', ' ', ' ', ' ', chr(9), '  ', ', ', '. ', chr(10), '!'])}" for _ in range(60))
    rows = [(i, text(), draw.choice(["en", "en", "fr", None, ""]), "p", None) for i in range(80)]
    return rows + [(80, None, "en", None, None), (81, "", None, None, None), (82, " , ;", "en", None, None), (83, "once upon a time " * 300, "de", None, None), rows[0], rows[0]]


def plain(rows: list[tuple], longest: int, fewest: int, most: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang = "und" if lang is None else lang
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {x: a for x, a in counts.items() if a >= fewest and len(x) > 2}
    out = []
    for (lang, *words), a in frequent.items():
        if any(b == a and y[0] == lang and len(y) == len(words) + 2 and tuple(words) in (y[1:-1], y[2:]) for y, b in frequent.items()):
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= most:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.mark.parametrize("longest, fewest, most, bucket_bytes", [(5, 20, 1000, 1 << 20), (5, 3, 7, 2000), (2, 1, 10**6, 1000)])
def test_phrases_match_plain_counts(spark, longest, fewest, most, bucket_bytes):
    rows = made_up()
    got = collocations(spark.createDataFrame(rows, SCHEMA), longest, fewest, most, bucket_bytes=bucket_bytes)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, fewest, most)


def test_merged_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(5)
    keys = np.minimum(draw.zipf(1.3, 60_000), 30_000).astype(np.uint64)
    fewest, summary = 40, Summary(len(keys) // 40 + 1)
    for part in np.array_split(keys, 30):
        summary.add(part, np.ones(len(part), np.int64))
    found, counts = np.unique(keys, return_counts=True)
    assert set(found[counts >= fewest].tolist()) <= set(summary.possible(fewest).tolist())
    assert summary.taken < fewest and len(summary.keys) <= summary.room < len(found)


def test_scores_stay_exact_beyond_64_bits(spark):
    from tablecraft.llm import phrases

    big = 3 * 10**15  # made-up counts of a corpus far larger than any test table
    counts = spark.createDataFrame([("en", "a b", big), ("en", "a", big + 7), ("en", "b", big + 11), ("en", "", 9 * 10**17)], "lang string, phrase string, f long")
    original, phrases.frequent_runs = phrases.frequent_runs, lambda *_: counts
    try:
        assert phrases.collocations(counts).first().score == 1000 * big * 9 * 10**17 // ((big + 7) * (big + 11))
    finally:
        phrases.frequent_runs = original


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
