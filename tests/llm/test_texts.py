"""Archives, tokens, quality, test items and language scores on small made-up rows."""

import io
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecraft.llm import bytepairs, ngrams, outliers, quality, tiling, tokenfiles, warc

DOCS = "doc_id long, text string, lang string, source string, score string, ids string"


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(5, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (None, "u", "<p>é</p>"), (7, "u", "z" * 300000)]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(paths).collect()}
    assert got == {2: ("response", None, 9), 5: ("revisit", 2, 9), None: ("revisit", 2, 9), 8: ("response", None, 0),
                   9: ("revisit", 8, 0), 7: ("response", None, 300000)}


def test_damaged_archives_are_reported():
    whole = warc.record_bytes({"WARC-Type": "response", "WARC-Payload-Digest": "sha1:" + warc.payload_digest(b"b")}, b"a\r\n\r\nb")
    assert warc.payload_of(next(warc.read_records(io.BytesIO(whole)))) == b"b"
    wrong = warc.record_bytes({"WARC-Type": "response", "WARC-Payload-Digest": "sha1:" + warc.payload_digest(b"b")}, b"a\r\n\r\nc")
    for data in (whole[:-9], wrong):  # made-up damage: cut short, and another payload
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(data)))


def test_byte_pairs_equal_tiktoken_and_survive_edits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    words = bytepairs.read_vocabulary(path)
    known = tiktoken.Encoding("own", pat_str=bytepairs.PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    texts = [None, "", "It's  über\n\n 12,5 €!", "a" * 3000, " \t x", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, None, None, None, "old") for i, t in enumerate(texts)], DOCS)
    for row in bytepairs.encode_texts(docs, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    draw = random.Random(4)
    for _ in range(40):
        piece = bytepairs.Encoding(words, bytes(draw.choices(b"thenrabcxyz", k=200)))
        a = draw.randrange(200)
        piece.replace(a, min(200, a + 3), b"qui")
        assert piece.last == bytepairs.Encoding(words, piece.data).last


def test_key_index_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(-10**12, 10**12, 5000))
    index = tokenfiles.KeyIndex.build(keys)
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 10**14) < 0).all()


def test_token_files_follow_document_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(3, "b c."), (1, None), (None, "x"), (3, "b c."), (2, "É\x1cé")], "doc_id long, text string")
    got = [tuple(r) for r in tokenfiles.read_tokens(tokenfiles.write_tokens(docs, str(tmp_path), path)).orderBy("start").collect()]
    assert [r[0] for r in got] == [1, 2, 3, 3, 2**63 - 1] and got[0][1:3] == (0, 1)
    assert all(b[1] == a[1] + a[2] for a, b in zip(got, got[1:])) and got[2][3] == got[3][3]


def test_words_are_encoded_once_in_any_case_and_with_any_sign(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, known = tokenfiles.WordEncoder(path), Tokenizer.from_file(path)
    known.encode_special_tokens = True
    expected = lambda texts: [np.array(known.encode(t or "", add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    texts = ["Été rain, RAIN! Rain... rain's", None, "été? (Rain) rain;"]
    assert encoder.encode(pa.array(texts)) == expected(texts)
    assert {w for w in encoder.known if "rain" in w.lower() or "t" in w} == {"rain", "(rain", "été"}
    # Random characters, made up to meet in unusual ways: marks that join letters, odd white space, other scripts.
    draw, signs = random.Random(8), [*"aJsStTÉéßµ'’.,!< \n\0\x1c\x85\xa0²Σ漢", "\u0301", "\u030c", "\u0338", "İ", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]
    monkeypatch.setattr(tokenfiles, "PART_BYTES", 5000)
    monkeypatch.setattr(tokenfiles, "REMEMBERED", 500)
    assert encoder.encode(pa.array(texts)) == expected(texts)


def test_reordered_items_are_found(spark):
    parts = ["one two three four five six", "red green blue black white grey", "oak elm ash fir yew pine"]
    items = spark.createDataFrame([(1, ". ".join(parts)), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{parts[2]} x {parts[0].upper()}! y {parts[1]}"), (2, parts[0]), (3, None), (None, "z")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_tiles, r.covered) for r in tiling.contained_items(docs, items).collect()] == [(1, 1, 3, 18)]


def test_quality_is_learned_from_pairs(spark):
    draw = random.Random(2)
    text = lambda good: " ".join(draw.choice(["calm", "rain", "fell", "on", "old", "stone"]) + ("" if good else "$$$") for _ in range(30))
    rows = [(i, text(i % 3 > 0), None, None, "old", None) for i in range(90)] + [(None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train(docs, labels))
    assert all((r.score >= quality.GOOD) == (r.doc_id % 3 > 0) for r in scored.where("doc_id >= 60").collect())
    assert quality.best_share(scored, 0.5).count() >= 45


def test_unusual_texts_are_rejected(spark):
    draw = random.Random(6)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(80))
    rows = [(i, text(), "en", None, None, None) for i in range(100)] + [(100, text().replace(" ", "$$ "), "en", None, None, None), (101, None, None, None, None, None)]
    got = {r.doc_id: r for r in outliers.judge_texts(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].kept for i in range(100)) and not got[100].kept and not got[100].base_failed and got[101].base_failed


def test_texts_of_small_groups_are_judged_by_wider_ones(spark):
    draw = random.Random(7)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(80))
    odd = lambda: text().replace(" ", "$$ ")
    rows = [(i, text(), "en", f"site{i % 10}", None, None) for i in range(100)] + [(i, text(), "fr", "site0", None, None) for i in range(100, 103)]
    rows += [(103, odd(), "en", "site3", None, None), (104, odd(), "fr", "site0", None, None), (105, odd(), None, None, None, None)]
    got = {r.doc_id: r for r in outliers.judge_texts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows) and all(r.distance is not None for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {103, 104, 105}


def test_distances_change_smoothly_with_the_size_of_a_group(spark):
    draw = random.Random(12)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(80))
    rows = [(i, text("abcdefghij"), "en", "a") for i in range(200)] + [(i, text("abcdefgHIJ"), "en", "b") for i in range(200, 242)]
    docs = spark.createDataFrame([(i, t, lang, source, "old", 1.0) for i, t, lang, source in rows], "doc_id long, text string, lang string, source string, kept string, `a.b` double")
    def distance(size: int) -> float:
        done = outliers.judge_texts(docs.where(F.col("doc_id") < 200 + size), keep=("doc_id", "kept", "a.b"))
        assert done.columns == ["doc_id", "a.b", *outliers.RESULTS]
        return done.where("doc_id = 205").first().distance
    few, some, more = map(distance, (38, 40, 42))
    assert abs(some - few) < 0.35 * some and abs(more - some) < 0.35 * some


def test_language_scores_prefer_known_pairs(spark):
    rows = [(i, "the rain fell on stone", False) for i in range(30)] + [(31, "The RAIN fell", True), (32, "fell the rain", True), (33, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = {r.doc_id: r for r in ngrams.score_texts(docs, "held").collect()}
    assert got[31].n_known == 4 and got[33].n_tokens == 1 and got[0].train_tokens == 181
    assert got[31].score > got[32].score and abs(got[31].base_score - got[32].base_score) < 1e-9


def plain_scores(texts: list[tuple[str | None, bool]]) -> list[tuple]:
    """Base and mixture scores by counting in dictionaries; weights are learned from unrounded estimates."""
    runs = [["<end>", "<end>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "<end>"] for t, _ in texts]
    one, two, three, after = Counter(), Counter(), Counter(), Counter()
    for run, (_, held) in zip(runs, texts):
        for i in range(2, len(run) * (not held)):
            one[run[i]] += 1
            two[*run[i - 1:i + 1]] += 1
            three[*run[i - 2:i + 1]] += 1
            after[*run[i - 2:i]] += 1
    total, distinct, learned = one.total(), len(one), {}

    def estimates(run, i, less):
        share = lambda part, whole: (part - less) / max(whole - less, 1)
        before, context = one[run[i - 1]], after[*run[i - 2:i]]
        given = [1 / (distinct + 1), share(one[run[i]], total), share(two[*run[i - 1:i + 1]], before), share(three[*run[i - 2:i + 1]], context)]
        return ("two", context.bit_length()) if context > 1 else ("one", max(before, 1).bit_length()), np.array(given)

    for run, (_, held) in zip(runs, texts):
        for i in range(2, len(run) * (not held)):
            where, given = estimates(run, i, 1)
            learned.setdefault(where, []).append(given)
    def fit(given):
        weights = np.full(4, 1 / 4)
        for _ in range(60):
            parts = np.array(given) * weights
            weights = np.maximum((parts / parts.sum(1, keepdims=True)).mean(0), 1e-9)
        return weights / weights.sum()
    everything = fit([g for many in learned.values() for g in many])
    weights = {where: fit(given) for where, given in learned.items()}
    out = []
    for run in runs:
        found = [estimates(run, i, 0) for i in range(2, len(run))]
        out.append((len(found), sum(one[w] > 0 for w in run[2:]), total, sum(np.log10((one[w] + 1) / (total + distinct + 1)) for w in run[2:]),
                    sum(np.log10(weights.get(where, everything) @ given) for where, given in found)))
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_language_scores_match_plain_counts(spark, block_bytes):
    draw = random.Random(2)
    word = lambda: draw.choice(["rain", "Stone", "é", "of", "the", "mill", "river", "leaf"])
    texts = [(" ".join(word() for _ in range(draw.randint(1, 40))), i % 7 == 2) for i in range(150)]
    texts += [(None, False), ("", True), ("unseen words only", True), texts[5], texts[5], ("of the mill " * 2000, False)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    got = sorted(ngrams.score_texts(docs, "held", block_bytes=block_bytes).collect())
    for row, want in zip(got, plain_scores(texts), strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == want[:3]
        assert row.base_score == pytest.approx(want[3]) and row.score == pytest.approx(want[4], rel=0.05)


def test_texts_that_occur_twice_score_higher(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts + texts[:30])], "doc_id long, text string, held boolean")
    got = {r.doc_id: r.score for r in ngrams.score_texts(docs, "held").collect()}
    assert min(got[i] for i in range(30)) > max(got[i] for i in range(30, 300))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    ids = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality.score_quality(docs, quality.train(docs, labels)).count() == 0
    assert tiling.contained_items(docs, items).count() == 0
    assert outliers.judge_texts(docs).count() == 0
    assert ngrams.score_texts(docs.withColumn("held", F.lit(True)), "held").count() == 0
    assert tokenfiles.read_tokens(tokenfiles.write_tokens(docs, str(tmp_path), ids)).count() == 0
