"""The stages from documents to tokens on small made-up tables."""

import random

import pytest

import corpus_pipeline

ITEM = "which of these five rivers runs through the old town before it meets the northern sea"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Invented documents, a third of them poor, with columns that some stage also uses for its results."""
    folder, draw = str(tmp_path_factory.mktemp("tables")), random.Random(3)
    text = lambda good: " ".join("".join(draw.choices("abcdefghij", k=6)) + ("" if good else "$$$") for _ in range(40))
    rows = [(f"k{i}", i, text(i % 3 > 0), i, [i], "b", 0.5) for i in range(60)]
    rows.append(("k60", 60, f"{text(True)} {ITEM}", 60, None, None, None))
    spark.createDataFrame(rows, "kept string, doc_id long, text string, `a.b` long, _block array<long>, lang string, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_further_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    done = stage(spark, docs, tables)
    others = lambda rows: {r.doc_id: (r.kept, r["a.b"], r["_block"], r.lang, r.score) for r in rows.collect()}
    before, after = others(docs), others(done)
    assert done.columns == docs.columns and len(after) >= 40 and after.items() <= {k: before[k] for k in after}.items()


def test_documents_are_judged_without_unique_ids(spark, tables):
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name, rows: sorted(((r.doc_id or 0, r.text) for r in stages[name](spark, spark.createDataFrame(rows, "doc_id long, text string"), tables).collect()))
    a, b, c = "rain fell on the old stone", "a calm river ran past seven mills", "leaves turn red when nights grow cold"
    assert left("near copies", [(None, a), (None, a.upper()), (7, b), (7, c), (3, c), (None, c), (7, b)]) in ([(0, a), (3, c), (7, b)], [(0, a.upper()), (3, c), (7, b)])
    assert left("benchmark items", [(None, ITEM), (None, a), (5, f"{b} {ITEM}"), (5, c)]) == [(0, a), (5, c)]


def test_all_stages_together(spark, tables):
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, tables).collect()) == [i for i in range(60) if i % 3]


def test_cut_texts_keep_their_own_characters(spark, tables):
    marks, shared = f"{chr(0xFFFD)} {chr(0xE000)}1 {chr(0xE000)}0", "é" * 40  # 80 bytes, so a cut may halve a letter
    rows = [(1, f"{shared} first"), (2, f"x{shared[:-1]}è {marks}"), (3, None), (4, ""), (5, shared), (6, marks)]
    done = dict(corpus_pipeline.STAGES)["repeated strings"](spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    got = {r.doc_id: r.text for r in done.collect()}
    assert got == {1: rows[0][1], 2: f"x {marks}", 3: None, 4: "", 6: marks}  # half of the è is known from before
