"""Running aggregates equal the batch answer for any batching, after stops and replays."""

import glob
import os
import re
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablecraft.plans import corpus, retail
from tablecraft.streaming import jobs, running
from tests.compare import assert_same_bag


def split_table(src, dest, name, parts):
    """Copy ``name`` into ``parts`` parquet files (a folder of arriving files)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_word_count_resumes_without_recounting(spark, odd, tmp_path):
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    files = split_table(odd, str(staged), "text_lines", 3)
    out = str(tmp_path / "state")
    for f in files[:2]:
        shutil.copy(f, incoming)
    first = jobs.stream_word_count(spark, str(incoming), out, file_glob="*.parquet", max_files_per_trigger=1)
    assert first.count() > 0
    shutil.copy(files[2], incoming)
    final = jobs.stream_word_count(spark, str(incoming), out, file_glob="*.parquet", max_files_per_trigger=1)
    assert_same_bag(final.collect(), corpus.count_words(corpus.text_lines(spark, odd)).collect())


def test_replayed_batch_is_not_double_counted(spark, odd, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    split_table(odd, str(incoming), "retail_lines", 3)
    out = tmp_path / "state"
    jobs.stream_country_revenue(spark, str(incoming), str(out), file_glob="*.parquet", max_files_per_trigger=1)
    commits = sorted((out / "checkpoint" / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    # Simulate a stop after the sink wrote the batch but before its commit was recorded.
    last.unlink()
    crc = last.parent / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()
    final = jobs.stream_country_revenue(spark, str(incoming), str(out), file_glob="*.parquet", max_files_per_trigger=1)
    attempts = list((out / "changes" / f"batch_id={last.name}").iterdir())
    assert len(attempts) == 2
    lines = retail.retail_lines(spark, odd)
    want = lines.groupBy("country").agg({"*": "count"}).collect()
    got = {r.country: r.lines for r in final.collect()}
    assert got == {r.country: r["count(1)"] for r in want}
    assert_same_bag(final.collect(), jobs.stream_country_revenue(spark, odd).collect())


def test_stream_reads_a_table_stored_as_a_folder(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/text_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    got = {r.word: r["count"] for r in jobs.stream_word_count(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()}
    want = {r.word: r["count"] for r in jobs.stream_word_count(spark, odd, out_dir=f"{tmp_path}/file").collect()}
    assert got == want and got


def test_results_read_one_snapshot_and_the_batches_after_it(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(running, "FOLD_EVERY", 4)
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for i in range(10):
        spark.createDataFrame([("a", i), (f"k{i}", 1)], "k string, v long").coalesce(1).write.mode("append").parquet(folder)
    stream = running.folder_stream(spark, folder, spark.createDataFrame([], "k string, v long").schema, max_files_per_trigger=1)
    table = running.run_running_aggregate(stream, ["k"], [F.sum("v").alias("v")], out)
    assert {r.k: r.v for r in table.collect()} == {"a": 45} | {f"k{i}": 1 for i in range(10)}
    table.explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+L? > 7", plan)
    assert len({f.rsplit("/", 2)[1] for f in table.inputFiles() if "/snapshot-" in f}) == 1


def test_orders_are_the_same_however_their_parts_arrive(spark, tmp_path):
    # Made-up orders: 1 is complete, 2 lacks a header, 3 lacks items; copies come late.
    lines = [(10, 1, 2.5), (11, 1, 4.0), (12, 2, 1.0)]
    headers = [(1, " 2023-05-04 10:00:00"), (3, "soon")]
    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
    item, header = "item_id long, order_id long, subtotal double", "order_id long, order_date string"
    arrive("order_lines", lines[:1], item)
    arrive("order_headers", headers[1:], header)
    run = lambda: {r.order_id: (str(r.ordered_at), r.items, float(r.revenue)) for r in jobs.stream_order_totals(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert run() == {}
    arrive("order_headers", headers[:1] * 2, header)
    assert run() == {1: ("2023-05-04 10:00:00", 1, 2.5)}
    arrive("order_lines", lines[::-1], item)
    assert run() == run() == {1: ("2023-05-04 10:00:00", 2, 6.5)}
    waiting = sorted(glob.glob(f"{tmp_path}/out/waiting/tablecraft/orders/*"), key=os.path.getmtime)[-1]
    assert {tuple(r) for r in spark.read.parquet(waiting).collect()} == {(2, "header"), (3, "items")}
