"""Samples that depend on the rows alone, and exact ones of any size."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.ordering import sort_with_position
from tablecraft.sources.storage import current_output, outdated_runs, replaces_output


def test_positions_come_from_one_sort(spark):
    rows = [(random.Random(i).randint(0, 99), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "x int, i int").repartition(5)
    got = [tuple(r) for r in sort_with_position(df, [F.col("x").desc(), F.col("i")]).collect()]
    assert got == [(n + 1, x, i) for n, (x, i) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert sort_with_position(df.limit(0), [F.col("x")]).count() == 0


def test_outdated_runs_leave_the_latest_and_those_being_read(spark, tmp_path):
    @replaces_output
    def job(spark, tables, out):
        spark.range(3).write.parquet(out)
        return out

    folder = str(tmp_path)
    assert outdated_runs(spark, folder, keep=1, hours=0) == []
    runs = [job(spark, None, folder) for _ in range(4)]
    assert outdated_runs(spark, folder, keep=2, hours=0) == runs[:2]
    assert outdated_runs(spark, folder, keep=1, hours=1) == [] and current_output(spark, folder) == runs[-1]
    with pytest.raises(ValueError):
        outdated_runs(spark, folder, keep=0)
