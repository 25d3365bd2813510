"""User-function surface against built-in equivalents."""

import re

import pandas as pd
from pyspark.sql import functions as F

from tablecraft.functions.udf import apply_batches, apply_scalar, combine_by, go_through
from tablecraft.plans.retail import retail_lines


def test_apply_scalar_matches_builtin(spark, odd):
    df = retail_lines(spark, odd).select("description")
    got = apply_scalar(df, "description", str.lower, "string", "low").select(F.count_if(
        ~F.col("low").eqNullSafe(F.lower("description"))).alias("bad")).first()
    assert got.bad == 0


def test_apply_batches_expands_rows(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "s string").repartition(2)

    def split_words(pdf):
        rows = [(w, int(p)) for s, p in zip(pdf["s"], pdf["partition"]) for w in s.split(" ")]
        import pandas as pd
        return pd.DataFrame(rows, columns=["w", "partition"])

    out = apply_batches(df, split_words, "w string, partition int", with_partition=True)
    assert sorted(r.w for r in out.collect()) == ["", "a", "b", "c"]


def test_combine_by_equals_sum_count(spark, odd):
    lines = retail_lines(spark, odd).filter(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
    got = combine_by(lines, ["customer_id"], "quantity", create=lambda v: (int(v), 1),
                     add=lambda s, v: (s[0] + int(v), s[1] + 1), merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
                     result="double", finish=lambda s: s[0] / s[1], name="mean")
    want = lines.groupBy("customer_id").agg(F.avg("quantity").alias("mean"))
    a = {r.customer_id: round(r.mean, 9) for r in got.collect()}
    b = {r.customer_id: round(r.mean, 9) for r in want.collect()}
    assert a == b


def test_combine_by_global(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "v long").repartition(4)
    got = combine_by(df, [], "v", create=lambda v: v, add=lambda s, v: s + v, merge=lambda a, b: a + b,
                     result="long").first()
    assert got.result == 4950


def test_values_reach_the_function_exactly_beside_nulls(spark):
    df = spark.createDataFrame([(3,), (None,)], "v int").coalesce(1)
    assert {r.s for r in apply_scalar(df, "v", str, "string", "s").collect()} == {"3", None}


def test_combine_by_keeps_large_keys_apart_beside_nulls(spark):
    keys = [2**53, 2**53 + 1, None]
    df = spark.createDataFrame([(k, 1) for k in keys], "k long, v long").coalesce(1)
    got = combine_by(df, ["k"], "v", create=lambda v: v, add=lambda s, v: s + v, merge=lambda a, b: a + b, result="long")
    assert {r.k: r.result for r in got.collect()} == dict.fromkeys(keys, 1)


def test_more_keys_than_states_give_the_same_result(spark):
    nan = float("nan")
    rows = [(float(i % 50), i) for i in range(1000)] + [(nan, 1), (nan, 2), (None, 3), (None, 4), (0.0, 5)]
    df = spark.createDataFrame(rows, "k double, v long").repartition(6)
    total = lambda most: {str(r.k): r.s for r in combine_by(df, ["k"], "v", create=lambda v: v, add=lambda s, v: s + v, merge=lambda a, b: a + b,
                                                            result="long", name="s", most_states=most).collect()}
    want = {str(r.k): r.s for r in df.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    assert len(want) == 52 and total(7) == total(1) == total(10**6) == want


def test_groups_are_gone_through_in_order(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b", None) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, at int, x int").repartition(5)
    got = go_through(df, ["g"], ["at"], lambda: 0, lambda s, r: ((s * 3 + r["x"]) % 1009,) * 2, "long", "code").collect()
    state, want = {}, set()
    for g, at, x in rows:
        state[g] = (state.get(g, 0) * 3 + x) % 1009
        want.add((g, at, x, state[g]))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
