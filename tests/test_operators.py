"""Operators on small inputs with answers worked out by hand, plus bag properties."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft.operators import aggregates, ordering, sets
from tablecraft.operators.cleaning import Recipe, fill_category, fill_numeric
from tablecraft.operators.profile import pair_counts
from tablecraft.sources.tables import from_rows, number_range


def bag(spark, values, name="k"):
    return from_rows(spark, values, f"{name} long")


def values(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is not None, v))


def test_subtract_keeps_repeats_and_matches_null(spark):
    a = from_rows(spark, [2, 2, 3, 3, None, None], "k long")
    b = from_rows(spark, [2, None], "k long")
    assert values(sets.subtract_all_copies(a, b)) == [3, 3]


def test_totals_on_empty_input(spark):
    empty = bag(spark, [])
    assert aggregates.total(empty, "k").first().total is None
    assert aggregates.total(empty, "k", zero=0).first().total == 0


def test_range_leaves_out_its_end_and_distinct_drops_repeats(spark):
    assert [r.id for r in number_range(spark, -4, 4, 4).collect()] == [-4, 0]
    assert values(bag(spark, [6, None, 6, None]).distinct()) == [None, 6]


def test_collect_by_keeps_nulls_and_repeats(spark):
    a = from_rows(spark, [(1, None), (1, 3), (1, 3), (2, 1)], "k long, v long")
    got = {r.k: r.v for r in aggregates.collect_by(a, "k", "v").collect()}
    assert got == {1: [None, 3, 3], 2: [1]}


def test_recipe_overrides_and_identity(spark):
    df = from_rows(spark, [(None, None, None)], "s string, f float, i int")
    assert Recipe().apply(df).collect() == df.collect()
    out = Recipe().then(fill_category, cols=["s", "f"]).then(fill_numeric).apply(df, token="X").first()
    assert (out.s, out.f, out.i) == ("X", -1.0, 0)
    assert dict(Recipe().then(fill_numeric).apply(df).dtypes)["f"] == "float"


def test_pair_counts_has_no_limit_of_values(spark):
    df = spark.range(1001).selectExpr("id AS a", "id % 2 AS b")
    got = pair_counts(df, "a", "b")
    assert got.count() == 2002 and got.agg(F.sum("count")).first()[0] == 1001


def test_top_positions_from_written_files(spark, tmp_path):
    df = from_rows(spark, [(i % 7, i) for i in range(200)], "g long, v long").repartition(5)
    path = str(tmp_path / "sorted")
    ordering.write_sorted(df, [F.col("g").desc(), F.col("v").asc()], path)
    got = [(r.position, r.g, r.v) for r in ordering.read_with_position(spark, path).collect()]
    want = sorted(((r.g, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, g, v) for i, (g, v) in enumerate(want)]


small_ints = st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=30)


@settings(max_examples=15, deadline=None)
@given(a=small_ints, b=small_ints)
def test_bag_laws_against_counter(spark, a, b):
    da, db = from_rows(spark, a, "k long"), from_rows(spark, b, "k long")
    ca, cb = Counter(a), Counter(b)
    assert Counter(r.k for r in sets.union_all(da, db).collect()) == ca + cb
    assert Counter(r.k for r in sets.intersect(da, db).collect()) == Counter(set(a) & set(b))
    assert Counter(r.k for r in sets.subtract_all_copies(da, db).collect()) == Counter(
        {k: n for k, n in ca.items() if k not in cb})
    assert Counter(r.k for r in da.distinct().collect()) == Counter(set(a))
    counts = {r.k: r["count"] for r in aggregates.value_counts(da.repartition(3), "k").collect()}
    assert counts == dict(ca)


def test_check_arity_can_fail_fast(spark):
    import pytest
    from tablecraft.sources import text
    lines = from_rows(spark, ["a,b,c", "a,b"], "value string")
    with pytest.raises(Exception, match="field count"):
        text.check_arity(lines, 3, fail=True).collect()
    assert text.check_arity(from_rows(spark, ["a,b,c"], "value string"), 3, fail=True).count() == 0
