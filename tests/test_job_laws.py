"""Jobs whose results have bounds or laws rather than one exact answer, checked by brute force."""

import math
import os
from collections import Counter
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from tablecraft.plans import classifier, corpus, passengers, people, retail
from tablecraft.sources.storage import current_output


def frame(tables, name):
    return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))


def parse_price(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", ".")
    try:
        return Decimal(t).quantize(Decimal("0.01")) if t else None
    except InvalidOperation:
        return None


def within_rank(sorted_vals, value, p, eps):
    n = len(sorted_vals)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - p * n) <= eps * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_unit_price_quantiles_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    prices = sorted(p for p in map(parse_price, frame(tables, "retail_lines")["unit_price"]) if p is not None)
    rows = retail.unit_price_quantiles(spark, tables).collect()
    assert [r.p for r in rows] == [0.25, 0.5, 0.75, 0.9]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        assert within_rank(prices, r.value, r.p, 0.01)


def test_approx_distinct_bound(spark, odd):
    raw = frame(odd, "retail_lines")
    for r in retail.approx_distinct_counts(spark, odd).collect():
        exact = raw[r.column].dropna().nunique()
        assert abs(r.approx_distinct - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_sample_fraction_bounds_and_repeatable(spark, sf001):
    raw = frame(sf001, "retail_lines")
    n = len(raw)
    s1 = retail.retail_sample_fraction(spark, sf001)
    rows = s1.collect()
    assert abs(len(rows) - 0.7 * n) <= 4 * math.sqrt(0.7 * n) + 1
    hot = raw["stock_code"].value_counts().index[0]
    share_in = (raw["stock_code"] == hot).mean()
    share_out = sum(r.stock_code == hot for r in rows) / len(rows)
    assert abs(share_in - share_out) <= 0.02
    assert Counter(map(tuple, rows)) == Counter(map(tuple, retail.retail_sample_fraction(spark, sf001).collect()))


def test_repair_writes_typed_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "repair")
    typed = retail.repair_retail_schema(spark, odd, out)
    out = current_output(spark, str(out))
    raw = frame(odd, "retail_lines")
    assert typed.count() == len(raw)
    assert dict(typed.dtypes)["unit_price"] == "decimal(18,2)"
    bad = spark.read.parquet(out).filter("status = 'quarantined'").collect()
    want = sum(1 for t in raw["unit_price"] if t is not None and t.strip(" ") and parse_price(t) is None)
    assert len(bad) == want
    assert all(r.raw_unit_price and r.unit_price is None for r in bad)


def test_repair_keeps_a_readable_quarantine_when_all_prices_read(spark, tmp_path):
    lines = spark.createDataFrame([("1", "A", None, 1, None, p, None, "X") for p in ("2,50", "", None)], retail.RETAIL_SCHEMA)
    lines.write.parquet(f"{tmp_path}/retail_lines.parquet")
    typed = retail.repair_retail_schema(spark, str(tmp_path), f"{tmp_path}/out")
    assert typed.count() == 3
    assert spark.read.parquet(f"{current_output(spark, f'{tmp_path}/out')}/status=quarantined").count() == 0


def test_validation_report_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    report = {r.column: r for r in retail.retail_validation_report(spark, odd, out).collect()}
    out = current_output(spark, str(out))
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() >= max(report["unit_price"].unreadable, report["invoice_date"].unreadable)


def test_customers_by_spend_file_order(spark, sf001, tmp_path):
    out = str(tmp_path / "spend")
    rows = retail.customers_by_spend(spark, sf001, out).collect()
    out = current_output(spark, str(out))
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    in_file_order = pd.concat([pd.read_parquet(os.path.join(out, f)) for f in files])
    by_pos = sorted(rows, key=lambda r: r.position)
    assert [r.customer_id for r in by_pos] == list(in_file_order["customer_id"])
    assert [r.position for r in by_pos] == list(range(1, len(rows) + 1))


def split_people(tables):
    feed = frame(tables, "people_feed")
    lines = [line for line in feed["line"] if line != people.PEOPLE_HEADER and line.strip() != ""]
    return [(line.split(",") + [None] * 8)[:8] for line in lines]


def to_num(text, kind):
    try:
        return kind(text.strip()) if text is not None and text.strip() else None
    except ValueError:
        return None


def test_clean_people_round_trip(spark, odd, tmp_path):
    got = people.clean_people(spark, odd, str(tmp_path / "clean")).collect()
    want = []
    for f in split_people(odd):
        name = " ".join(w[:1].upper() + w[1:].lower() for w in f[1].strip(" ").split(" ")) if f[1] is not None else None
        city = f[5].strip(" ").upper().replace("ı", "I") if f[5] is not None else None
        want.append((to_num(f[0], int), name, to_num(f[2], int), f[3] if f[3] else "U", f[4],
                     city if city else "BİLİNMİYOR", to_num(f[6], float), f[7]))
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_people_string_ops_brute_force(spark, odd):
    got = Counter(tuple(r) for r in people.people_string_ops(spark, odd).collect())
    want = Counter()
    for f in split_people(odd):
        isim, meslek, sehir, mal = [x if x else None for x in (f[1], f[4], f[5], f[7])]
        income = to_num(f[6], float)
        want[(to_num(f[0], int),
              f"{meslek}-{sehir}" if meslek is not None and sehir is not None else None,
              None if income is None else f"{round(Decimal(repr(income)), 2):,.2f}",
              meslek.lower() if meslek else None,
              " ".join(w[:1].upper() + w[1:].lower() for w in isim.split(" ")) if isim else None,
              len(sehir) if sehir else None,
              sehir.lstrip(" ") if sehir else None, sehir.rstrip(" ") if sehir else None,
              sehir.strip(" ") if sehir else None, sehir.replace("Ist", "İST") if sehir else None,
              mal.split("|")[0] if mal else None)] += 1
    assert got == want


def test_word_laws(spark, odd):
    lines = frame(odd, "text_lines")["value"]
    counts = {r.word: r["count"] for r in corpus.word_counts(spark, odd).collect()}
    stripped = [v[:-1] if v.endswith("\r") else v for v in lines]
    assert sum(counts.values()) == sum(v.count(" ") for v in stripped) + len(lines)
    chars = corpus.character_counts(spark, odd).collect()
    assert sum(r["count"] for r in chars) == sum(len(v) for v in lines)
    top = corpus.top_words(spark, odd).collect()
    assert all(counts[r.word] == r["count"] for r in top)


def test_numeric_summary_bounds(spark, odd):
    raw = frame(odd, "passenger_train")
    for r in passengers.numeric_summary(spark, odd).collect():
        vals = sorted(float(v) for v in raw[r.column].dropna())
        assert r["count"] == len(vals) and r.min == vals[0] and r.max == vals[-1]
        assert math.isclose(r.mean, sum(vals) / len(vals), rel_tol=1e-9)
        assert math.isclose(r.stddev, pd.Series(vals).std(), rel_tol=1e-9)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank(vals, v, p, 0.01)


def test_fill_median_age_bound(spark, odd):
    train = frame(odd, "passenger_train")
    ages = sorted(train["age"].dropna())
    n = len(ages)
    lo, hi = int(ages[int(0.49 * n) - 1]), int(ages[min(n - 1, int(math.ceil(0.51 * n)) - 1)])
    test = frame(odd, "passenger_test")
    rows = passengers.fill_median_age(spark, odd).collect()
    assert len(rows) == len(train) + len(test)
    raw_ages = Counter(list(train["age"].dropna()) + list(test["age"].dropna()))
    got = Counter(r.age for r in rows)
    filled = got - raw_ages
    assert len(filled) == 1
    m = next(iter(filled))
    assert lo <= m <= hi and m == int(m)
    assert filled[m] == train["age"].isna().sum() + test["age"].isna().sum()


def test_column_roles(spark, odd):
    roles = {r.column: (r.spark_type, r.role, r.categorical) for r in passengers.passenger_column_roles(spark, odd).collect()}
    assert roles["age"] == ("double", "numeric", False)
    assert roles["spa"] == ("float", "numeric", False)
    assert roles["vip"] == ("boolean", "boolean", True)
    assert roles["name"] == ("string", "text", True)


def test_index_categories_brute_force(spark, odd):
    train = frame(odd, "passenger_train")
    got = classifier.index_categories(spark, odd).collect()
    for col in ("home_planet", "destination"):
        counts = train[col].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        index = {v: float(i) for i, v in enumerate(order)}
        test = frame(odd, "passenger_test")
        values = list(train[col]) + list(test[col])
        want = Counter(index.get(v, float(len(order))) if isinstance(v, str) else float(len(order)) for v in values)
        assert Counter(getattr(r, col + "_index") for r in got) == want


def test_one_hot_and_hashing_laws(spark, odd):
    k = frame(odd, "passenger_train")["home_planet"].dropna().nunique()
    for r in classifier.one_hot_categories(spark, odd).collect():
        assert len(r.home_planet_onehot) == k + 1 and sum(r.home_planet_onehot) == 1.0
    raw = frame(odd, "passenger_train")
    rows = classifier.hash_boolean_features(spark, odd).collect()
    slots = {}
    for r, (_, src) in zip(sorted(rows, key=lambda r: r.passenger_id), raw.sort_values("passenger_id").iterrows()):
        assert r.nonzeros == int(pd.notna(src.cryo_sleep)) + int(pd.notna(src.vip))
        for name, arr, val in (("cryo", r.cryo_hashed, src.cryo_sleep), ("vip", r.vip_hashed, src.vip)):
            assert len(arr) == 16
            if pd.notna(val):
                slots.setdefault((name, bool(val)), set()).add(arr.index(1.0))
    for name in ("cryo", "vip"):
        assert len(slots[(name, True)]) == 1 and slots[(name, True)] != slots[(name, False)]


def test_prepare_passengers(spark, odd, tmp_path):
    rows = classifier.prepare_passengers(spark, odd, str(tmp_path / "prep")).collect()
    assert len(rows) == len(frame(odd, "passenger_train")) + len(frame(odd, "passenger_test"))
    for r in rows:
        assert r.age is not None and r.home_planet is not None and r.cabin_deck is not None
        assert r.spa is not None and r.room_service is not None
    stored = current_output(spark, str(tmp_path / "prep"))
    known = {(r.split, r.passenger_id, r.spa) for r in rows}
    for part in ("train", "test"):
        kept = spark.read.parquet(f"{stored}/cleaned/{part}").collect()
        assert len(kept) == len(frame(odd, f"passenger_{part}"))
        assert {(part, r.passenger_id, r.spa) for r in kept} == {k for k in known if k[0] == part}


def test_histogram_counts_add_up_with_null_class_and_constant_column(spark):
    from tablecraft.operators.profile import histogram
    rows = [(float(i % 9), 5.0, None if i % 4 == 0 else i % 2 == 0) for i in range(60)] + [(None, None, True)]
    df = spark.createDataFrame(rows, "x double, c double, y boolean")
    got = histogram(df, ["x", "c"], by="y", bins=4).collect()
    for col in ("x", "c"):
        for cls in (None, True, False):
            n = sum(1 for r in rows if r[2] == cls and r[0 if col == "x" else 1] is not None)
            assert sum(r["count"] for r in got if r.column == col and r.y == cls) == n
    assert {r.bin for r in got if r.column == "c"} == {1}
    assert max(r.bin for r in got if r.column == "x") == 4


def test_histogram_shuffles_counts_only(spark, capsys):
    from tablecraft.operators.profile import histogram
    df = spark.range(1000).selectExpr("double(id % 17) AS x", "id % 3 AS y")
    histogram(df, ["x"], by="y").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan.split("Exchange hashpartitioning")[1]


def test_select_role(spark, odd):
    from tablecraft.operators.profile import select_role
    df = passengers.train_table(spark, odd)
    assert select_role(df, "numeric").columns == ["age", "room_service", "food_court", "shopping_mall", "spa",
                                                   "vr_deck"]
    assert select_role(df, "boolean").columns == ["cryo_sleep", "vip", "transported"]
    assert set(select_role(df, "categorical").columns) == {"passenger_id", "home_planet", "cryo_sleep", "cabin",
                                                           "destination", "vip", "name", "transported"}


def test_customers_by_spend_comes_sorted(spark, odd, tmp_path):
    rows = retail.customers_by_spend(spark, odd, str(tmp_path / "s")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.spend, r.customer_id) for r in rows]
    assert keys == sorted(keys)
