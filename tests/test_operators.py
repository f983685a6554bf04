"""Operators checked against brute-force Python versions on built rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabletext.operators.joins import hot_keys, salted_left_join
from tabletext.operators.ranking import top_per_group, top_share, with_position
from tabletext.operators.sampling import sample_fixed, sample_fraction
from tabletext.operators.setops import except_rows, table_diff, union_all


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def brute_left_join(left, right):
    out = []
    for lrow in left:
        matched = [r for r in right if lrow[0] is not None and r[0] == lrow[0]]
        if matched:
            out.extend(lrow + r for r in matched)
        else:
            out.append(lrow + (None,) * len(right[0]))
    return sorted(out, key=_key)


@pytest.fixture()
def skewed(spark):
    rnd = random.Random(7)
    # A hot key on each side, a key hot on both, NULL and empty keys, repeated rows.
    left = [(f"k{rnd.randint(0, 40)}", f"l{i}") for i in range(300)]
    left += [("hotL", f"l{i}") for i in range(400)] + [("both", "lb")] * 50 + [(None, "ln"), ("", "le"), ("", "le")]
    left += [("hotR", "lr1"), ("hotR", "lr2")]
    right = [(f"k{rnd.randint(0, 60)}", f"r{i}") for i in range(300)]
    right += [("hotR", f"r{i}") for i in range(500)] + [("both", "rb")] * 60 + [(None, "rn"), ("", "re")]
    return left, right


def test_salted_left_join_equals_plain_join(spark, skewed):
    left, right = skewed
    ldf = spark.createDataFrame(left, "k string, lv string")
    rdf = spark.createDataFrame(right, "rk string, rv string")
    expected = brute_left_join(left, right)
    for hot_other, hot_preserved in [(["hotR", "both"], ["hotL"]), ([], ["hotL", "both"]), (["hotR"], []), ([], [])]:
        got = salted_left_join(ldf, rdf, "k", "rk", hot_other=hot_other, hot_preserved=hot_preserved, salts=7)
        assert sorted((tuple(r) for r in got.collect()), key=_key) == expected


def test_hot_keys_are_found_in_a_sample(spark, skewed):
    rdf = spark.createDataFrame(skewed[1], "rk string, rv string")
    found = dict(hot_keys(rdf, "rk", sample_fraction=1.0, min_share=0.1))
    assert "hotR" in found and None not in found


def test_hot_key_rows_and_unmatched_rows_side_by_side(spark):
    # A preserved row of a hot key is copied to every salt but appears once per
    # partner; a preserved row of another key that has no partner is padded once.
    ldf = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    rdf = spark.createDataFrame([("a", 10)] * 5, "rk string, w int")
    got = salted_left_join(ldf, rdf, "k", "rk", hot_other=["a"], salts=3)
    assert sorted((tuple(r) for r in got.collect()), key=_key) == sorted([("a", 1, "a", 10)] * 5 + [("b", 2, None, None)], key=_key)


@pytest.mark.parametrize("coalesce", [True, False])
def test_with_position_is_a_global_row_number(spark, coalesce):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b int, id int").repartition(5)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, str(coalesce).lower())
    try:
        ranked_df = with_position(df, [F.asc_nulls_first("a"), F.desc("b"), F.asc("id")], "pos")
        ranked = ranked_df.collect()
        if not coalesce:
            assert ranked_df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(key)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1], r[2]))
    assert [r.pos for r in ranked] == list(range(1, 2001))
    assert [(r.a, r.b, r.id) for r in ranked] == expected


def test_top_share_keeps_floor_of_fraction(spark):
    df = spark.createDataFrame([(f"w{i}", i % 7) for i in range(101)], "word string, count long")
    top = top_share(df, [F.desc("count"), F.asc("word")], 0.5, "rank").collect()
    assert len(top) == 50
    expected = sorted([(f"w{i}", i % 7) for i in range(101)], key=lambda r: (-r[1], r[0]))[:50]
    assert [(r.word, r["count"]) for r in sorted(top, key=lambda r: r.rank)] == expected


def test_top_per_group_breaks_ties(spark):
    rows = [("s1", 5, 10), ("s1", 5, 3), ("s1", 2, 1), ("s2", 0, 7), ("s3", 9, 4), ("s3", 9, 2)] + [("hot", 1, i) for i in range(500)]
    df = spark.createDataFrame(rows, "source string, n long, line_id long")
    got = sorted(tuple(r) for r in top_per_group(df, ["source"], [-F.col("n"), F.col("line_id")], ["line_id", "n"]).collect())
    assert got == [("hot", 0, 1), ("s1", 3, 5), ("s2", 7, 0), ("s3", 2, 9)]


def test_table_diff_counts_surplus_copies(spark):
    left = spark.createDataFrame([("p",), ("p",), (None,)], "v string")
    right = spark.createDataFrame([("p",), ("q",), (None,)], "v string")
    got = sorted((tuple(r) for r in table_diff(left, right).collect()), key=_key)
    assert got == [("p", "left", 1), ("q", "right", 1)]
    assert [tuple(r) for r in except_rows(left, right).collect()] == []
    assert union_all(left, right).count() == 6


def test_hash_sample_matches_python_md5(spark):
    ids = list(range(1, 3001))
    df = spark.createDataFrame([(i, f"line {i}") for i in ids], "line_id long, line string")
    kept = sorted(r.line_id for r in sample_fraction(df, "line_id", 0.01, 123).collect())
    expected = [i for i in ids if int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) < 42949672]
    assert kept == expected
    assert sorted(r.line_id for r in sample_fraction(df.repartition(7), "line_id", 0.01, 123).collect()) == expected
    fixed = [r.line_id for r in sample_fixed(df, "line_id", 10, 123).collect()]
    by_hash = sorted(ids, key=lambda i: (int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16), i))[:10]
    assert fixed == by_hash


def test_frequent_items_error_bound(spark):
    from tabletext.operators.sketches import approx_distinct, frequent_items

    rnd = random.Random(11)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(6)
    exact = Counter(words)
    k = 50
    est = {r.value: r.est_count for r in frequent_items(df, "token", 20, k).collect()}
    bound = len(words) / (k + 1)
    for w, c in est.items():
        assert 0 <= exact[w] - c <= bound
    c20 = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > c20 + 2 * bound:
            assert w in est
    n = approx_distinct(df, "token", 0.015).first().estimate
    assert abs(n - len(exact)) <= 0.05 * len(exact)


def test_salted_join_spread_by_columns(spark, skewed):
    left, right = skewed
    ldf = spark.createDataFrame(left, "k string, lv string")
    rdf = spark.createDataFrame(right, "rk string, rv string")
    got = salted_left_join(ldf, rdf, "k", "rk", hot_other=["hotR", "both"], hot_preserved=["hotL"], salts=5,
                           other_spread=["rv"], preserved_spread=["lv"])
    assert sorted((tuple(r) for r in got.collect()), key=_key) == brute_left_join(left, right)


def test_policy_links_with_hot_linked_ids(spark):
    from tabletext.plans import records

    # Made-up people: id "7" has many roster copies and many health rows, so it is
    # hot on the linked side of the policy join.
    demo = spark.createDataFrame([("7", "p7", "30")] * 30 + [("8", "p8", "40")], "id string, name string, age string")
    health = spark.createDataFrame([("7", f"v{i}", "", "") for i in range(40)] + [("8", "Ok", "", "")],
                                   "id string, vital string, diagnosis string, procedure string")
    policies = spark.createDataFrame([("7", "x", "2020-01-01", "1"), ("7", "y", "2020-01-01", "2"), ("9", "z", "", "")],
                                     "id string, payer string, datevalidation string, amount string")
    hot = records.HotIds(demo, health, policies)
    hot.health, hot.roster = [("7", 0.9)], [("7", 0.9)]
    got = records.policy_links(demo, health, policies, hot)
    plain = policies.join(
        records.roster_health(demo, health, hot).withColumnRenamed("id", "lid"), policies.id == F.col("lid"), "left"
    ).select(*records.POLICY_LINK_COLUMNS)
    assert sorted((tuple(r) for r in got.collect()), key=_key) == sorted((tuple(r) for r in plain.collect()), key=_key)
    assert got.count() == 2 * 30 * 40 + 1


def test_hot_keys_keep_key_types(spark):
    from tabletext.operators.joins import hot_keys_of

    longs = spark.createDataFrame([(7,)] * 50 + [(i,) for i in range(50)], "k long")
    texts = spark.createDataFrame([("7",)] * 50 + [(str(i),) for i in range(50)], "k string")
    found = hot_keys_of({"longs": (longs, "k"), "texts": (texts, "k")}, sample_fraction=1.0, min_share=0.2)
    assert [k for k, _ in found["longs"]] == [7]
    assert [k for k, _ in found["texts"]] == ["7"]


def test_comparisons_name_columns_that_one_table_lacks(spark):
    from tabletext.operators.setops import except_rows, table_diff

    one, two = spark.range(1).selectExpr("id AS a", "id AS b"), spark.range(1).selectExpr("id AS a", "id AS c")
    for compare in (except_rows, table_diff):
        for left, right in ((one, two), (one, one.drop("b")), (one.drop("b"), one)):
            with pytest.raises(ValueError, match="table lacks"):
                compare(left, right)


def test_column_comparison_mirrors_when_tables_are_exchanged(spark):
    from tabletext.operators.setops import compare_columns

    left = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, "x")], "k string, v int, only string")
    right = spark.createDataFrame([("a", "1", 0), ("b", None, 0), ("c", None, 0)], "k string, v string, other int")
    got = {tuple(r) for r in compare_columns(left, right, "k").collect()}
    assert got == {("k", "both", 0, 1), ("v", "both", 1, 2), ("only", "left", None, None), ("other", "right", None, None)}
    swapped = {(c, {"left": "right", "right": "left"}.get(s, s), b, a) for c, s, a, b in map(tuple, compare_columns(right, left, "k").collect())}
    assert swapped == got
    with pytest.raises(ValueError, match="left columns: .*only.* right columns: .*other"):
        compare_columns(left, right, "k", strict=True)
