"""Record linking on small hand-made tables with worked-out results."""

from __future__ import annotations

from tabletext.plans import records

DEMO = [("1", "p1", "23"), ("2", "p2", "49.5"), ("3", "p3", "9"), ("4", "p4", "50"), ("5", "p5", "100"), ("6", "p6", "n/a")]
HEALTH = [("1", "Ok", "", ""), ("1", "", "10.1", "20.2"), ("2", "Bad", "", ""), ("01", "Ok", "", ""), ("9", "Ok", "", "")]
POLICIES = [
    ("1", "x", "2020-01-01", "100"),
    ("2", "x", "1999-01-01", "50.5"),
    ("3", "y", "2020-01-01", "7"),
    ("8", "y", "2020-01-01", ""),
    ("9", "z", "2020-01-01", "n/a"),
]


def _tables(spark):
    demo = spark.createDataFrame(DEMO, "id string, name string, age string")
    health = spark.createDataFrame(HEALTH, "id string, vital string, diagnosis string, procedure string")
    policies = spark.createDataFrame(POLICIES, "id string, payer string, datevalidation string, amount string")
    return demo, health, policies


def test_roster_preserving_joins(spark):
    demo, health, _ = _tables(spark)
    links = records.health_links(demo, health)
    assert links.columns == ["id", "name", "age", "health_id", "vital", "diagnosis", "procedure"]
    rows = links.collect()
    assert len(rows) == 7
    assert sorted(r.id for r in rows) == ["1", "1", "2", "3", "4", "5", "6"]
    assert {r.health_id for r in rows} == {"1", "2", None}
    linked = records.roster_health(demo, health)
    assert linked.columns == records.LINKED_COLUMNS
    padded = [r for r in linked.collect() if r.id == "3"][0]
    assert (padded.vital, padded.diagnosis, padded.procedure) == (None, None, None)
    empty_kept = [r for r in linked.collect() if r.id == "2"][0]
    assert (empty_kept.diagnosis, empty_kept.procedure) == ("", "")


def test_people_under_fifty_compares_numbers(spark):
    demo, health, _ = _tables(spark)
    rows = records.people_under(demo, health).collect()
    assert sorted(r.id for r in rows) == ["1", "1", "2", "3"]


def test_policy_links(spark):
    demo, health, policies = _tables(spark)
    rows = records.policy_links(demo, health, policies).collect()
    assert len(rows) == 6
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert len(by_id["1"]) == 2
    assert by_id["9"][0].vital is None and by_id["9"][0].name is None
    assert by_id["8"][0].name is None


def test_payer_totals_and_means(spark):
    _, _, policies = _tables(spark)
    totals = {r.payer: r.total_amount for r in records.payer_totals(policies).collect()}
    assert totals == {"x": 150.5, "y": 7.0, "z": None}
    means = {r.payer: r.avg_amount for r in records.payer_means(policies).collect()}
    assert means == {"x": 75.25, "y": 7.0, "z": None}


def test_number_text_rules(spark):
    from tabletext.functions.numbers import decimal_text_to_double

    values = [" 42 ", "49.5", "-1", "+3", "n/a", "", None, "1e3", "12f", "5.", ".5", "1,000", "-250", "12.50"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(decimal_text_to_double("v").alias("x")).collect()]
    assert got == [42.0, 49.5, -1.0, 3.0, None, None, None, None, None, None, None, None, -250.0, 12.5]


def test_vital_shares_sum_to_100(spark):
    _, health, _ = _tables(spark)
    shares = records.vital_shares(health).collect()
    assert abs(sum(r.percent for r in shares) - 100.0) < 1e-9
    assert {r.vital: r.percent for r in shares} == {"Ok": 60.0, "": 20.0, "Bad": 20.0}


def test_person_summary_counts_sides_separately(spark):
    demo, health, policies = _tables(spark)
    got = {r.id: (r.n_records, r.n_policies, r.total_amount) for r in records.person_summary(demo.union(demo), health, policies).collect()}
    assert got == {"1": (2, 1, 100.0), "2": (1, 1, 50.5), "3": (0, 1, 7.0), "4": (0, 0, None), "5": (0, 0, None), "6": (0, 0, None)}


def test_spoilt_ids_are_repaired_only_where_needed(spark):
    roster = spark.createDataFrame([("7",), ("07",), ("0",), ("0",)], "id string")
    health = spark.createDataFrame([("7",), ("07",), (" 07 ",), ("007",), ("000",), ("x",), ("",)], "id string")
    got = {tuple(r) for r in records.repaired_ids(roster, health).collect()}
    assert got == {("7", "7", "exact"), ("07", "07", "exact"), (" 07 ", "07", "repaired"), ("007", "7", "repaired"), ("000", "0", "repaired")}


def test_relinked_and_set_aside_records_are_all_records(spark, odd, scratch):
    linked = records.relinked_health_records(spark, odd, f"{scratch}/rest").select("id", "vital", "diagnosis", "procedure")
    rest = spark.read.parquet(f"{scratch}/rest")
    health = spark.read.parquet(f"{odd}/person_health.parquet").select(*rest.columns)
    assert rest.count() and linked.unionByName(rest).exceptAll(health).isEmpty() and linked.count() + rest.count() == health.count()


def test_exported_texts_survive_whatever_they_say(spark, scratch):
    rows = [("null", ""), (None, "null"), ("", None), (' "a",\nb ', "x"), (None, None), ("NULL", " ")]
    back = records.export_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/texts", null_token="")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
