"""Streaming totals: several arrivals, a stop and restart, late rows; final state equals the batch result."""

from __future__ import annotations

import os

from tabletext.plans import corpus, matches, records
from tabletext.sources.tables import read_parquet_stream
from tabletext.streaming import payer_totals, team_results, word_counts


def _write_parts(spark, rows, schema, folder, start):
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{start + i}")
        part = [p for p in os.listdir(f"{folder}/staging-{start + i}") if p.endswith(".parquet")][0]
        os.rename(f"{folder}/staging-{start + i}/{part}", f"{folder}/input/part-{start + i:04d}.parquet")


LINE_SCHEMA = "line_id long, source string, line string"


def test_word_counts_survive_restart(spark, scratch):
    os.makedirs(f"{scratch}/input")
    batches = [
        [(1, "a", "The cat sat"), (2, "a", ""), (3, "a", "cat  cat")],
        [(4, "b", "Dog, dog the dog"), (5, "b", "  ")],
        [(0, "a", "late line cat")],
    ]
    work = f"{scratch}/work"
    _write_parts(spark, batches[:2], LINE_SCHEMA, scratch, 0)
    stream = read_parquet_stream(spark, f"{scratch}/input", max_files_per_trigger=1)
    word_counts.start(stream, work)
    # A restart with the same checkpoint sees nothing new and counts nothing twice.
    word_counts.start(read_parquet_stream(spark, f"{scratch}/input", max_files_per_trigger=1), work)
    _write_parts(spark, batches[2:], LINE_SCHEMA, scratch, 2)
    word_counts.start(read_parquet_stream(spark, f"{scratch}/input", max_files_per_trigger=1), work)
    got = {r.word: r["count"] for r in word_counts.counts_table(work).read(spark).collect()}
    all_rows = [r for b in batches for r in b]
    expected = {r.word: r["count"] for r in corpus.word_counts(corpus.kept_tokens(spark.createDataFrame(all_rows, LINE_SCHEMA))).collect()}
    assert got == expected
    assert got["cat"] == 4 and got[""] == 2


POLICY_SCHEMA = "id string, payer string, datevalidation string, amount string"


def test_payer_totals_stream_upserts(spark, scratch):
    os.makedirs(f"{scratch}/input")
    batches = [
        [("1", "kestrel", "2020-01-01", "10"), ("2", None, "2020-01-01", "5"), ("3", "ovalis", "2020-01-01", "n/a")],
        [("1", "kestrel", "2020-01-01", "10"), ("4", "", "2021-01-01", " 2.5 ")],
        [("5", "ovalis", "2021-01-01", "-1")],
    ]
    work = f"{scratch}/work"
    for i, b in enumerate(batches):
        _write_parts(spark, [b], POLICY_SCHEMA, scratch, i)
        payer_totals.start(read_parquet_stream(spark, f"{scratch}/input"), work)
    got = {r.payer: r.total_amount for r in payer_totals.totals_table(work).read(spark).collect()}
    all_rows = spark.createDataFrame([r for b in batches for r in b], POLICY_SCHEMA)
    expected = {r.payer: r.total_amount for r in records.payer_totals(all_rows).collect()}
    assert got == expected == {"kestrel": 20.0, None: 5.0, "ovalis": -1.0, "": 2.5}


MATCH_SCHEMA = "scorecard string, team_1 string, team_2 string, winner string, margin string, ground string, match_date string"


def test_team_results_stream_counts_late_results(spark, scratch):
    os.makedirs(f"{scratch}/input")
    grounds = spark.createDataFrame(
        [("x", "Alpha", "A", "A", "B"), ("x", "alpha ", "A", "A", "B"), ("x", "Beta", "B", "A", "B")],
        "scorecard string, ground string, host_country string, team_1 string, team_2 string",
    )
    batches = [
        [("s1", "A", "B", "A", "1 run", "Alpha", "Jan 1, 2020"), ("s2", "B", "A", "B", "", "Beta", "Jan 2, 2020")],
        [("s3", "A", "C", "tied", "", "Nowhere", "Jan 3, 2020")],
        [("s0", "A", "B", " A ", "3 runs", "Beta", "Jan 1, 1990")],
    ]
    work = f"{scratch}/work"
    for i, b in enumerate(batches):
        _write_parts(spark, [b], MATCH_SCHEMA, scratch, i)
        team_results.start(read_parquet_stream(spark, f"{scratch}/input"), grounds, work, "A")
    got = {r.match_result: r.match_result_percent for r in team_results.shares(team_results.counts_table(work).read(spark)).collect()}
    all_rows = spark.createDataFrame([r for b in batches for r in b], MATCH_SCHEMA)
    expected = {r.match_result: r.match_result_percent for r in matches.result_share(matches.team_matches(all_rows, grounds, "A")).collect()}
    assert got == expected
    assert sum(got.values()) == 100.0


def test_upsert_table_compaction(spark, scratch):
    from tabletext.streaming.sink import UpsertTable

    table = UpsertTable(f"{scratch}/t", ["k"], "k string, v long", compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), (None, 5)],
        [("c", 1)],
        [("b", 7), (None, 6)],
        [("a", 3)],
    ]
    expected = {}
    for i, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k string, v long"), i)
        # A replayed batch rewrites its own folder and changes nothing.
        table.upsert(spark.createDataFrame(rows, "k string, v long"), i)
        expected.update(dict(rows))
        assert {r.k: r.v for r in table.read(spark).collect()} == expected
    assert os.path.isdir(f"{scratch}/t/snapshots/upto=3")
    assert {r.k: r.v for r in table.read(spark, upto=2).collect()} == {"a": 2, "b": 1, None: 5, "c": 1}


def test_interrupted_snapshot_is_ignored_and_written_anew(spark, scratch):
    from tabletext.streaming.sink import UpsertTable

    def batch(i):
        return spark.createDataFrame([(f"k{i}", i)], "k string, v long")

    table = UpsertTable(f"{scratch}/t", ["k"], "k string, v long", compact_every=2)
    for i in range(3):
        table.upsert(batch(i), i)
    # What a crash in the middle of the next snapshot leaves: some rows and no completion row.
    batch(3).write.parquet(f"{scratch}/t/changes/epoch=1/batch_id=3")
    batch(3).write.parquet(f"{scratch}/t/snapshots/upto=3")
    again = UpsertTable(f"{scratch}/t", ["k"], "k string, v long", compact_every=2)
    assert {r.k: r.v for r in again.read(spark).collect()} == {f"k{i}": i for i in range(2)} | {"k2": 2, "k3": 3}
    for i in range(3, 9):
        again.upsert(batch(i), i)
        assert {r.k: r.v for r in again.read(spark).collect()} == {f"k{j}": j for j in range(i + 1)}
    assert not os.path.exists(f"{scratch}/t/snapshots/upto=3") and os.path.exists(f"{scratch}/t/snapshots/upto=7")
