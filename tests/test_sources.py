"""CSV and text sources and sinks: round trips keep text, empty strings and NULLs."""

from __future__ import annotations

import os

import pytest

from tabletext.sources.csv import read_csv_text, write_csv_text
from tabletext.sources.text import read_lines, read_numbered_lines, read_written_lines, write_lines

# Made-up rows: the names and notes are invented for the test.
ROWS = [
    ("1", "", None),
    ("2", None, " padded "),
    ("3", 'quote " inside', "comma, inside"),
    ("4", "Zoë Åström", "null-ish"),
    ("5", "x" * 500, "\\back\\slash\\"),
]
SCHEMA = "id string, name string, note string"


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_csv_round_trip_keeps_empty_null_and_spaces(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/csv"
    write_csv_text(df, path)
    back = read_csv_text(spark, path, null_token="null")
    assert back.columns == ["id", "name", "note"]
    assert _sorted(back.collect()) == _sorted(ROWS)
    assert all(str(f.dataType) == "StringType()" for f in back.schema.fields)


def test_csv_overwrite_replaces_content(spark, scratch):
    path = f"{scratch}/csv"
    write_csv_text(spark.createDataFrame(ROWS, SCHEMA), path)
    write_csv_text(spark.createDataFrame(ROWS[:1], SCHEMA), path)
    assert _sorted(read_csv_text(spark, path, null_token="null").collect()) == _sorted(ROWS[:1])


def test_multi_line_fields(spark, scratch):
    df = spark.createDataFrame([("1", "two\nlines", "x"), ("2", "", None)], SCHEMA)
    path = f"{scratch}/multi"
    write_csv_text(df, path)
    back = read_csv_text(spark, path, null_token="null", multi_line=True)
    assert _sorted(back.collect()) == _sorted(df.collect())


def test_plain_csv_without_null_token(spark, scratch):
    # "" is a quoted empty field, NULL an unquoted empty field.
    path = f"{scratch}/plain.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,a,b\n1,"",\n2,,x\n3," s ",""\n')
    back = read_csv_text(spark, path)
    assert _sorted(back.collect()) == [("1", "", None), ("2", None, "x"), ("3", " s ", "")]


def test_charset_iso_8859_1(spark, scratch):
    df = spark.createDataFrame([("1", "Zoë Åström", ""), ("2", None, "ö")], SCHEMA)
    path = f"{scratch}/latin1"
    write_csv_text(df, path, encoding="ISO-8859-1")
    raw = b"".join(open(f"{path}/{p}", "rb").read() for p in sorted(os.listdir(path)) if p.startswith("part-"))
    assert "Zoë".encode("latin-1") in raw
    back = read_csv_text(spark, path, encoding="ISO-8859-1", null_token="null")
    assert _sorted(back.collect()) == _sorted(df.collect())


def test_text_lines(spark, scratch):
    path = f"{scratch}/in.txt"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("first\n\n  spaced  \ncr end\r\nİß\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["first", "", "  spaced  ", "cr end", "İß"]
    df = spark.createDataFrame([("a\rb",), ("",), ("c",)], "line string")
    out = f"{scratch}/out"
    write_lines(df.coalesce(1), "line", out)
    assert [r.line for r in read_written_lines(spark, out).collect()] == ["a\rb", "", "c"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_lines(df, "line", out)


def test_is_empty(spark):
    from tabletext.operators.emptiness import is_empty

    assert is_empty(spark.createDataFrame([], SCHEMA)).first().is_empty is True
    assert is_empty(spark.createDataFrame([(None, None, None)], SCHEMA)).first().is_empty is False


def test_apply_partitions_runs_per_partition(spark):
    from tabletext.operators.partitions import apply_partitions, range_partitions, tag_partition

    ids = range_partitions(spark.range(1, 10).withColumnRenamed("id", "line_id"), "line_id", 3)
    rows = apply_partitions(ids, tag_partition, "partition_id int, value long").collect()
    assert sorted(r.value for r in rows) == list(range(1, 10))
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition_id, []).append(r.value)
    assert len(by_part) == 3
    spans = sorted((min(v), max(v)) for v in by_part.values())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_header_names_with_dots_and_returns_inside_lines(spark, scratch):
    from pathlib import Path

    from tabletext.sources.csv import read_csv_text
    from tabletext.sources.text import read_lines

    Path(scratch, "dots.csv").write_text("Match.Date,a b\n1,2\n")
    assert [r.asDict() for r in read_csv_text(spark, f"{scratch}/dots.csv").collect()] == [{"Match.Date": "1", "a b": "2"}]
    Path(scratch, "lines.txt").write_bytes(b"a\rb\r\n\r\r\n\nend")
    assert [r.line for r in read_lines(spark, f"{scratch}/lines.txt").collect()] == ["a\rb", "\r", "", "end"]


def test_numbered_lines_follow_the_files_in_name_order(spark, scratch):
    lines = [f"line {i}" if i % 7 else "" for i in range(500)]
    rows = spark.createDataFrame(list(enumerate(lines)), "n long, line string").repartitionByRange(5, "n").sortWithinPartitions("n")
    write_lines(rows, "line", f"{scratch}/numbered")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")  # several splits a file
    try:
        got = read_numbered_lines(spark, f"{scratch}/numbered", "n").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.n, r.line) for r in got) == list(enumerate(lines, 1))
