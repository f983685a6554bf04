"""Comparing Spark results with DuckDB reference SQL or with plain Python."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("person_demo", "person_health", "person_insurance", "odi_matches", "ground_hosts", "book_lines", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 9)
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == list(expected_cols), (spark_df.columns, expected_cols)
    g, e = normalized(got, ordered), normalized(expected_rows, ordered)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    if g != e:
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"rows differ, first differences (spark, reference): {diff}")
