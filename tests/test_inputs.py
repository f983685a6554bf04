"""Jobs run the same on headed CSV tables and on a plain text corpus as on Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import normalized
from tabletext.plans import corpus, matches, records
from tabletext.sources.csv import read_csv_text, write_csv_text
from tabletext.sources.tables import ALL_TABLES


def _csv_copy(spark, folder, scratch):
    target = f"{scratch}/csv_tables"
    for name in ALL_TABLES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        # NULL as an unquoted empty field, the empty string as "".
        write_csv_text(df, f"{target}/{name}.csv", null_token="")
    return target


def _rows(spark, path):
    return normalized([tuple(r) for r in read_csv_text(spark, path, null_token="null").collect()])


def test_jobs_on_csv_tables(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    csv_folder = _csv_copy(spark, folder, scratch)
    for job in (records.records_linkage_job, matches.team_match_report):
        a = {tuple(r)[:-2]: r for r in job(spark, folder, out=f"{scratch}/{job.__name__}-parquet").collect()}
        b = {tuple(r)[:-2]: r for r in job(spark, csv_folder, out=f"{scratch}/{job.__name__}-csv").collect()}
        assert a.keys() == b.keys()
        for key in a:
            assert a[key].n_rows == b[key].n_rows
            if a[key].path:
                assert _rows(spark, a[key].path) == _rows(spark, b[key].path)
    word_counts = normalized([tuple(r) for r in corpus.word_count(spark, csv_folder).collect()])
    assert word_counts == normalized([tuple(r) for r in corpus.word_count(spark, folder).collect()])


def test_corpus_job_on_text_files(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = spark.read.parquet(f"{folder}/book_lines.parquet")
    text_folder = f"{scratch}/texts"
    (
        lines.repartition("source").sortWithinPartitions("source", "line_id")
        .select("source", F.col("line").alias("value"))
        .write.partitionBy("source").option("lineSep", "\n").text(text_folder)
    )
    row = corpus.corpus_statistics_job(spark, folder, out=f"{scratch}/out", corpus=f"{text_folder}/*/*.txt").first()
    # A text reader ends a line at a carriage return before the line feed.
    as_read = lines.select("line_id", "source", F.regexp_replace("line", "\r$", "").alias("line"))
    expected = corpus.summary(as_read).first()
    assert (row.n_lines, row.n_tokens, row.n_kept, row.n_words) == (
        expected.n_lines, expected.n_tokens, expected.n_kept, expected.n_words
    )
