"""Extra columns may have any name, also one that an operator uses for its own work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletext.llm import contamination, fingerprints, language, lines, mixing, secrets, simhash, substrings, toxicity

# Names that the operators give to columns of their own.
NAMES = [
    "_text", "_score", "_evidence", "_host", "_lines", "_key", "_id", "_doc", "_spans", "_cells", "_found", "_terms", "host", "line", "page",
    "row", "doc", "dropped_lines", "score", "tokens", "documents", "block", "epoch", "fp", "fingerprint", "component_id", "kinds", "low",
    "spans", "toxic", "count", "n", "u", "v", "item_id", "kept_text", "n_words",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"shared line\nstory number {i} of many words", "ab"[i % 2], "en") for i in range(12)] + [(12, None, None, None), (13, "", "a", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return df.select("*", *[F.lit(f"mine {n}").alias(n) for n in NAMES])


def test_row_keeping_operators_leave_other_columns_alone(spark, docs):
    bench = spark.createDataFrame([(1, "something else entirely")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    for kept in (
        toxicity.without_toxic(docs, labels), lines.drop_boilerplate(docs, ratio=0.5), lines.drop_boilerplate(docs, counted=None),
        fingerprints.with_fingerprint(docs, fingerprints.band(docs)).withColumn("fingerprint", F.lit("mine fingerprint")), simhash.one_of_each_group(docs),
        contamination.without_benchmark_passages(docs, bench),
    ):
        assert sorted(kept.columns) == sorted(docs.columns)
        for r in kept.collect():
            assert all(r[n] == f"mine {n}" for n in NAMES if n != "dropped_lines")


def test_operators_with_their_own_columns_ignore_the_others(docs):
    results = [
        secrets.find_secrets(docs), substrings.remove_repeated_windows(docs), simhash.near_duplicates(docs), mixing.mix(docs),
        language.identify(docs, language.fit(docs)),
    ]
    assert [r.select("doc_id").distinct().count() for r in results] == [docs.count()] * len(results)
