"""The corpus pipeline: from raw documents to a training set in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written and read back before the next stage.  ``folder`` holds the tables that
the stages look up: labels for toxicity and the benchmark for decontamination.

NULL and empty texts pass as texts without content: they are near copies of each
other, so one of them stays.  Of repeated rows one stays.  A row without an id is
kept unless it is a near copy of one with an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm import contamination, lines, mixing, simhash, toxicity
from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose restored text scores as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels").where(~toxicity.held_out()))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that over a fiftieth of a source's documents repeat; ``n_chars`` follows the text."""
    cut = lines.drop_boilerplate(docs, counted=None)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; items too short to tell (see the operator) drop nothing."""
    return contamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents, with their cleaned texts, into blocks that balance the sources."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written once and read by the next.

    Every row of the result is a document with its cleaned text and its place
    in the training order: ``block``, ``position`` in it, and ``epoch``, which
    counts how often the document came before.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        written = fresh_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
