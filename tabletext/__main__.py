"""Command line: run a whole job against a folder of tables.

    python -m tabletext records --tables DIR --out DIR
    spark-submit --py-files tabletext.zip tabletext/__main__.py corpus --tables DIR --out DIR
    python -m tabletext matches --tables DIR --out DIR --team Pelora

Tables are read as ``<name>.parquet`` or, failing that, headed ``<name>.csv``.
Each job prints the summary table it returns (outputs, folders, row counts).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabletext.plans import corpus, matches, records


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabletext", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["records", "corpus", "matches"])
    parser.add_argument("--tables", required=True, help="folder holding one Parquet table per name")
    parser.add_argument("--out", required=True, help="output folder (a shared file system on a cluster)")
    parser.add_argument("--team", help="focus team of the match reports (required for them)")
    parser.add_argument("--corpus", help="text files (file, folder or glob) to use as the corpus instead of its table")
    args = parser.parse_args(argv)
    if args.job == "matches" and not args.team:
        parser.error("the matches job needs --team")

    spark = SparkSession.builder.appName(f"tabletext-{args.job}").getOrCreate()
    if args.job == "records":
        summary = records.records_linkage_job(spark, args.tables, out=args.out)
    elif args.job == "corpus":
        summary = corpus.corpus_statistics_job(spark, args.tables, out=args.out, corpus=args.corpus)
    else:
        summary = matches.team_match_report(spark, args.tables, out=args.out, team=args.team)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
