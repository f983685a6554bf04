"""Batch analytics for tables and text on Apache Spark.

Three families of jobs, each a set of plain functions from DataFrames to
DataFrames:

* record linking: outer-join a people roster to health and insurance
  records, filter by age, total insured amounts per payer;
* corpus statistics: tokenize lines, drop stop words, count words, build
  a frequency histogram and keep the most frequent share of the vocabulary;
* match analytics: classify one-day match results from a team's point of
  view and report on results, venues, opponents, grounds and margins.

Around these sit CSV and text sources and sinks, reproducible sampling,
table comparison and streaming variants that keep totals current.
"""

__version__ = "0.1.0"
