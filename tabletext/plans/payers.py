"""What insurers pay: totals by age group, and quantiles from summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.numbers import DECIMAL_TEXT, decimal_text_to_double
from tabletext.plans.records import AGE_BOUND
from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table

# Size of a quantile summary; ranks are off by about 0.07% of the amounts.
SUMMARY_SIZE = 8000


def age_group(age: Column) -> Column:
    return F.when(age < AGE_BOUND, f"under {AGE_BOUND}").when(age >= AGE_BOUND, f"{AGE_BOUND} or over").otherwise("unknown")


def payer_age_report(policies: DataFrame, roster: DataFrame) -> DataFrame:
    """Policies, people and amount per payer and age group, with subtotals (NULL in the column summed over).

    Policies are added up per payer and person before they meet the roster, so
    an id that very many policies share costs one row per payer.
    """
    payer = F.lower(F.regexp_replace(F.coalesce("payer", F.lit("")), r"^\s+|\s+$", ""))
    bought = policies.groupBy(payer.alias("payer"), "id").agg(F.count(F.lit(1)).alias("n"), F.sum(decimal_text_to_double("amount")).alias("amount"))
    people = roster.dropDuplicates(["id"]).select(F.col("id").alias("person"), decimal_text_to_double("age").alias("age"))
    linked = bought.join(people, F.col("id") == F.col("person"), "left").withColumn("age_group", age_group(F.col("age")))
    return linked.cube("payer", "age_group").agg(
        F.sum("n").alias("n_policies"), F.count_distinct("person").alias("n_people"), F.sum("amount").alias("total_amount")
    ).where("n_policies is not null")


def amount_summaries(policies: DataFrame) -> DataFrame:
    """``(payer, n_amounts, summary)``: the amounts of each payer as a quantile sketch of bounded size."""
    amounts = policies.select("payer", decimal_text_to_double("amount").alias("amount")).where("amount is not null")
    return amounts.groupBy("payer").agg(F.count(F.lit(1)).alias("n_amounts"), F.kll_sketch_agg_double("amount", SUMMARY_SIZE).alias("summary"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary per payer from several portions of policies that were summarized apart."""
    whole = summaries[0]
    for more in summaries[1:]:
        whole = whole.unionByName(more)
    return whole.groupBy("payer").agg(F.sum("n_amounts").alias("n_amounts"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))


def amount_quantiles(summaries: DataFrame) -> DataFrame:
    """``(payer, n_amounts, median, p99)``, each of the two being one of the payer's amounts."""
    median, p99 = (F.kll_sketch_get_quantile_double("summary", F.lit(q)) for q in (0.5, 0.99))
    return summaries.select("payer", "n_amounts", median.alias("median"), p99.alias("p99"))


# Queries over a folder of tables.


def payer_age_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """What each payer insures per age group, with subtotals and a grand total."""
    return payer_age_report(read_table(spark, folder, "person_insurance"), read_table(spark, folder, "person_demo"))


def payer_amount_quantiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store a summary of every payer's amounts in ``out`` and answer median and 99th percentile from it."""
    out = out or fresh_folder(spark, "payer_amount_summaries")
    amount_summaries(read_table(spark, folder, "person_insurance")).write.parquet(out)
    return amount_quantiles(spark.read.parquet(out))


# What the report returns, as DuckDB SQL.


def _number_sql(column: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '{DECIMAL_TEXT}') THEN CAST(regexp_extract({column}, '{DECIMAL_TEXT}', 1) AS DOUBLE) END"


PAYER_AGE_REPORT_SQL = rf"""
WITH people AS (SELECT DISTINCT id AS person, {_number_sql('age')} AS age FROM person_demo),
linked AS (
  SELECT lower(regexp_replace(coalesce(payer, ''), '^\s+|\s+$', '', 'g')) AS payer, person, {_number_sql('amount')} AS amount,
    CASE WHEN age < 50 THEN 'under 50' WHEN age >= 50 THEN '50 or over' ELSE 'unknown' END AS age_group
  FROM person_insurance LEFT JOIN people ON id = person)
SELECT payer, age_group, count(*) AS n_policies, count(DISTINCT person) AS n_people, sum(amount) AS total_amount
FROM linked GROUP BY CUBE (payer, age_group)
"""
