"""Record linking: people roster, health records and insurance policies.

All inputs keep every field as text.  Ids join as exact text (``0123`` and
``123 `` match nobody), ages and amounts are read as numbers only where a
rule needs a number, and empty strings stay distinct from NULL throughout.

The roster-to-health join is the heavy step: health records outnumber the
roster, and a placeholder id can hold a large share of them.  Joins here go
through :func:`tabletext.operators.joins.salted_left_join`, which spreads hot
keys over several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.numbers import decimal_text_to_double, numerically_below
from tabletext.operators.aggregates import avg_by, percent_of_total, sum_by
from tabletext.operators.joins import hot_keys_of, salt_count, salted_left_join
from tabletext.session import checkpoint_root, fresh_folder
from tabletext.sources.csv import read_csv_text, write_csv_text
from tabletext.sources.tables import read_table

HEALTH_COLUMNS = ["vital", "diagnosis", "procedure"]
# Column order of roster-preserving joins: health fields, then the roster's.
LINKED_COLUMNS = ["vital", "diagnosis", "procedure", "id", "name", "age"]
POLICY_LINK_COLUMNS = ["vital", "diagnosis", "procedure", "name", "age", "id", "payer", "datevalidation", "amount"]
AGE_BOUND = 50


class HotIds:
    """Ids that hold more rows of a table than an average shuffle partition.

    Found once from small samples and reused by every join of a run.  Common
    health ids that the roster lacks, such as a placeholder, can match nobody:
    ``unlisted`` names them, and their rows are dropped before the join.
    """

    def __init__(self, roster: DataFrame, health: DataFrame, policies: DataFrame | None = None):
        spark = roster.sparkSession
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sides = {"health": (health, "id"), "roster": (roster, "id")}
        if policies is not None:
            sides["policies"] = (policies, "id")
        found = hot_keys_of(sides)
        common = [k for k, _ in found["health"]]
        listed = roster.where(F.col("id").isin(common)).select("id").distinct().collect() if common else []
        known = {r["id"] for r in listed}
        self.unlisted = [k for k in common if k not in known]
        self.health = self._hot([(k, s) for k, s in found["health"] if k in known])
        self.roster = self._hot(found["roster"])
        self.policies = self._hot(found.get("policies", []))

    def _hot(self, ids: list) -> list:
        return [(k, share) for k, share in ids if share > 1 / self.partitions]

    def salts(self, *groups: list) -> int:
        return salt_count([s for g in groups for _, s in g], self.partitions)


ROW_POSITIONS = ["_roster_pos", "_health_pos"]


def health_links(roster: DataFrame, health: DataFrame, hot: HotIds | None = None, *, positions: bool = False) -> DataFrame:
    """Every roster row with each health row of the same id; unmatched people padded with NULL.

    Columns: ``id, name, age`` from the roster, then ``health_id`` and the
    health fields.  Health rows naming nobody are dropped.  With
    ``positions``, two more columns carry each side's row position taken at
    the scan, which tell every output row apart (even copies) in a way that
    is the same on every recomputation.
    """
    hot = hot or HotIds(roster, health)
    people = roster.select("id", "name", "age")
    listed = health.where(~F.col("id").isin(hot.unlisted)) if hot.unlisted else health
    other = listed.select(F.col("id").alias("health_id"), *HEALTH_COLUMNS)
    if positions:
        people = people.withColumn(ROW_POSITIONS[0], F.monotonically_increasing_id())
        other = other.withColumn(ROW_POSITIONS[1], F.monotonically_increasing_id())
    return salted_left_join(
        people,
        other,
        "id",
        "health_id",
        hot_other=[k for k, _ in hot.health],
        hot_preserved=[k for k, _ in hot.roster],
        salts=hot.salts(hot.health, hot.roster),
    )


def roster_health(roster: DataFrame, health: DataFrame, hot: HotIds | None = None) -> DataFrame:
    """Health rows joined to the roster with the roster preserved, one ``id`` column."""
    return health_links(roster, health, hot).select(*LINKED_COLUMNS)


def people_under(roster: DataFrame, health: DataFrame, bound: float = AGE_BOUND, hot: HotIds | None = None) -> DataFrame:
    """Linked rows of people whose age reads as a number below ``bound``.

    The age test only looks at roster columns, so it runs before the join and
    the join shuffles only the people who qualify.
    """
    young = roster.where(numerically_below("age", bound))
    return roster_health(young, health, hot)


def policy_links(
    roster: DataFrame,
    health: DataFrame,
    policies: DataFrame,
    hot: HotIds | None = None,
    *,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Every policy with its holder's linked roster and health rows.

    Two outer joins: roster preserved against health, then policies preserved
    against that result.  Health rows of people missing from the roster never
    appear, even when a policy names them.  Pass ``linked`` (from
    :func:`health_links` with ``positions=True``) to reuse a roster-health
    join already made.
    """
    hot = hot or HotIds(roster, health, policies)
    if linked is None:
        linked = health_links(roster, health, hot, positions=True)
    other = linked.select(*LINKED_COLUMNS, *ROW_POSITIONS).withColumnRenamed("id", "linked_id")
    hot_linked = sorted({k for k, _ in hot.health + hot.roster})
    joined = salted_left_join(
        policies.select("id", "payer", "datevalidation", "amount"),
        other,
        "id",
        "linked_id",
        hot_other=hot_linked,
        hot_preserved=[k for k, _ in hot.policies],
        salts=hot.salts(hot.health, hot.roster, hot.policies),
        other_spread=ROW_POSITIONS,
    )
    return joined.select(*POLICY_LINK_COLUMNS)


def roster_under(roster: DataFrame, bound: float = AGE_BOUND) -> DataFrame:
    """Roster rows whose age, read as a decimal number, is below ``bound``."""
    return roster.where(numerically_below("age", bound))


def payer_totals(policies: DataFrame) -> DataFrame:
    """Double sum of numeric amounts per payer (exact text; NULL payer is one group)."""
    return sum_by(policies, ["payer"], decimal_text_to_double("amount"), "total_amount")


def payer_means(policies: DataFrame) -> DataFrame:
    """Mean of numeric amounts per payer; non-numeric amounts count in neither sum nor count."""
    return avg_by(policies, ["payer"], decimal_text_to_double("amount"), "avg_amount")


def vital_shares(health: DataFrame) -> DataFrame:
    """Each vital-status value's share of all health records, in percent."""
    return percent_of_total(health, ["vital"], "percent")


# Validation date formats accepted as real dates: ISO and day/month/year.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def validation_date(text: str = "datevalidation"):
    """The policy's validation date, or NULL unless the text is a real calendar date."""
    c = F.col(text)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(DMY_DATE_TEXT), F.try_to_date(c, "dd/MM/yyyy")
    )


def valid_payer_totals(policies: DataFrame) -> DataFrame:
    """Per payer, the number of policies with a real validation date and the sum of their numeric amounts."""
    valid = policies.where(validation_date().isNotNull())
    return valid.groupBy("payer").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum(decimal_text_to_double("amount")).alias("total_amount"),
    )


def unlinked_health(roster: DataFrame, health: DataFrame) -> DataFrame:
    """Health records whose id names nobody in the roster, by likely cause.

    Records are first counted per id, so a placeholder id holding a large
    share of the records becomes one row before any join.  Each unlinked id
    is then tried against the roster ids with outer spaces removed
    (``padded``) and with leading zeros removed (``leading zeros``); the rest
    have ``no roster entry``.  Columns: cause, n_records, n_ids.
    """
    per_id = health.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    roster_ids = roster.select("id").distinct()
    unlinked = per_id.join(roster_ids, "id", "left_anti")
    trimmed = F.trim(F.col("id"))
    stripped = F.regexp_replace(trimmed, "^0+([0-9])", "$1")
    ids_a = roster_ids.select(F.col("id").alias("padded_match"))
    ids_b = roster_ids.select(F.col("id").alias("zero_match"))
    tried = (
        unlinked.join(ids_a, trimmed == F.col("padded_match"), "left")
        .join(ids_b, stripped == F.col("zero_match"), "left")
    )
    cause = (
        F.when(F.col("padded_match").isNotNull(), "padded")
        .when(F.col("zero_match").isNotNull(), "leading zeros")
        .otherwise("no roster entry")
    )
    return tried.groupBy(cause.alias("cause")).agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_ids")
    )


def person_summary(roster: DataFrame, health: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per roster id: health records, policies and insured amount, each counted by itself.

    Records and policies are reduced to one row per id before they meet the
    roster, so neither multiplies the other and a very common id stays cheap.
    Counts are 0 and the amount NULL where there is nothing to count.
    """
    records = health.groupBy("id").agg(F.count(F.lit(1)).alias("n_records"))
    bought = policies.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_policies"), F.sum(decimal_text_to_double("amount")).alias("total_amount")
    )
    people = roster.select("id", "name", "age").dropDuplicates(["id"])
    joined = people.join(records, "id", "left").join(bought, "id", "left")
    return joined.fillna(0, ["n_records", "n_policies"]).select("id", "name", "age", "n_records", "n_policies", "total_amount")


def repaired_ids(roster: DataFrame, health: DataFrame) -> DataFrame:
    """``(id, person_id, link)`` for every distinct health id that names somebody in the roster.

    An id is tried as it is (``exact``), then without outer spaces and then
    also without leading zeros (``repaired``); the first that the roster has counts.
    """
    trimmed = F.trim("id")
    tries = F.array("id", trimmed, F.regexp_replace(trimmed, "(?s)^0+(.)", "$1"))
    tried = health.select("id").distinct().select("id", F.posexplode(tries).alias("step", "person_id"))
    known = tried.join(roster.select(F.col("id").alias("person_id")).distinct(), "person_id", "left_semi")
    first = known.groupBy("id").agg(F.min(F.struct("step", "person_id")).alias("first"))
    return first.select("id", "first.person_id", F.when(F.col("first.step") == 0, "exact").otherwise("repaired").alias("link"))


def export_csv(df: DataFrame, path: str, *, null_token: str = "null") -> DataFrame:
    """Write ``df`` as one headed CSV folder (replacing it) and return the rows read back.

    With an empty ``null_token`` NULL is an empty field without quotes, so that every text survives.
    """
    write_csv_text(df, path, mode="overwrite", null_token=null_token)
    return read_csv_text(df.sparkSession, path, columns=df.columns, null_token=null_token or None, multi_line=True)


# Queries over a folder of tables.


def _people(spark: SparkSession, folder: str):
    return read_table(spark, folder, "person_demo"), read_table(spark, folder, "person_health")


def left_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with each health row of its id, both id columns kept; people without records padded with NULL."""
    roster, health = _people(spark, folder)
    return health_links(roster, health)


def right_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Health fields joined to the roster, roster preserved, one id: vital, diagnosis, procedure, id, name, age."""
    roster, health = _people(spark, folder)
    return roster_health(roster, health)


def drop_join_key(spark: SparkSession, folder: str) -> DataFrame:
    """Roster joined to health records keeping only the roster's id column: id, name, age, vital, diagnosis, procedure."""
    roster, health = _people(spark, folder)
    return health_links(roster, health).select("id", "name", "age", *HEALTH_COLUMNS)


def chained_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every policy with its holder's roster and health rows, through two roster-then-policy preserving joins."""
    roster, health = _people(spark, folder)
    return policy_links(roster, health, read_table(spark, folder, "person_insurance"))


def people_under_age(spark: SparkSession, folder: str) -> DataFrame:
    """Linked health records of people whose age reads as a number below fifty, people without records included."""
    roster, health = _people(spark, folder)
    return people_under(roster, health)


def filter_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose age text reads as a decimal number below fifty."""
    return roster_under(read_table(spark, folder, "person_demo"))


def sum_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Double total of the numeric amounts of every policy per payer (exact payer text)."""
    return payer_totals(read_table(spark, folder, "person_insurance"))


def grouped_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the numeric amounts per payer."""
    return payer_means(read_table(spark, folder, "person_insurance"))


def percent_of_total_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each vital-status value's share of all health records, in percent."""
    return vital_shares(read_table(spark, folder, "person_health"))


def person_health_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the linked records of people under fifty as headed CSV; return them read back."""
    roster, health = _people(spark, folder)
    return export_csv(people_under(roster, health), out or fresh_folder(spark, "person_health_export"))


def payer_totals_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export per-payer totals as headed CSV; return them read back with the total as a double."""
    totals = payer_totals(read_table(spark, folder, "person_insurance"))
    back = export_csv(totals, out or fresh_folder(spark, "payer_totals_export"))
    return back.select("payer", F.col("total_amount").cast("double").alias("total_amount"))


def valid_payer_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer, the count and numeric total of policies whose validation date is a real date."""
    return valid_payer_totals(read_table(spark, folder, "person_insurance"))


def unlinked_health_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Health records naming nobody in the roster, by likely cause."""
    roster, health = _people(spark, folder)
    return unlinked_health(roster, health)


def person_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Health records, policies and insured amount of every person of the roster."""
    return person_summary(*_people(spark, folder), read_table(spark, folder, "person_insurance"))


def relinked_health_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every health record with the person it names, spoilt ids repaired.

    Records that still name nobody are written unchanged to the new folder
    ``out`` as a Parquet table of their own.
    """
    roster, health = _people(spark, folder)
    checkpoint_root(spark)
    people = repaired_ids(roster, health).checkpoint()
    columns = ["id", *HEALTH_COLUMNS]
    unlinked = health.select(*columns).join(people, "id", "left_anti")
    unlinked.write.parquet(out or fresh_folder(spark, "unlinked_health_records"))
    return health.join(people, "id").select("person_id", *columns, "link")


def csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the roster as headed CSV (NULL as ``null``, values untrimmed) and read it back."""
    roster = read_table(spark, folder, "person_demo").select("id", "name", "age")
    return export_csv(roster, out or fresh_folder(spark, "csv_sink"))


def linked_policies_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export every policy with its holder's roster and health rows as headed CSV; return them read back."""
    roster, health = _people(spark, folder)
    links = policy_links(roster, health, read_table(spark, folder, "person_insurance"))
    return export_csv(links, out or fresh_folder(spark, "linked_policies_export"), null_token="")


def records_linkage_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole record-linking run.

    Finds hot ids once for all joins, links roster and health records once
    (frozen with a checkpoint on the shared folder), exports from it the
    records of people under fifty, links every policy to its holder from the
    same linked rows, exports those too, and exports per-payer totals.  Returns
    one row per output with its folder and row count.
    """
    out = out or fresh_folder(spark, "records_linkage_job")
    roster, health = _people(spark, folder)
    policies = read_table(spark, folder, "person_insurance")
    hot = HotIds(roster, health, policies)
    checkpoint_root(spark)
    linked = health_links(roster, health, hot, positions=True).checkpoint(eager=True)
    young = linked.where(numerically_below("age", AGE_BOUND)).select(*LINKED_COLUMNS)
    under = export_csv(young, f"{out}/people_under_{AGE_BOUND}")
    totals = export_csv(payer_totals(policies), f"{out}/payer_totals")
    policy_rows = export_csv(policy_links(roster, health, policies, hot, linked=linked), f"{out}/policy_links")
    counts = [
        ("people_under_age", f"{out}/people_under_{AGE_BOUND}", under.count()),
        ("policy_links", f"{out}/policy_links", policy_rows.count()),
        ("payer_totals", f"{out}/payer_totals", totals.count()),
    ]
    return spark.createDataFrame(counts, "output string, path string, n_rows long")


# Reference SQL (DuckDB) over the tables registered as views under their names.

DECIMAL_TEXT_SQL = r"'^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$'"


def _num_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {DECIMAL_TEXT_SQL}) THEN CAST(regexp_extract({col}, {DECIMAL_TEXT_SQL}, 1) AS DOUBLE) END"


LEFT_OUTER_JOIN_SQL = """
SELECT d.id, d.name, d.age, h.id AS health_id, h.vital, h.diagnosis, h.procedure
FROM person_demo d LEFT JOIN person_health h ON d.id = h.id
"""

RIGHT_OUTER_JOIN_SQL = """
SELECT h.vital, h.diagnosis, h.procedure, d.id, d.name, d.age
FROM person_health h RIGHT JOIN person_demo d ON h.id = d.id
"""

DROP_JOIN_KEY_SQL = """
SELECT d.id, d.name, d.age, h.vital, h.diagnosis, h.procedure
FROM person_demo d LEFT JOIN person_health h ON d.id = h.id
"""

CHAINED_OUTER_JOIN_SQL = """
WITH linked AS (
  SELECT h.vital, h.diagnosis, h.procedure, d.id, d.name, d.age
  FROM person_health h RIGHT JOIN person_demo d ON h.id = d.id)
SELECT l.vital, l.diagnosis, l.procedure, l.name, l.age, i.id, i.payer, i.datevalidation, i.amount
FROM linked l RIGHT JOIN person_insurance i ON l.id = i.id
"""

PEOPLE_UNDER_AGE_SQL = f"""
SELECT h.vital, h.diagnosis, h.procedure, d.id, d.name, d.age
FROM person_health h RIGHT JOIN person_demo d ON h.id = d.id
WHERE {_num_sql('d.age')} < 50
"""

FILTER_NUMERIC_SQL = f"SELECT id, name, age FROM person_demo WHERE {_num_sql('age')} < 50"

SUM_BY_PAYER_SQL = f"SELECT payer, sum({_num_sql('amount')}) AS total_amount FROM person_insurance GROUP BY payer"

GROUPED_AVG_SQL = f"SELECT payer, avg({_num_sql('amount')}) AS avg_amount FROM person_insurance GROUP BY payer"

CSV_SINK_SQL = "SELECT id, name, age FROM person_demo"

PERCENT_OF_TOTAL_SQL = """
SELECT vital, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM person_health) * 100 AS percent
FROM person_health GROUP BY vital
"""

VALID_PAYER_TOTALS_SQL = f"""
SELECT payer, count(*) AS n_policies, sum({_num_sql('amount')}) AS total_amount
FROM person_insurance
WHERE (regexp_matches(datevalidation, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       AND try_strptime(datevalidation, '%Y-%m-%d') IS NOT NULL)
   OR (regexp_matches(datevalidation, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
       AND try_strptime(datevalidation, '%d/%m/%Y') IS NOT NULL)
GROUP BY payer
"""

PERSON_SUMMARY_SQL = f"""
SELECT DISTINCT id, name, age,
  (SELECT count(*) FROM person_health h WHERE h.id = d.id) AS n_records,
  (SELECT count(*) FROM person_insurance i WHERE i.id = d.id) AS n_policies,
  (SELECT sum({_num_sql('amount')}) FROM person_insurance i WHERE i.id = d.id) AS total_amount
FROM person_demo d
"""

RELINKED_HEALTH_RECORDS_SQL = r"""
WITH people AS (SELECT DISTINCT id FROM person_demo)
SELECT coalesce(a.id, b.id, c.id) AS person_id, h.id, h.vital, h.diagnosis, h.procedure,
  CASE WHEN a.id IS NULL THEN 'repaired' ELSE 'exact' END AS link
FROM person_health h
LEFT JOIN people a ON a.id = h.id
LEFT JOIN people b ON b.id = trim(h.id, ' ')
LEFT JOIN people c ON c.id = regexp_replace(trim(h.id, ' '), '^0+(.)', '\1')
WHERE coalesce(a.id, b.id, c.id) IS NOT NULL
"""

UNLINKED_HEALTH_IDS_SQL = r"""
WITH per_id AS (SELECT id, count(*) AS n FROM person_health GROUP BY id),
roster_ids AS (SELECT DISTINCT id FROM person_demo),
unlinked AS (SELECT * FROM per_id WHERE id NOT IN (SELECT id FROM roster_ids)),
tried AS (
  SELECT u.id, u.n, a.id AS padded_match, b.id AS zero_match
  FROM unlinked u
  LEFT JOIN roster_ids a ON trim(u.id, ' ') = a.id
  LEFT JOIN roster_ids b ON regexp_replace(trim(u.id, ' '), '^0+([0-9])', '\1') = b.id)
SELECT CASE WHEN padded_match IS NOT NULL THEN 'padded'
            WHEN zero_match IS NOT NULL THEN 'leading zeros'
            ELSE 'no roster entry' END AS cause,
  CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_ids
FROM tried GROUP BY 1
"""
