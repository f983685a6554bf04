"""People of the roster who may have been entered twice under different ids.

Names count as close if at most two letters have to be inserted, deleted or
replaced to turn one into the other.  Comparing all pairs is never needed,
because close names share a code:

* Names of up to 30 letters share what is left after leaving out at most two
  letters of each, so their codes are all such remainders.
* Of a longer name cut into three pieces, two edits leave at least one piece
  whole, and it stands in the other name at most two places further left or
  right.  The codes are the pieces, looked up at each of those places.

Both rules miss nothing, and every pair that shares a code is then measured.
Most people of a large roster have someone only one letter away.  They are found
first, without making pairs, and are not looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.functions.matches import normalize_key
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

MAX_DISTANCE = 2
SHORT_NAME = 30  # longest name compared by leaving out letters
_PIECES = MAX_DISTANCE + 1


def _one_letter_less(word: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _remainders(name: Column) -> Column:
    """What is left of a short name without any one or two of its letters, and the name itself."""
    once = F.array_distinct(_one_letter_less(name))
    twice = F.flatten(F.transform(once, _one_letter_less))
    codes = F.transform(F.concat(F.array(name), once, twice), lambda word: F.xxhash64(word))
    return F.when(F.length(name) <= SHORT_NAME, F.array_distinct(codes)).otherwise(F.array().cast("array<bigint>"))


def _piece(length: Column, k: int) -> tuple[Column, Column]:
    """Start (from 1) and size of piece ``k`` of a name of ``length`` letters."""
    start, end = F.floor(length * k / _PIECES), F.floor(length * (k + 1) / _PIECES)
    return (start + 1).cast("int"), (end - start).cast("int")


def _pieces(name: Column) -> Column:
    """A long name's pieces, each with its number and the length of the name."""
    length, codes = F.length(name), []
    for k in range(_PIECES):
        start, size = _piece(length, k)
        codes.append(F.xxhash64(length, F.lit(k), F.substring(name, start, size)))
    return F.when(length > SHORT_NAME - MAX_DISTANCE, F.array(*codes)).otherwise(F.array().cast("array<bigint>"))


def _places_of_pieces(name: Column) -> Column:
    """What stands in a long name wherever a close name's pieces could be."""
    shifts = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    codes = []
    for k in range(_PIECES):
        for longer in shifts:
            other = F.length(name) + longer
            start, size = _piece(other, k)
            codes += [F.xxhash64(other, F.lit(k), F.substring(name, F.greatest(start + s, F.lit(1)), size)) for s in shifts]
    long = F.length(name) > SHORT_NAME - MAX_DISTANCE
    return F.when(long, F.array_distinct(F.array(*codes))).otherwise(F.array().cast("array<bigint>"))


def _with_a_gap(name: Column) -> Column:
    """A name with a gap for one of its letters or between two, for every place: names with a gap in common are one letter apart."""
    places = F.sequence(F.lit(1), F.length(name) + 1)

    def gap(skipped: int):
        return lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.lit("\0"), F.substring(name, i + skipped, F.length(name))))

    return F.array_distinct(F.concat(F.transform(places, gap(0)), F.transform(F.slice(places, F.lit(1), F.length(name)), gap(1))))


def _one_letter_apart(names: DataFrame) -> DataFrame:
    """``(id, other_id)``: the smallest id one letter away from each of ``names (key, id)`` of up to ``SHORT_NAME`` letters.

    No pairs are made: the names that fit a gap differ in one letter only, so
    there are few, and each needs just the smallest id besides its own.
    """
    key = F.col("key")
    gaps = names.where(F.length(key) <= SHORT_NAME).select(F.explode(_with_a_gap(key)).alias("code"), "id")
    fitting = Window.partitionBy("code").orderBy("id")
    smallest = F.first("id").over(fitting)
    other = F.when(F.col("id") == smallest, F.lead("id").over(fitting)).otherwise(smallest)
    return gaps.select("id", other.alias("other_id")).where("other_id is not null").groupBy("id").agg(F.min("other_id").alias("other_id"))


def possible_duplicates(people: DataFrame) -> DataFrame:
    """Each person of ``people`` (id, name) with the other person whose name is closest.

    Rows of equal id are one person.  Names are compared without outer spaces
    and in lower case; people without a name are left out, and so is everyone
    whose name is more than two letters away from all others.  Of equally close
    people the one with the smallest id is named.
    """
    checkpoint_root(people.sparkSession)
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    persons = people.groupBy("id").agg(F.min("name").alias("name")).withColumn("key", normalize_key(F.col("name"))).where("key != ''").checkpoint()
    # However many people share a name, only the two smallest ids of it matter.
    by_id = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    names = (
        persons.select("key", "id", by_id.alias("_n")).where("_n <= 2")
        .groupBy("key").agg(F.min("id").alias("id"), F.max("id").alias("second"), (F.count("*") > 1).alias("shared"))
        .repartition(tasks, "key")  # a name has over a hundred codes, so small packs of names are enough for a task
        .checkpoint()
    )
    shared = names.where("shared").select("key", F.col("id").alias("first"), "second")
    same_name = persons.join(shared, "key").select(
        "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("other_id"), F.lit(0).alias("distance")
    )
    near = _one_letter_apart(names.select("key", "id")).checkpoint()
    # All names one letter away from a name shorter than SHORT_NAME have been seen; the others are still looked up.
    settled = names.join(near, "id").where((F.length("key") < SHORT_NAME) & ~F.col("shared")).select("id", "other_id", F.lit(1).alias("distance"))
    open_names = names.where("not shared").join(settled.select("id"), "id", "left_anti").repartition(tasks, "key")

    key = F.col("key")
    entries = names.select(F.explode(F.concat(_remainders(key), _pieces(key))).alias("code"), key.alias("other_key"), F.col("id").alias("other_id"))
    lookups = open_names.select(F.explode(F.concat(_remainders(key), _places_of_pieces(key))).alias("code"), "key", "id")
    distance = F.levenshtein("key", "other_key", MAX_DISTANCE)  # -1 if they are further apart
    # Spark takes the codes for as small as the names and would send them all to every task, through the driver.
    close_name = (
        lookups.hint("merge").join(entries.hint("merge"), "code").where(key != F.col("other_key")).withColumn("distance", distance).where("distance > 0")
        .groupBy("id").agg(F.min(F.struct("distance", "other_id")).alias("best")).select("id", "best.other_id", "best.distance")
    )
    found = same_name.unionByName(settled).unionByName(close_name)
    others = persons.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"))
    return found.join(persons.select("id", "name"), "id").join(others, "other_id").select("id", "name", "other_id", "other_name", "distance")


def possible_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """People of the roster with the person whose name is closest, at most two letters apart."""
    return possible_duplicates(read_table(spark, folder, "person_demo").select("id", "name"))
