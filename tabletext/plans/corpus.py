"""Corpus statistics over a table of text lines.

Lines are tokenized by built-in Spark expressions (see
:mod:`tabletext.functions.text`), so tokenizing stays inside generated code.
Word counts are hash aggregates with a map-side combine, so the most common
words never pile up in one task.  Ranks over the whole vocabulary come from
a distributed sort plus per-partition offsets rather than a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.functions.sampling import in_hash_sample
from tabletext.functions.text import code_point_length, dehyphenated_tokens, is_stop_word, space_tokens
from tabletext.operators.ranking import first_rows, top_per_group, top_share, with_position
from tabletext.operators.sampling import sample_fixed, sample_fraction
from tabletext.operators.sketches import approx_distinct, frequent_items
from tabletext.session import checkpoint_root, fresh_folder
from tabletext.sources.tables import read_table
from tabletext.sources.text import corpus_lines, read_numbered_lines, read_written_lines, write_lines

SAMPLE_SEED = 123
SAMPLE_FRACTION = 0.01
TOP_FRACTION = 0.5
FIRST_N = 10
DISTINCTIVE_WORDS = 10
LINE_TAG = "corpus"


def line_tokens(lines: DataFrame, tokens=space_tokens) -> DataFrame:
    """One row per token: ``line_id``, ``pos`` (0-based within the line), ``token``."""
    return lines.select("line_id", F.posexplode(tokens("line")).alias("pos", "token"))


def kept_tokens(lines: DataFrame) -> DataFrame:
    """Space-split tokens without stop words; ``pos`` counts positions before removal."""
    return line_tokens(lines).where(~is_stop_word("token"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each distinct token: ``word``, ``count``."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_counts_by_source(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct kept token per source: ``source``, ``word``, ``count``."""
    tokens = lines.select("source", F.explode(space_tokens("line")).alias("token")).where(~is_stop_word("token"))
    return tokens.groupBy("source", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def distinctive_words(lines: DataFrame, n: int = DISTINCTIVE_WORDS) -> DataFrame:
    """The ``n`` words that set each source apart: ``source``, ``rank``, ``word``, ``count``, ``score``.

    A word scores its count in the source times the logarithm of all sources
    over those that have the word, so a word of every source scores 0.  Ties
    go to the smaller word.
    """
    sources = lines.agg(F.count_distinct("source")).scalar()
    counts = word_counts_by_source(lines)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    score = F.round(F.col("count") * F.log(sources / F.col("having")), 6)
    scored = counts.join(spread, "word").select("source", "word", "count", score.alias("score"))
    best = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", best).where(F.col("rank") <= n).select("source", "rank", "word", "count", "score")


def frequency_histogram(counts: DataFrame) -> DataFrame:
    """For each word count, the number of distinct words having it."""
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("n_words"))


def frequency_order() -> list:
    """Count descending, then word ascending by code point."""
    return [F.desc("count"), F.asc("word")]


def ranked_words(counts: DataFrame) -> DataFrame:
    """Words by count descending then word ascending, with a gap-free 1-based ``rank``."""
    return with_position(counts, frequency_order(), "rank").select("word", "count", "rank")


def top_vocabulary(counts: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """The first ``floor(V * fraction)`` of the V distinct words in frequency order, with rank."""
    return top_share(counts, frequency_order(), fraction, "rank").select("word", "count", "rank")


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct space-split token, stop words included: ``token``, ``n``."""
    return line_tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def kept_word_counts(per_token: DataFrame) -> DataFrame:
    """Word counts derived from :func:`token_counts` by dropping the stop words."""
    return per_token.where(~is_stop_word("token")).select(F.col("token").alias("word"), F.col("n").alias("count"))


def summary(lines: DataFrame, per_token: DataFrame | None = None) -> DataFrame:
    """One row: lines, hash-sampled lines, tokens, tokens without stop words, distinct kept tokens.

    Lines are tokenized once: counting every distinct token (stop words
    included) gives the token total, the kept-token total and the number of
    distinct kept tokens in one grouped aggregate.  Line counts come from a
    plain scan and the token figures join them as one scalar subquery.  Pass
    ``per_token`` (from :func:`token_counts`) to reuse counts already made.
    """
    if per_token is None:
        per_token = token_counts(lines)
    stop = is_stop_word("token")
    token_stats = per_token.select(
        F.struct(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
            F.coalesce(F.sum(F.when(~stop, F.col("n"))), F.lit(0)).cast("bigint").alias("n_kept"),
            F.count_if(~stop).cast("bigint").alias("n_words"),
        )
    ).scalar()
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(in_hash_sample(SAMPLE_SEED, "line_id", SAMPLE_FRACTION)).alias("n_sampled"),
    )
    return line_stats.select(
        "n_lines",
        "n_sampled",
        token_stats.getField("n_tokens").alias("n_tokens"),
        token_stats.getField("n_kept").alias("n_kept"),
        token_stats.getField("n_words").alias("n_words"),
    )


def histogram_lines(counts: DataFrame) -> DataFrame:
    """Histogram rows formatted ``<count> , <number of words>``."""
    hist = frequency_histogram(counts)
    return hist.select(F.concat_ws(" , ", F.col("count").cast("string"), F.col("n_words").cast("string")).alias("line"))


def vocabulary_lines(top: DataFrame) -> DataFrame:
    """Ranked words formatted ``(<word>,<count>)``, unescaped, kept in rank order."""
    return top.select("rank", F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line"))


def parse_vocabulary_line(line: str = "line") -> tuple:
    """Split ``(<word>,<count>)`` at its last comma (words may hold commas)."""
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"
    return F.regexp_extract(line, pattern, 1), F.regexp_extract(line, pattern, 2).cast("bigint")


# Queries over a folder of tables.


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "book_lines")
    # A CSV corpus table holds its ids as text; order and hash them as numbers.
    return lines.select(F.col("line_id").cast("bigint").alias("line_id"), "source", "line")


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(kept_tokens(_lines(spark, folder)))


def tokenize_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's lower-cased tokens split at single spaces, with their positions."""
    return line_tokens(_lines(spark, folder))


def tokenize_dehyphenated(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's lower-cased tokens after deleting hyphens, split at commas and spaces."""
    return line_tokens(_lines(spark, folder), dehyphenated_tokens)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Space-split tokens without the stop words, with positions counted before removal."""
    return kept_tokens(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word after space splitting, lower-casing and stop-word removal."""
    return _counts(spark, folder)


def word_count_dehyphenated(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct dehyphenated token, stop words kept."""
    return word_counts(line_tokens(_lines(spark, folder), dehyphenated_tokens))


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per source file after stop-word removal."""
    return word_counts_by_source(_lines(spark, folder))


def distinctive_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each source file apart from the others."""
    return distinctive_words(_lines(spark, folder))


def frequency_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each word count, the number of distinct words with exactly that count."""
    return frequency_histogram(_counts(spark, folder))


def sort_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its count and gap-free rank (count descending, then word)."""
    return ranked_words(_counts(spark, folder))


def top_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent half of the distinct words: floor(V / 2) of V."""
    return top_vocabulary(_counts(spark, folder)).select("word", "count")


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines, hash-sampled lines, tokens, kept tokens and distinct words."""
    return summary(_lines(spark, folder))


def vocabulary_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept words estimated by HyperLogLog++ (relative standard error about 1.15%, so the 5% bound is over four standard errors)."""
    est = approx_distinct(kept_tokens(_lines(spark, folder)), "token", relative_sd=0.015)
    return est.select(F.col("estimate").alias("n_words_estimate"))


def top_words_approx(spark: SparkSession, folder: str, n: int = 100, counters: int = 1000) -> DataFrame:
    """The ``n`` most frequent kept words from per-task Misra-Gries summaries.

    With ``counters = 1000`` every estimate is within ``N / 1001`` (below
    0.1% of the kept tokens) of the exact count.
    """
    tokens = kept_tokens(_lines(spark, folder))
    return frequent_items(tokens, "token", n, counters).select(F.col("value").alias("word"), "est_count")


def top_per_group_query(spark: SparkSession, folder: str) -> DataFrame:
    """Longest line of each source (code points), ties to the smallest line id."""
    lines = _lines(spark, folder).select("source", "line_id", code_point_length("line").alias("n_chars"))
    return top_per_group(lines, ["source"], [-F.col("n_chars"), F.col("line_id")], ["line_id", "n_chars"])


def first_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lines with the smallest line ids."""
    return first_rows(_lines(spark, folder).select("line_id", "source", "line"), [F.col("line_id")], FIRST_N)


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's length in code points and the constant tag corpus."""
    return _lines(spark, folder).select("line_id", code_point_length("line").alias("n_chars"), F.lit(LINE_TAG).alias("tag"))


def sample_fraction_query(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent sample of lines by hash of seed and line id, the same on any partitioning."""
    lines = _lines(spark, folder).select("line_id", "source", "line")
    return sample_fraction(lines, "line_id", SAMPLE_FRACTION, SAMPLE_SEED)


def sample_fixed_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lines with the smallest hash of seed and line id."""
    lines = _lines(spark, folder).select("line_id", "source", "line")
    return sample_fixed(lines, "line_id", FIRST_N, SAMPLE_SEED)


def frequency_histogram_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the histogram as ``<count> , <words>`` text lines (failing if the folder exists); read back."""
    out = out or fresh_folder(spark, "frequency_histogram")
    write_lines(histogram_lines(_counts(spark, folder)), "line", out, mode="errorifexists")
    return read_written_lines(spark, out)


def top_vocabulary_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the top half of the vocabulary as ``(word,count)`` lines in rank order; read back with rank.

    The ranked rows already lie in rank order across partitions, and part
    files are numbered in partition order, so the files read in name order
    keep it.  The returned rank is each line's place in those files.
    """
    out = out or fresh_folder(spark, "top_vocabulary")
    write_lines(vocabulary_lines(top_vocabulary(_counts(spark, folder))), "line", out, mode="errorifexists")
    return read_numbered_lines(spark, out, "rank").orderBy("rank")


def corpus_statistics_job(spark: SparkSession, folder: str, out: str | None = None, corpus: str | None = None, tasks: int | None = None) -> DataFrame:
    """The whole corpus run.

    Reads the lines, counts lines, sampled lines, tokens and distinct words,
    writes the frequency histogram and the top half of the vocabulary, and
    returns the summary row with both output folders.  ``corpus`` names
    plain text files to use instead of the folder's corpus table.  Lines are tokenized
    once: the counts of every token (stop words included) are checkpointed
    and shared by the histogram, the ranking and the summary.

    Pass ``tasks`` to spread the lines over that many tasks first, which helps
    when the corpus lies in a few large pieces.
    """
    out = out or fresh_folder(spark, "corpus_statistics_job")
    lines = corpus_lines(spark, corpus) if corpus else _lines(spark, folder)
    if tasks:
        lines = lines.repartition(tasks, "line_id")
    checkpoint_root(spark)
    per_token = token_counts(lines).checkpoint(eager=True)
    counts = kept_word_counts(per_token)
    write_lines(histogram_lines(counts), "line", f"{out}/frequency_histogram", mode="errorifexists")
    top = vocabulary_lines(top_vocabulary(counts))
    write_lines(top, "line", f"{out}/top_vocabulary", mode="errorifexists")
    return summary(lines, per_token).select(
        "*",
        F.lit(f"{out}/frequency_histogram").alias("histogram_path"),
        F.lit(f"{out}/top_vocabulary").alias("top_vocabulary_path"),
    )


# Reference SQL (DuckDB).  DuckDB's lower() maps İ to a plain i and never
# produces a final sigma, so the SQL spells out those two rules of full
# Unicode lower-casing before calling it.

def lower_full_sql(x: str) -> str:
    sigma = rf"regexp_replace({x}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


_SPACE_TOKENS_SQL = f"""
WITH lowered AS (SELECT line_id, source, {lower_full_sql('line')} AS x FROM book_lines),
split AS (
  SELECT line_id, source,
    CASE WHEN x = '' THEN ['']
         WHEN regexp_replace(x, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(x, ' +$', ''), ' ') END AS toks
  FROM lowered),
tokens AS (SELECT line_id, source, unnest(range(len(toks))) AS pos, unnest(toks) AS token FROM split),
kept AS (SELECT * FROM tokens WHERE token NOT IN ('the', 'is', 'are', 'a', 'an')),
counts AS (SELECT token AS word, count(*) AS count FROM kept GROUP BY token)
"""

TOKENIZE_SPACES_SQL = _SPACE_TOKENS_SQL + "SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM tokens"

REMOVE_STOPWORDS_SQL = _SPACE_TOKENS_SQL + "SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM kept"

WORD_COUNT_SQL = _SPACE_TOKENS_SQL + "SELECT word, count FROM counts"

WORD_COUNT_BY_SOURCE_SQL = _SPACE_TOKENS_SQL + "SELECT source, token AS word, count(*) AS count FROM kept GROUP BY source, token"

DISTINCTIVE_WORDS_SQL = _SPACE_TOKENS_SQL + """
, per_source AS (SELECT source, token AS word, count(*) AS count FROM kept GROUP BY source, token),
scored AS (
  SELECT *, round(count * ln((SELECT count(DISTINCT source) FROM book_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM per_source)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored QUALIFY rank <= 10
"""

FREQUENCY_HISTOGRAM_SQL = _SPACE_TOKENS_SQL + 'SELECT count, count(*) AS n_words FROM counts GROUP BY count'

FREQUENCY_HISTOGRAM_EXPORT_SQL = _SPACE_TOKENS_SQL + """
SELECT CAST(count AS VARCHAR) || ' , ' || CAST(count(*) AS VARCHAR) AS line FROM counts GROUP BY count
"""

SORT_BY_FREQUENCY_SQL = _SPACE_TOKENS_SQL + """
SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM counts ORDER BY rank
"""

TOP_FRACTION_SQL = _SPACE_TOKENS_SQL + """
SELECT word, count FROM (SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM counts)
WHERE rank <= (SELECT count(*) FROM counts) // 2
"""

TOP_VOCABULARY_EXPORT_SQL = _SPACE_TOKENS_SQL + """
SELECT rank, '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line
FROM (SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM counts)
WHERE rank <= (SELECT count(*) FROM counts) // 2 ORDER BY rank
"""

CORPUS_SUMMARY_SQL = _SPACE_TOKENS_SQL + """
SELECT
  (SELECT count(*) FROM book_lines) AS n_lines,
  (SELECT count(*) FROM book_lines
    WHERE CAST('0x' || substr(md5('123:' || CAST(line_id AS VARCHAR)), 1, 8) AS UBIGINT) < 42949672) AS n_sampled,
  (SELECT count(*) FROM tokens) AS n_tokens,
  (SELECT count(*) FROM kept) AS n_kept,
  (SELECT count(*) FROM counts) AS n_words
"""

TOKENIZE_DEHYPHENATED_SQL = f"""
WITH lowered AS (SELECT line_id, replace({lower_full_sql('line')}, '-', '') AS x FROM book_lines),
split AS (
  SELECT line_id,
    CASE WHEN x = '' THEN ['']
         WHEN regexp_replace(x, '[, ]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(x, '[, ]+$', ''), '[, ]') END AS toks
  FROM lowered)
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM split
"""

WORD_COUNT_DEHYPHENATED_SQL = f"""
WITH t AS ({TOKENIZE_DEHYPHENATED_SQL})
SELECT token AS word, count(*) AS count FROM t GROUP BY token
"""

TOP_PER_GROUP_SQL = """
SELECT source, line_id, n_chars FROM (
  SELECT source, line_id, CAST(length(line) AS INTEGER) AS n_chars,
    row_number() OVER (PARTITION BY source ORDER BY length(line) DESC, line_id ASC) AS rn
  FROM book_lines) WHERE rn = 1
"""

FIRST_ROWS_SQL = "SELECT line_id, source, line FROM book_lines ORDER BY line_id LIMIT 10"

DERIVE_COLUMN_SQL = "SELECT line_id, CAST(length(line) AS INTEGER) AS n_chars, 'corpus' AS tag FROM book_lines"

_LINE_HASH_SQL = "CAST('0x' || substr(md5('123:' || CAST(line_id AS VARCHAR)), 1, 8) AS UBIGINT)"

SAMPLE_FRACTION_SQL = f"SELECT line_id, source, line FROM book_lines WHERE {_LINE_HASH_SQL} < 42949672"

SAMPLE_FIXED_SQL = f"SELECT line_id, source, line FROM book_lines ORDER BY {_LINE_HASH_SQL}, line_id LIMIT 10"
