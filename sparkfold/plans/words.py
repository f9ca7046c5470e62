"""Word-frequency reports over a text corpus.

Tokenising is a generator (split + explode) followed by a grouped count whose partial
phase runs before the shuffle, so a very frequent word costs one row per task. Ranked
reports keep only k rows per partition before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.functions.text import RAW_SEPARATORS, line_count, normalised_words, raw_tokens
from sparkfold.operators.relational import top_k
from sparkfold.tables import read_table


def count_words(words: DataFrame, col: str = "word") -> DataFrame:
    return words.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def word_count_of(documents: DataFrame) -> DataFrame:
    """Occurrences of every raw, case-sensitive token."""
    return count_words(raw_tokens(documents))


def word_count_filtered_of(documents: DataFrame, min_len: int = 4, min_count: int = 4) -> DataFrame:
    """Normalised words of at least ``min_len`` letters seen at least ``min_count`` times."""
    return count_words(normalised_words(documents, min_len)).where(F.col("n") >= min_count)


def top_words_of(documents: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw tokens; ties go to the smaller word."""
    best = top_k(word_count_of(documents), [F.col("n").desc(), F.col("word").asc()], k)
    return best.select("rank", "word", "n")


def most_frequent_word_of(documents: DataFrame, min_len: int = 5, min_count: int = 10) -> DataFrame:
    """The most frequent normalised word of ``min_len``+ letters among those seen ``min_count``+ times."""
    counts = word_count_filtered_of(documents, min_len, min_count)
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], 1).select("word", "n")


def repeated_words_of(documents: DataFrame, min_count: int = 2) -> DataFrame:
    return word_count_of(documents).where(F.col("n") >= min_count)


def words_sorted_desc_of(documents: DataFrame) -> DataFrame:
    """Word counts in descending code-point order of the word."""
    return word_count_of(documents).orderBy(F.col("word").desc())


def word_count_profile_of(documents: DataFrame) -> DataFrame:
    """One row: lines read, tokens emitted and distinct tokens, in a single pass.

    Each document's line count rides on its first exploded piece, so one grouped count
    per word (with its partial phase) yields all three totals.
    """
    pieces = F.split(F.coalesce(F.col("text"), F.lit("")), RAW_SEPARATORS, -1)
    rows = documents.select(line_count(F.col("text")).alias("lines"),
                            F.posexplode(pieces).alias("pos", "piece"))
    rows = rows.select(F.when(F.col("pos") == 0, F.col("lines")).otherwise(F.lit(0)).alias("lines"),
                       F.when(F.col("piece") != "", F.col("piece")).alias("word"))
    per_word = rows.groupBy("word").agg(F.count("word").alias("n"), F.sum("lines").alias("lines"))
    return per_word.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
                        F.count("word").alias("distinct_words"))


def distinct_words_approx_of(documents: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of the number of distinct raw tokens (DataSketches HLL, 2^lg_k buckets)."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("word"), lg_k))
    return raw_tokens(documents).agg(est.cast("double").alias("distinct_words_est"))


def top_words_approx_of(documents: DataFrame, k: int = 10, candidates: int = 100,
                        tracked: int = 10000) -> DataFrame:
    """The k most frequent raw tokens, found in bounded memory.

    A frequent-items sketch of ``tracked`` counters proposes ``candidates`` words; a second pass
    counts exactly those. A word is missed only if its count is within the sketch's error.
    """
    k = max(int(k), 1)
    tokens = raw_tokens(documents)
    proposed = tokens.agg(F.expr(f"approx_top_k(word, {max(candidates, k)}, {max(tracked, k)})").alias("top"))
    proposed = proposed.select(F.explode("top.item").alias("word"))
    best = count_words(tokens.join(F.broadcast(proposed), "word")).orderBy(F.col("n").desc(), "word").limit(k)
    return best.select("word", F.col("n").cast("double").alias("n_est"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("text")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_of(_documents(spark, folder))


def word_count_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_filtered_of(_documents(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_words_of(_documents(spark, folder), k)


def most_frequent_word(spark: SparkSession, folder: str) -> DataFrame:
    return most_frequent_word_of(_documents(spark, folder))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_words_of(_documents(spark, folder))


def words_sorted_desc(spark: SparkSession, folder: str) -> DataFrame:
    return words_sorted_desc_of(_documents(spark, folder))


def word_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_profile_of(_documents(spark, folder))


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_words_approx_of(_documents(spark, folder))


def top_words_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_words_approx_of(_documents(spark, folder), k)


# DuckDB statements of the same results.

_RAW_TOKENS = r"""t AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM documents)"""

WORD_COUNT_SQL = "WITH " + _RAW_TOKENS + " SELECT word, count(*) AS n FROM t GROUP BY 1"

TOP_WORDS_SQL = ("WITH " + _RAW_TOKENS + r""", c AS (SELECT word, count(*) AS n FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 10""")

REPEATED_WORDS_SQL = "WITH " + _RAW_TOKENS + " SELECT word, count(*) AS n FROM t GROUP BY 1 HAVING count(*) >= 2"

WORDS_SORTED_DESC_SQL = "WITH " + _RAW_TOKENS + " SELECT word, count(*) AS n FROM t GROUP BY 1 ORDER BY word DESC"

WORD_COUNT_FILTERED_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS piece FROM documents)
SELECT lower(piece) AS word, count(*) AS n FROM t WHERE length(piece) >= 4 GROUP BY 1 HAVING count(*) >= 4
"""

MOST_FREQUENT_WORD_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS piece FROM documents),
c AS (SELECT lower(piece) AS word, count(*) AS n FROM t WHERE length(piece) >= 5 GROUP BY 1 HAVING count(*) >= 10)
SELECT word, n FROM c ORDER BY n DESC, word ASC LIMIT 1
"""

WORD_COUNT_PROFILE_SQL = r"""
WITH l AS (
  SELECT CAST(coalesce(sum(CASE WHEN text IS NULL OR text = '' THEN 0
         ELSE len(regexp_extract_all(text, '\r\n|\r|\n')) + 1
              - CASE WHEN suffix(text, chr(10)) OR suffix(text, chr(13)) THEN 1 ELSE 0 END END), 0) AS BIGINT) AS lines
  FROM documents
), t AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM documents)
SELECT l.lines, (SELECT count(*) FROM t) AS tokens, (SELECT count(DISTINCT word) FROM t) AS distinct_words FROM l
"""
