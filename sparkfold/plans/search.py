"""A search index of a text corpus: which documents hold a word, and how much it says about them.

The stored index is a Parquet table in folders by a hash of the word, each sorted by word. A search
filters on the hashes of its words, so Spark opens those folders only, and within them
skips the row groups of other words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkfold.functions.text import WORD_SEPARATORS
from sparkfold.operators.relational import spread_lookup
from sparkfold.sources.sinks import publish
from sparkfold.tables import read_table

BUCKETS = 256


def index_of(documents: DataFrame, min_len: int = 4) -> DataFrame:
    """``word``, ``doc_id``, ``n``, ``n_docs`` and ``weight``: one row per word and document that holds it.

    Words are runs of letters and numbers of at least ``min_len`` code points, lower-cased. The
    weight is the word's count in the document times the logarithm of how rare it is: all
    documents over those that hold it. A word found everywhere weighs nothing.
    """
    words = F.explode(F.split("text", WORD_SEPARATORS, -1)).alias("word")
    counts = (documents.select("doc_id", words).where(F.length("word") >= min_len)
                       .groupBy(F.lower("word").alias("word"), "doc_id").agg(F.count("*").alias("n")))
    spread = counts.groupBy("word").agg(F.count("*").alias("n_docs"))
    weight = F.col("n") * F.log(F.lit(documents.count()) / F.col("n_docs"))
    return spread_lookup(counts, spread, "word").select("word", "doc_id", "n", "n_docs", weight.alias("weight"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(index: DataFrame, path: str) -> str:
    """Store an index; fails if ``path`` exists. A frequent word may fill several files of its folder."""
    rows = index.withColumn("bucket", _bucket(F.col("word")))
    ordered = rows.repartitionByRange("bucket", "word", "doc_id").sortWithinPartitions("bucket", "word", "doc_id")
    return publish(index.sparkSession, path, lambda p: ordered.write.partitionBy("bucket").parquet(p))


def entries_of(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """The rows of a stored index for the given words, read from their folders only."""
    wanted = [w.lower() for w in words]
    buckets = [r[0] for r in spark.createDataFrame([(w,) for w in wanted], "word string").select(_bucket(F.col("word"))).collect()]
    return spark.read.parquet(path).where(F.col("bucket").isin(buckets) & F.col("word").isin(wanted)).drop("bucket")


def search(spark: SparkSession, path: str, words: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` documents in which the words together weigh most: ``doc_id``, ``found`` words and ``weight``."""
    return (entries_of(spark, path, words).groupBy("doc_id")
            .agg(F.count("*").alias("found"), F.sum("weight").alias("weight"))
            .orderBy(F.desc("weight"), "doc_id").limit(max(k, 1)))


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    return index_of(read_table(spark, folder, "documents").select("doc_id", "text"))


SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM documents
), c AS (
  SELECT lower(word) AS word, doc_id, count(*) AS n FROM w WHERE length(word) >= 4 GROUP BY 1, 2
)
SELECT word, doc_id, n, count(*) OVER (PARTITION BY word) AS n_docs,
       n * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""
