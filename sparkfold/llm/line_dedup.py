"""Removing lines that many documents share: banners, notices, navigation text.

Lines are exploded and normalised, each key is reduced to a 96-bit hash, and the distinct
documents of every hash are counted with partial aggregates, so a line found in a third of
all documents costs one row per task. Only the positions of lines to drop travel back to the
documents, where the remaining lines are put together in their old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.llm.saved import saved
from sparkfold.tables import read_table

ASCII_SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z lower-cased and other letters as they are."""
    bare = F.btrim(line, F.lit(ASCII_SPACES))
    return (F.when(F.octet_length(bare) == F.length(bare), F.lower(bare))
             .otherwise(F.translate(bare, CAPITALS, CAPITALS.lower())))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending 0-based positions ``dropped``, as runs between them."""
    def run(all_lines: Column, i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(all_lines))
        return F.slice(all_lines, start + 1, end - start)

    # Wrapping the lines in an array binds them to a variable: they are split once, not once per run.
    return F.get(F.transform(F.array(lines), lambda all_lines: F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: run(all_lines, i)))), F.lit(0))


def drop_shared_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with ``text`` freed of shared lines, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stays only in the document with the largest id that holds it
    (every occurrence there stays). A null text counts as one empty line. Rows that repeat a
    document id count as one document; rows with a null id count as none and keep no shared
    line. A document that loses every line has an empty text. All other columns stay; input
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    rows = boxed(documents, id=F.col(doc_id), body=F.coalesce(F.col(text), F.lit("")))
    bodies = rows.select("id", "body", F.xxhash64("body").alias("body_hash"))
    lines = (bodies.select("id", "body_hash", F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
                   .where(F.length("line") >= min_chars)
                   .select("id", "body_hash", "pos", line_key(F.col("line")).alias("key"))
                   .where(F.length("key") >= min_chars)
                   .select("id", "body_hash", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))
    # Written first: Spark can split a very common line's part of the join only if neither side is an aggregate.
    shared = saved(lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
                        .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"), "shared_lines")
    # Identical rows lose the same lines, so positions are gathered per document id and text.
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
                    .groupBy("id", "body_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    dropped = dropped.select(F.col("id").alias("d_id"), F.col("body_hash").alias("d_hash"), "dropped")
    found = rows.join(dropped, F.col("id").eqNullSafe(F.col("d_id"))
                      & (F.xxhash64("body") == F.col("d_hash")), "left")
    kept = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(
        F.array_join(_without(F.split("body", "\n", -1), F.col("dropped")), "\n"))
    n_lines = F.octet_length("body") - F.octet_length(F.replace("body", F.lit("\n"), F.lit(""))) + 1
    return unboxed(found, documents.columns, {
        text: kept, "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")})


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and the hash of what is left, for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(documents)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
