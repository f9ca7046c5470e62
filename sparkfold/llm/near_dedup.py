"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle is hashed into one
of them, and the least hash stays; later rounds reach only coordinates that are still empty,
and a last series of rounds fills what remains one by one. So every coordinate is filled
after about as much work as reading the shingles, two texts agree in a coordinate with
probability equal to their similarity, and the agreements concentrate around it.

Texts with equal shingle sets form one class, so exact copies are never compared. Classes that
share a band of coordinates are candidates. Each is first compared with the least class of its
bucket only; pairs within a bucket are compared further only where these links have not
connected them already. In a large bucket most classes belong to one component by then. They are
compared block by block with the others inside tasks, which return true links only, so neither
pairs nor copies of rows grow with the square of a group. A link counts only if the full shingle
sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.components import connected_components
from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import find_words, mix, shingle_sets, span_hashes, text_blocks
from sparkfold.tables import read_table

BANDS, BAND_ROWS = 42, 6  # misses a pair of similarity 0.8 once in 300,000, one of 0.85 once in 200 million

SMALL_BUCKET = 16  # pairs of smaller buckets are joined, those of larger ones compared in blocks
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20  # bounds on the average block


def sketches(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per text; rows of texts without shingles mean nothing."""
    n_texts = len(offsets) - 1
    least = np.full(n_texts * size, 2**64 - 1, np.uint64)
    filled = np.zeros(n_texts * size, bool)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    for turn in range(2 * size):
        hashes = mix(shingles, turn + 1)
        if turn < size:
            bins = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        slots = text * size + bins
        free = ~filled[slots]
        np.minimum.at(least, slots[free], hashes[free])
        filled[slots] = True
        unfinished = ~filled.reshape(n_texts, size).all(1)[text]
        shingles, text = shingles[unfinished], text[unfinished]
        if not len(shingles):
            break
    return least.reshape(n_texts, size)


def _sketch_column(shingle_words: int, bands: int, rows: int):
    @F.arrow_udf("n long, h1 long, h2 long, bands array<long>")
    def sketched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for texts in text_blocks(column):
                words = find_words(texts)
                hashes = span_hashes(texts.data, words.start, words.end, lower=True)
                sets, offsets = shingle_sets(hashes, words.offsets, shingle_words)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets, seed))]) for seed in (11, 12)]
                values = sketches(sets, offsets, bands * rows).reshape(-1, bands, rows)
                keys = np.zeros(values.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
                for row in range(rows):
                    keys = mix(keys + values[:, :, row], 21)
                parts.append([np.diff(offsets), *[(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums],
                              keys.view(np.int64)])
            n, h1, h2, keys = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands, pa.int32()), keys.ravel())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(h1), pa.array(h2), lists],
                                             ["n", "h1", "h2", "bands"])
    return sketched.asNondeterministic()


def text_sets(column: pa.Array | pa.ChunkedArray, shingle_words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for texts in text_blocks(column):
        words = find_words(texts)
        hashes = span_hashes(texts.data, words.start, words.end, lower=True)
        sets, offsets = shingle_sets(hashes, words.offsets, shingle_words)
        yield from np.split(sets, offsets[1:-1])


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _similar_column(shingle_words: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(text_sets(left, shingle_words), text_sets(right, shingle_words))
        return pa.array([are_similar(a, b, percent) for a, b in pairs], pa.bool_())
    return similar.asNondeterministic()


def _block_links(shingle_words: int, percent: int):
    """Links between two blocks of a bucket (or within one) that join different components.

    A pair that shares several bands is compared in the first of them only.
    """
    def links(table: pa.Table) -> pa.Table:
        block, one, two = (table[c].to_numpy() for c in ("block", "one", "two"))
        sets, root = list(text_sets(table["text"], shingle_words)), table["root"].to_numpy().copy()
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        here = int(np.flatnonzero((bands == table["band"][0].as_py()).all(0))[0])
        size, c, found = np.array([len(s) for s in sets]), table["c"].to_numpy(), []
        for i in np.flatnonzero(block == one[0]).tolist():
            others = (block == two[0]) & (root != root[i]) & (
                100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
            if one[0] == two[0]:
                others[:i] = False
            others = np.flatnonzero(others)
            others = others[~(bands[others, :here] == bands[i, :here]).any(1)]
            for j in others.tolist():
                if root[i] != root[j] and are_similar(sets[i], sets[j], percent):
                    found.append((c[i], c[j]))
                    root[root == root[j]] = root[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return links


def group_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                      band_rows: int = BAND_ROWS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``group_id``, ``component_id``, ``kept``.

    Words are split at ASCII white space and A to Z lower-cased. Two documents are linked if
    their sets of distinct shingles share at least ``percent`` percent of their union; a text
    of fewer than ``shingle_words`` words is one shingle. ``component_id`` is the least document
    id that links lead to and ``kept`` marks the document that bears it. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows may repeat a document id; then
    several rows can be kept, all with one ``group_id`` (null for texts without shingles).
    """
    base = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = saved(base.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             _sketch_column(shingle_words, bands, band_rows)(F.col("text")).alias("s"))
                     .select("doc_id", "text_hash", "s.*"), "sketches")
    # A class is a distinct shingle set. Its number is fixed once the table is written.
    classes = saved(rows.where("n > 0").groupBy("h1", "h2", "n")
                        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"),
                             F.min(F.struct("doc_id", "text_hash")).alias("source"))
                        .withColumn("c", F.monotonically_increasing_id()), "classes")
    members = classes.select("c", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("k"), F.min("c").alias("hub")).where("k > 1")
    buckets = saved(members.join(shared.select("band", "hub"), "band"), "buckets")

    sources = buckets.select("c").distinct().join(classes.select("c", "source"), "c")
    texts = saved(base.withColumn("hash", F.xxhash64("text"))
                      .join(sources, F.col("doc_id").eqNullSafe(F.col("source.doc_id"))
                            & (F.col("hash") == F.col("source.text_hash")))
                      .groupBy("c").agg(F.first("text").alias("text")), "texts")
    similar = _similar_column(shingle_words, percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("c").alias("a"), F.col("text").alias("text_a")), "a")
                     .join(texts.select(F.col("c").alias("b"), F.col("text").alias("text_b")), "b")
                     .select("a", "b", similar("text_a", "text_b").alias("similar"))
                     .where("similar").select("a", "b"))

    links = saved(confirmed(buckets.where("c != hub").select(F.col("c").alias("a"), F.col("hub").alias("b"))
                                   .distinct()), "confirmed")
    roots = saved(connected_components(links), "roots")
    # Pairs that share a bucket but no component yet, where sizes allow the similarity.
    placed = (buckets.join(roots.withColumnRenamed("node", "c"), "c", "left")
                     .select("band", "c", "n", F.coalesce("root", "c").alias("root")))
    parts = placed.groupBy("band", "root").agg(F.count("*").alias("k"), F.sum("n").alias("n"))
    still_open = (parts.groupBy("band")
                       .agg(F.max(F.struct("k", "n", "root")).alias("main"), F.sum("k").alias("k"),
                            F.sum("n").alias("all_n"), F.count("*").alias("roots")).where("roots > 1")
                       .select("band", "k", "main", F.struct((F.col("k") - F.col("main.k")).alias("k"),
                                                             (F.col("all_n") - F.col("main.n")).alias("n")).alias("rest")))
    placed = saved(placed.join(still_open, "band"), "open_buckets")
    small = placed.where(F.col("k") <= SMALL_BUCKET)
    other = small.select("band", F.col("c").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b"))
    pairs = (small.join(other, "band").where((F.col("root") < F.col("root_b"))
                                             & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")))
                  .select(F.col("c").alias("a"), "b").distinct())
    # The rest of a bucket meets itself and the main component, whose classes never meet each other.
    rest, main = (F.greatest(F.ceil(F.col(f"{side}.k") / BLOCK_TEXTS), F.ceil(F.col(f"{side}.n") / BLOCK_SHINGLES))
                  for side in ("rest", "main"))
    in_main, place = F.col("root") == F.col("main.root"), F.xxhash64("c")
    large = (placed.where(F.col("k") > SMALL_BUCKET)
                   .withColumn("block", F.when(in_main, rest + F.pmod(place, main)).otherwise(F.pmod(place, rest)))
                   .withColumn("with", F.explode(F.sequence(F.lit(0), F.when(in_main, rest).otherwise(rest + main) - 1)))
                   .select("band", "c", "root", "block", F.least("block", "with").alias("one"),
                           F.greatest("block", "with").alias("two"))
                   .join(texts, "c").join(classes.select("c", "bands"), "c"))
    in_blocks = large.groupBy("band", "one", "two").applyInArrow(_block_links(shingle_words, percent), "a long, b long")
    more = saved(confirmed(pairs).union(in_blocks), "confirmed")
    if not more.isEmpty():
        roots = saved(connected_components(links.union(more)), "roots")

    grouped = (classes.select("h1", "h2", "n", "c", "first_id")
                      .join(roots.withColumnRenamed("node", "c"), "c", "left")
                      .withColumn("group_id", F.coalesce("root", "c")))
    least = grouped.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(least, "group_id").select("h1", "h2", "n", "group_id", "component_id")
    result = rows.drop("bands").join(known, ["h1", "h2", "n"], "left")
    component = F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "group_id",
                         component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Documents without near copies: of each group one row stays, with all its columns.

    Texts without words are no copies of each other; all of them stay.
    """
    groups = group_near_copies(documents, doc_id=doc_id, text=text, **options)
    chosen = (groups.where("kept and group_id is not null").groupBy("group_id")
                    .agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*"))
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"),
                            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    spaces = " \t\n\x0b\f\r"
    wordless = F.btrim(F.coalesce(F.col(f"row.`{text}`"), F.lit("")), F.lit(spaces)) == ""
    first = (rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
                 .groupBy("id", "hash").agg(F.first("row").alias("row")))
    return first.select("row.*").unionByName(rows.where(wordless).select("row.*"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by at least 80 percent."""
    groups = group_near_copies(read_table(spark, folder, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
