"""Finding test items of benchmarks in training documents, edited copies included.

Short word windows of the test items are counted in the corpus. The rarer half of each item's
windows are its seeds; the others are too common to tell anything alone and count only in pairs,
two at the same distance in item and document. Seeds join the documents to the items. Around each
seed found, the words of the document are aligned with those of the item by Smith-Waterman, which
allows for changed, missing and added words. Seeds are ranked within their item, so frequent
copies are found like single ones.

The corpus is read twice, whatever the size of the benchmark. Tasks get no test items, only
filters of fixed size that tell which windows can belong to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import Texts, find_words, mix, span_hashes, text_blocks, window_hashes
from sparkfold.tables import read_table

MATCH, CHANGE, GAP = 2, -1, -1
CELLS = 1 << 20  # of alignment tables worked on at once
SURE_WORDS = 8  # that any match is worth at least; shorter items are found whole only
REACH = 8  # words between the two common windows of a pair, at most
FILTER_BITS = 27  # a filter takes 16 MB in a task
PROBES = (0, 19, 37)  # the bits of a hash from which its places in a filter are read


def key_filter(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bloom filter of the hashes in column ``key``: its 64-bit slots that hold anything, and their bits."""
    places = [F.expr(f"shiftrightunsigned(key, {p}) & {2**FILTER_BITS - 1}L") for p in PROBES]
    slots = (keys.select(F.explode(F.array(*places)).alias("place"))
                 .groupBy(F.expr("place >> 6").alias("slot"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    return slots["slot"].to_numpy(), slots["bits"].to_numpy().view(np.uint64)


def filled(slots: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    table = np.zeros(2**FILTER_BITS // 64, np.uint64)
    table[slots[0]] = slots[1]
    return table


def held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys that the filter holds, with few others."""
    at = np.arange(len(keys))
    for probe in PROBES:
        place = (keys[at] >> np.uint64(probe)) & np.uint64(2**FILTER_BITS - 1)
        at = at[(table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return at


def pair_keys(one: np.ndarray, two: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
    """Hashes of two windows and the number of words between their beginnings."""
    return mix(one + mix(two + np.asarray(distance).astype(np.uint64), 31), 32)


def text_windows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and each text's first word, window hashes and each text's first window."""
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.start, words.end, lower=True)
    return hashes, words.offsets, *window_hashes(hashes, words.offsets, size)


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each passage with its item, as a share of a full match."""
    scores = np.zeros(len(items))
    order = np.argsort([len(i) for i in items], kind="stable")
    at = 0
    while at < len(order):
        widest, to = 1, at
        while to < len(order) and (to == at or (to - at + 1) * max(widest, len(passages[order[to]])) <= CELLS):
            widest = max(widest, len(passages[order[to]]))
            to += 1
        batch, tallest = order[at:to], len(items[order[to - 1]])
        # Padding never matches: hashes are compared only where both sides have a word.
        text, item = np.zeros((len(batch), widest), np.uint64), np.zeros((len(batch), tallest), np.uint64)
        real, tall = np.zeros(text.shape, bool), np.zeros(item.shape, bool)
        for k, i in enumerate(batch):
            text[k, :len(passages[i])], real[k, :len(passages[i])] = passages[i], True
            item[k, :len(items[i])], tall[k, :len(items[i])] = items[i], True
        above, best = np.zeros((len(batch), widest + 1), np.int32), np.zeros(len(batch), np.int32)
        steps = np.arange(widest + 1, dtype=np.int32) * -GAP
        for row in range(tallest):
            same = (text == item[:, row:row + 1]) & real & tall[:, row:row + 1]
            here = np.maximum(above + GAP, 0)
            here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(same, MATCH, CHANGE))
            above = np.maximum.accumulate(here + steps, 1) - steps
            best = np.maximum(best, above.max(1))
        scores[batch] = best / [max(MATCH * len(items[i]), 1) for i in batch]
        at = to
    return scores


def _item_words():
    @F.arrow_udf("binary")
    def words(column: pa.Array) -> pa.Array:
        """Word hashes of each text, eight bytes a word."""
        out = []
        for texts in text_blocks(column):
            hashes, offsets, _, _ = text_windows(texts, 1)
            out += [own.tobytes() for own in np.split(hashes, offsets[1:-1])]
        return pa.array(out, pa.binary())
    return words


def _item_windows(size: int):
    """Each window of each item, with the keys of its pairs with the next windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = np.frombuffer(words, np.uint64)
                own, _ = window_hashes(words, np.array([0, len(words)]), size)
                pairs = np.zeros((len(own), REACH), np.uint64)
                for d in range(1, min(REACH, len(own) - 1) + 1):
                    pairs[:-d, d - 1] = pair_keys(own[:-d], own[d:], d)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * REACH, pa.int32()),
                                                 pa.array(pairs.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), item, np.int64)), pa.array(np.arange(len(own))),
                     pa.array(own.view(np.int64)), lists], ["item", "place", "key", "pairs"])
    return windows


def _count_windows(slots: tuple[np.ndarray, np.ndarray], size: int):
    """How often each batch of texts holds the windows of a filter."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = filled(slots)
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for texts in text_blocks(batch.column(0)):
                windows = text_windows(texts, size)[2]
                found.append(windows[held(table, windows)])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["key", "n"])
    return counted


def item_seeds(items: DataFrame, texts: DataFrame, size: int) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Seeds of the items (``item``, ``place``, ``key``) and the filter of all their windows.

    A key is one of the rarer half of an item's windows, or a pair of two of the others.
    """
    windows = saved(items.select("item", "words").mapInArrow(
        _item_windows(size), "item long, place long, key long, pairs array<long>"), "item_windows")
    slots = key_filter(windows)
    counts = texts.mapInArrow(_count_windows(slots, size), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    item = Window.partitionBy("item")
    by_place = item.orderBy("place")
    rank = F.row_number().over(item.orderBy(F.coalesce("n", F.lit(0)), "place"))
    pairs = F.array(*[F.when(F.lead("common", d).over(by_place), F.col("pairs")[d - 1]) for d in range(1, REACH + 1)])
    seeds = (windows.join(counts, "key", "left")
                    .withColumn("common", rank > F.ceil(F.count("*").over(item) / 2))
                    .withColumn("keys", F.when(F.col("common"), F.array_compact(pairs)).otherwise(F.array("key")))
                    .select("item", "place", F.explode("keys").alias("key")))
    return saved(seeds, "item_seeds"), slots


def _seeded_column(windows: tuple[np.ndarray, np.ndarray], seeds: tuple[np.ndarray, np.ndarray], size: int):
    """Per text the seeds it may hold with their places, and its word hashes if there are any."""
    kind = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int64())]))

    def seeded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        window_table, seed_table = filled(windows), filled(seeds)
        for column in columns:
            words, found = [], []
            for texts in text_blocks(column):
                hashes, offsets, own, firsts = text_windows(texts, size)
                at = held(window_table, own)
                text = np.searchsorted(firsts, at, "right") - 1
                keys, places = [own[at]], [at]
                for k in range(1, min(REACH, len(at) - 1) + 1):
                    near = np.flatnonzero((at[k:] - at[:-k] <= REACH) & (text[k:] == text[:-k]))
                    keys.append(pair_keys(own[at[near]], own[at[near + k]], at[near + k] - at[near]))
                    places.append(at[near])
                keys, places = np.concatenate(keys), np.concatenate(places)
                sure = held(seed_table, keys)
                sure = sure[np.argsort(places[sure], kind="stable")]
                keys, places = keys[sure].view(np.int64), places[sure]
                bounds = np.searchsorted(places, firsts)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    words.append(hashes[offsets[i]:offsets[i + 1]].tobytes() if b > a else None)
                    found.append([{"key": k, "at": p} for k, p in zip(keys[a:b].tolist(),
                                                                      (places[a:b] - firsts[i]).tolist())])
            yield pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(found, kind)], ["words", "seeds"])
    return F.arrow_udf(seeded, "words binary, seeds array<struct<key:long,at:long>>").asNondeterministic()


def scores(passages: pa.Array, items: pa.Array, least: pa.Array) -> pa.Array:
    """Alignment scores of passages with items, 0 where they share too few words for the least score."""
    passages, items = ([np.frombuffer(b, np.uint64) for b in column.to_pylist()] for column in (passages, items))
    shared = np.array([np.isin(i, p).sum() for p, i in zip(passages, items)])
    likely = np.flatnonzero(shared >= least.to_numpy() * [len(i) for i in items])
    out = np.zeros(len(items))
    out[likely] = align([passages[k] for k in likely], [items[k] for k in likely])
    return pa.array(out)


def find_test_items(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5, seed_words: int = 3,
                    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """Pairs of documents and test items they hold: ``doc_id``, ``text_hash``, ``item_id``, ``score``, ``word_at``.

    ``score`` is the alignment's share of a full match, 1 for a whole copy; ``word_at`` is the
    word of the document near which the stretch begins. A stretch is found by a rare window of
    ``seed_words`` words that it shares with the item, or by two common ones. A match must be worth
    eight words or the whole item, so a common turn of phrase is no find. Items of fewer than
    ``seed_words`` words, null texts and empty texts match nothing. Repeated items and documents
    give one pair per distinct document id, text and item id.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    items = saved(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
                           .where("text is not null").distinct()
                           .select("item_id", _item_words()("text").alias("words"))
                           .withColumn("item", F.monotonically_increasing_id())
                           .withColumn("size", F.expr("cast(length(words) / 8 as long)")), "test_items")
    seeds, windows = item_seeds(items, rows.select("text"), seed_words)
    seeded = saved(rows.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               _seeded_column(windows, key_filter(seeds), seed_words)("text").alias("s"))
                       .select("doc_id", "text_hash", "s.*").where("words is not null")
                       .withColumn("row", F.monotonically_increasing_id()), "seeded_documents")
    # Stretches lie on a grid of half an item's length along the diagonal.
    grid = F.expr("size div 2 + 1")
    stretches = (seeded.select("row", F.inline("seeds")).join(seeds, "key").join(items.select("item", "size"), "item")
                       .select("row", "item", F.floor((F.col("at") - F.col("place")) / grid).alias("cell")).distinct())
    begin = F.greatest((F.col("cell") - 1) * grid, F.lit(0))
    length = (F.col("cell") + 2) * grid + F.col("size") - begin
    least = F.greatest(F.lit(min_score), F.least(SURE_WORDS / F.col("size"), F.lit(1.0)))
    passages = (stretches.join(seeded.select("row", "doc_id", "text_hash", "words"), "row")
                         .select("doc_id", "text_hash", "item", "cell", "words")
                         .join(items.withColumnRenamed("words", "item_words"), "item")
                         .select("doc_id", "text_hash", "item_id", begin.alias("word_at"), least.alias("least"), "item_words",
                                 F.substring("words", (8 * begin + 1).cast("int"), (8 * length).cast("int")).alias("passage")))
    score = F.arrow_udf(scores, "double").asNondeterministic()
    return (passages.withColumn("score", score("passage", "item_words", "least")).where("score >= least")
                    .groupBy("doc_id", "text_hash", "item_id")
                    .agg(F.max(F.struct("score", "word_at")).alias("best"))
                    .select("doc_id", "text_hash", "item_id", "best.score", "best.word_at"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                **options) -> DataFrame:
    """Documents that hold no test item; their columns stay as they are."""
    leaked = (find_test_items(documents, benchmark, doc_id=doc_id, text=text, **options)
              .select(F.col("doc_id").alias("_leaked_id"), F.col("text_hash").alias("_leaked_hash")).distinct())
    return documents.join(leaked, documents[doc_id].eqNullSafe(F.col("_leaked_id"))
                          & (F.xxhash64(F.coalesce(documents[text], F.lit(""))) == F.col("_leaked_hash")), "left_anti")


def leaked_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item, with the item and the score of the match."""
    return find_test_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
