"""Phrases whose words meet more often than chance, from a weighted de Bruijn graph.

The nodes of the graph are word sequences, and every place in the corpus is an edge: the longest
sequence that starts there, of five words, or fewer where its piece of text ends. Only these
edges are counted and shuffled. The count of a shorter sequence follows from them: it is the
flow out of its node, the sum of all edges that begin with it, and the pieces that end with it.

Edges are sorted over ranges of the whole corpus, so that all edges of a node stand together
and one pass in order gives the flow of nodes of every length. A range may begin in the middle of
a node, however frequent it is; such parts are added up afterwards. Only sequences that are
frequent, or cut by a range's end, leave that pass.

Where all flow of a node runs through one edge, before or after it, the path is unary: the
node's sequence only occurs within the longer one. Such nodes are compacted into their edges.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import BLOCK_BYTES, LOWER, Texts, find_words, span_hashes, text_blocks
from sparkfold.tables import read_table

IS_BREAK, IS_GAP = np.zeros(256, bool), np.zeros(256, bool)
IS_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
IS_GAP[list(b".,;:!?\n\x0b\x0c\r \t")] = True

# Sequences are joined by zero bytes, which sort before all others. The control characters up to
# eight that a word may hold are written as bytes that UTF-8 never uses.
CONTROL, UNUSED = bytes(range(9)), bytes([*range(0xF8, 0x100), 0xC0])
CODED, DECODED = bytes.maketrans(CONTROL, UNUSED), bytes.maketrans(UNUSED, CONTROL)
CODED_LOWER = np.frombuffer(LOWER.tobytes().translate(CODED), np.uint8)


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans, end to end."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _short_blocks(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray]]:
    """Blocks of texts with the row of each; very long texts are parted where a piece ends."""
    for texts in text_blocks(column):
        rows = texts.first + np.arange(len(texts.offsets) - 1)
        if len(rows) > 1 or len(texts.data) <= 2 * BLOCK_BYTES:
            yield texts, rows
            continue
        breaks = np.flatnonzero(IS_BREAK[texts.data]) + 1
        wanted = np.arange(BLOCK_BYTES, len(texts.data), BLOCK_BYTES)
        cuts = np.unique(np.concatenate([[0], breaks[np.searchsorted(breaks, wanted[wanted <= breaks[-1:].sum()])],
                                         [len(texts.data)]])).astype(int)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield Texts(texts.first, texts.data[a:b], np.array([0, b - a])), rows


def _packed(columns: list[np.ndarray], largest: int) -> list[np.ndarray]:
    """The columns in as few sort keys as hold their numbers, most significant first."""
    together = max(62 // max(largest, 1).bit_length(), 1)
    keys = []
    for i in range(0, len(columns), together):
        key = columns[i].astype(np.int64)
        for column in columns[i + 1:i + together]:
            key = key * (largest + 1) + column
        keys.append(key)
    return keys


def edges_of_block(texts: Texts, groups: list[bytes], group_of: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct edges of a block in order, each after the name of its text's group: bytes, offsets and counts."""
    words = find_words(texts, IS_GAP)
    n = len(words.start)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32), np.zeros(0, np.int64)
    sizes = words.end - words.start + 1
    line = CODED_LOWER[_spans(np.append(texts.data, np.uint8(0)), words.start, sizes)]
    ends = np.cumsum(sizes)
    line[ends - 1] = 0

    text_of = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.offsets))
    piece = np.cumsum(IS_BREAK[texts.data], dtype=np.int32)[words.start]
    firsts = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text_of[1:] != text_of[:-1])))
    left = np.repeat(np.append(firsts[1:], n), np.diff(np.append(firsts, n))) - np.arange(n)  # words to the piece's end

    _, first, which = np.unique(span_hashes(line, ends - sizes, ends), return_index=True, return_inverse=True)
    whole = line.tobytes()
    spelt = [whole[a:b] for a, b in zip((ends - sizes)[first].tolist(), ends[first].tolist())]
    rank = np.zeros(len(spelt), np.int64)
    rank[sorted(range(len(spelt)), key=spelt.__getitem__)] = np.arange(1, len(spelt) + 1)
    number = np.append(rank[which], np.zeros(size, np.int64))
    # The order of the edges' bytes: that of their words, where an ended edge comes before longer ones.
    by_name = np.argsort(np.argsort(np.array([*groups, b""], object), kind="stable"))
    columns = [by_name[group_of[text_of]], *[number[k:n + k] * (left > k) for k in range(size)]]
    keys = _packed(columns, max(len(spelt), len(groups)))
    order = np.lexsort(keys[::-1])
    new = np.zeros(n, bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    at = np.flatnonzero(new)
    edge = order[at]

    name_sizes = np.array([len(name) + 1 for name in groups])
    names = np.frombuffer(b"".join(name + b"\0" for name in groups), np.uint8)
    own, stop = group_of[text_of[edge]], edge + np.minimum(size, left[edge]) - 1
    starts = np.stack([(len(line) + np.cumsum(name_sizes) - name_sizes)[own], (ends - sizes)[edge]], 1).ravel()
    lengths = np.stack([name_sizes[own], ends[stop] - 1 - starts[1::2]], 1).ravel()
    offsets = np.append(0, np.cumsum(lengths)[1::2]).astype(np.int32)
    return _spans(np.concatenate([line, names]), starts, lengths), offsets, np.diff(np.append(at, n))


def _edges(size: int, bounds: list[tuple[bytes, int]]):
    """Counted edges of all texts, each with the range between ``bounds`` that it lies in."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(0).dictionary_encode()
            groups = [name.encode().translate(CODED) for name in named.dictionary.to_pylist()]
            group_of = named.indices.to_numpy()
            for texts, rows in _short_blocks(batch.column(1)):
                data, offsets, counts = edges_of_block(texts, groups, group_of[rows], size)
                # An edge that many blocks hold may be cut by a bound; then blocks go to either side.
                block = zlib.crc32(texts.data[:256])
                place = lambda i: (data[offsets[i]:offsets[i + 1]].tobytes(), block)
                cuts = [bisect.bisect_left(range(len(counts)), bound, key=place) for bound in bounds]
                edge = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_pydict({
                    "edge": edge, "n": counts, "block": np.full(len(counts), block, np.int64),
                    "range": np.repeat(np.arange(len(cuts) + 1), np.diff([0, *cuts, len(counts)]))})
    return edges


def _flows(size: int, least: int):
    """Counts of all sequences that begin the sorted edges of a partition.

    A sequence is left out if it is rarer than ``least`` and no other partition can hold more of it.
    """
    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[bytes, int, bool] | None] = [None] * (size + 1)  # sequence, count, whether it is cut
        begun = False

        def table(found: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
            parts = [sequence.split(b"\0") for sequence, _, _ in found]
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([p[0].translate(DECODED).decode() for p in parts], pa.string()),
                "phrase": pa.array([b" ".join(p[1:]).translate(DECODED).decode() for p in parts], pa.string()),
                "words": pa.array([k for _, k, _ in found], pa.int32()),
                "n": pa.array([n for _, _, n in found], pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            _, bounds, data = batch.column(0).buffers()
            offsets = np.frombuffer(bounds, np.int32)[batch.column(0).offset:][:batch.num_rows + 1].astype(int)
            data, offsets = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
            counts, found = batch.column(1).to_numpy(), []
            zeros = np.append(np.flatnonzero(data == 0), 0)
            zero_at = np.searchsorted(zeros[:-1], offsets)
            length = np.diff(zero_at)  # words of each edge
            ends = np.stack([np.where(length > k, zeros[np.minimum(zero_at[:-1] + k, len(zeros) - 1)], offsets[1:])
                             for k in range(size + 1)])
            hashes = span_hashes(data, np.tile(offsets[:-1], size + 1), ends.ravel()).reshape(ends.shape)
            for k in range(size + 1):
                real = length >= k
                new = np.append(True, (hashes[k, 1:] != hashes[k, :-1]) | (real[1:] != real[:-1]))
                starts = np.flatnonzero(new)
                totals = np.add.reduceat(counts, starts)
                real = real[starts]
                sequence = lambda run: data[offsets[starts[run]]:ends[k, starts[run]]].tobytes()
                cut, before, final = not begun, pending[k], len(starts) - 1
                if before and real[0] and before[0] == sequence(0):
                    totals[0] += before[1]
                    cut = before[2]
                elif before and (before[2] or before[1] >= least):
                    found.append((before[0], k, before[1]))
                ready = real & (totals >= least)
                ready[0] |= real[0] and cut
                found += [(sequence(run), k, int(totals[run])) for run in np.flatnonzero(ready[:-1]).tolist()]
                pending[k] = (sequence(final), int(totals[final]), cut and not final) if real[final] else None
            begun = True
            if found:
                yield table(found)
        yield table([(p[0], k, p[1]) for k, p in enumerate(pending) if p])
    return flows


def _some(texts: DataFrame, rows: int = 1000) -> DataFrame:
    """About ``rows`` texts, chosen by their hash."""
    share = rows / max(texts.count(), 1)
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(10**9)) < int(min(share, 1) * 10**9))


def _even_bounds(edges: DataFrame, ranges: int, sample: int = 20_000) -> list[tuple[bytes, int]]:
    """Bounds of ranges that hold about as many rows each, from at most ``sample`` edges.

    They only decide which task does what, never the result.
    """
    order = F.xxhash64("edge", "block")
    some = edges.where(F.pmod(order, F.lit(16)) == 0).orderBy(order).limit(sample)
    rows = sorted((bytes(r.edge), r.block) for r in some.select("edge", "block").collect())
    return [rows[len(rows) * i // ranges] for i in range(1, ranges)] if rows else []


def frequent_sequences(documents: DataFrame, max_words: int = 5, min_count: int = 100,
                       lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: all word sequences found at least ``min_count`` times.

    The row of no words counts all words of a language. Texts are split into pieces at
    ``.,;:!?`` and line ends and into words at blanks and tabs, with A to Z lower-cased; no
    sequence spans two pieces. Null texts are empty, and a null language is ``und``.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def edges(rows: DataFrame, bounds: list[tuple[bytes, int]]) -> DataFrame:
        return rows.mapInArrow(_edges(max_words, bounds), "edge binary, n long, block long, range long")

    ordered = (edges(texts, _even_bounds(edges(_some(texts), []), ranges)).repartitionById(ranges, F.col("range").cast("int"))
               .select("edge", "n").sortWithinPartitions("edge"))
    return (ordered.mapInArrow(_flows(max_words, min_count), "lang string, phrase string, words int, n long")
                   .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def mine_phrases(documents: DataFrame, top: int = 2000, max_words: int = 5, min_count: int = 100,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of two or more words occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r``
    times among ``n`` words, and the score is 1000 a n / (l r), rounded down: 1000 times how
    much more often than chance the parts meet. The cut with the lowest score counts, the
    earliest in a tie. Phrases that occur only within a longer one are left to that one.
    See ``frequent_sequences`` for words, pieces and nulls; an empty table has no phrases.
    """
    counted = saved(frequent_sequences(documents, max_words, min_count, lang, text), "sequences")
    part = counted.where("words > 0")
    phrases = part.where("words > 1").withColumnRenamed("n", "a")
    total = counted.where("words = 0").select("lang", "n")

    # Unary paths: all occurrences of a node continue, or begin, in the same way.
    first_gone, last_gone = F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', words - 1)")
    edges = phrases.where("words > 2").select("lang", "a", F.explode(F.array(first_gone, last_gone)).alias("phrase"))
    widest = edges.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    phrases = phrases.join(widest, ["lang", "phrase"], "left").where("within is null or within < a")

    cuts = (phrases.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
                   .withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
                   .withColumn("tail", F.expr("substring(phrase, length(head) + 2)")))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
                  .join(part.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
                  .join(total, "lang")
                  .withColumn("score", F.expr("(1000 * cast(a as decimal(20,0)) * n) div (cast(l as decimal(20,0)) * r)")))
    lowest = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
                    .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                  .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
