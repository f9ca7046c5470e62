"""Scoring texts with a hidden Markov language model trained on the corpus.

Latent states emit word classes: each frequent word is a class of its own, other words share
a class by their last letters. Within a class a word has its share of the corpus count, with
one count set aside for a word never seen. The probability of a text is therefore exact: the
forward recursion over its classes times the shares of its words.

Vocabulary counts cover all training texts. Only a fixed number of frequent words is sent to
the tasks; all other words meet their counts in a join. Baum-Welch counts are computed in
every partition and summed by Spark, so a pass moves one small table per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkfold.llm.hmm import Model, expected_counts, log_likelihoods, reestimated, start_model
from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import find_words, span_hashes, text_blocks
from sparkfold.tables import read_table

END_CLASS = 0
ENDINGS = 512  # classes of infrequent words
TRAINING_WINDOW = 256  # training sees long texts in windows of this many words


class Vocabulary(NamedTuple):
    """Frequent words (sorted hashes, class, log count plus one), class masses and corpus totals."""
    words: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    masses: np.ndarray
    shares: np.ndarray
    tokens: int
    distinct: int
    texts: int


def _ending(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (span_hashes(data, np.maximum(start, end - 3), end, lower=True) % np.uint64(ENDINGS)).astype(np.int32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch of texts with their ending class and count."""
    for batch in batches:
        parts = []
        for texts in text_blocks(batch.column(0)):
            words = find_words(texts)
            parts.append((span_hashes(texts.data, words.start, words.end, lower=True),
                          _ending(texts.data, words.start, words.end)))
        hashes, endings = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.uint64),
                                                                                  np.zeros(0, np.int32))
        distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(endings[first]),
                                          pa.array(counts.astype(np.int64))], ["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts of a one-column table; words as 64-bit hashes."""
    return (texts.mapInArrow(_word_counts, "word long, ending int, n long")
                 .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame, texts: int, own_classes: int = 4096, frequent: int = 65536) -> Vocabulary:
    """Collect the ``frequent`` most frequent words and the sums over all others."""
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    word, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    rank = np.arange(len(word))
    classes = np.where(rank < own_classes, 1 + rank, 1 + own_classes + ending).astype(np.int32)
    masses = np.zeros(1 + own_classes + ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        masses[1 + own_classes + r.ending] = r.n + r.k
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = rank < own_classes
    np.subtract.at(masses, 1 + own_classes + ending[own], n[own] + 1)
    masses[1 + own_classes:] += 1  # for a word never seen
    masses[1:1 + own.sum()] = n[own] + 1
    masses[END_CLASS] = texts + 1
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], classes[order], np.log10(n[order] + 1.0), masses,
                      masses / masses.sum(), tokens + texts, distinct + (texts > 0), texts)


def _encoder(vocabulary: Vocabulary):
    """Per text: token count, frequent words, their log counts, log masses of classes, classes, other words."""
    own = len(vocabulary.masses) - ENDINGS
    log_masses = np.log10(np.maximum(vocabulary.masses, 1))

    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for texts in text_blocks(column):
                words = find_words(texts)
                hashes = span_hashes(texts.data, words.start, words.end, lower=True)
                classes = own + _ending(texts.data, words.start, words.end)
                known, logs = np.zeros(len(hashes), bool), np.zeros(len(hashes))
                if len(vocabulary.words):
                    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
                    known = vocabulary.words[at] == hashes
                    classes = np.where(known, vocabulary.classes[at], classes)
                    logs = np.where(known, vocabulary.log_counts[at], 0)
                sums = [np.concatenate([[0], np.cumsum(v)]) for v in (known, logs, log_masses[classes])]
                offsets, codes = words.offsets.tolist(), classes.astype("<u2")
                for a, b in zip(offsets[:-1], offsets[1:]):
                    rows.append((b - a + 1, *[s[b] - s[a] for s in sums], codes[a:b].tobytes(),
                                 hashes[a:b][~known[a:b]].view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
            names = ["n_tokens", "n_frequent", "log_counts", "log_masses", "classes", "others"]
            values = zip(*rows) if rows else [[]] * 6
            yield pa.StructArray.from_arrays([pa.array(list(v), k) for v, k in zip(values, kinds)], names)
    return F.arrow_udf(encoded, "n_tokens long, n_frequent long, log_counts double, log_masses double, "
                                "classes binary, others array<long>").asNondeterministic()


def _sequences(column: pa.Array) -> list[np.ndarray]:
    """Class sequences with the end of the text as their last class."""
    return [np.append(np.frombuffer(b, "<u2"), np.uint16(END_CLASS)) for b in column.to_pylist()]


def _windows(sequences: list[np.ndarray]) -> list[np.ndarray]:
    return [s[i:i + TRAINING_WINDOW] for s in sequences for i in range(0, len(s), TRAINING_WINDOW)]


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = 8, passes: int = 2, first_texts: int = 1000,
          first_passes: int = 15) -> Model:
    """Baum-Welch over all encoded training texts.

    The model starts from a few passes over a sample of ``first_texts`` texts, of which the first
    windows are taken, eight a text on average; each of the ``passes`` that follow counts over
    the whole training corpus.
    """
    sample = encoded.select("classes").orderBy(F.xxhash64("classes")).limit(first_texts).toArrow()["classes"]
    windows = _windows(_sequences(sample))[:8 * first_texts]
    model = start_model(vocabulary.shares, states)
    for _ in range(first_passes if windows else 0):
        model = reestimated(expected_counts(model, windows), vocabulary.shares)
    columns = [f"s{i}" for i in range(states)]
    for _ in range(passes):
        def partial(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                counts = np.vstack(expected_counts(model, _windows(_sequences(batch.column(0)))))
                total = counts if total is None else total + counts
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                                  *map(pa.array, total.T)], ["row", *columns])

        sums = (encoded.select("classes").mapInArrow(partial, "row int, " + ", ".join(f"{c} double" for c in columns))
                       .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow().sort_by("row"))
        if len(sums):
            table = np.stack([sums[c].to_numpy() for c in columns], 1)
            model = reestimated(Model(table[0], table[1:1 + states], table[1 + states:]), vocabulary.shares)
    return model


def score_texts(documents: DataFrame, learn: Column, states: int = 8, passes: int = 2, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Train on the rows where ``learn`` holds and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, and base-10 log probabilities: ``base_score`` by single words with
    one count added, ``score`` by the model. Null texts are empty, an empty text is only an end.
    Rows where ``learn`` is null are not learnt from. Repeated rows are scored one by one.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            (~F.coalesce(learn, F.lit(False))).alias("held_out"))
    counts = saved(count_words(rows.where("not held_out").select("text")), "word_counts")
    vocabulary = build_vocabulary(counts, rows.where("not held_out").count())
    encoded = saved(rows.select("doc_id", "held_out", _encoder(vocabulary)("text").alias("e"))
                        .select("doc_id", "held_out", "e.*").withColumn("row", F.monotonically_increasing_id()),
                    "encoded_texts")
    model = train(encoded.where("not held_out"), vocabulary, states, passes)

    others = (encoded.select("row", F.explode("others").alias("word"))
                     .join(counts.select("word", "n"), "word")
                     .groupBy("row").agg(F.count("*").alias("more_known"),
                                         F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))

    def likelihoods(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(log_likelihoods(model, _sequences(column)) / math.log(10))

    forward = F.arrow_udf(likelihoods, "double").asNondeterministic()
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_frequent", "log_counts", "log_masses",
                            forward("classes").alias("forward")).join(others, "row", "left")
    words = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    end = F.lit(math.log10(vocabulary.texts + 1))
    total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("more_known", F.lit(0)) + int(vocabulary.texts > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (words + end - F.col("n_tokens") * total).alias("base_score"),
        (F.col("forward") + words - F.col("log_masses")).alias("score"))


def text_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model that leaves out a seventh of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_table(spark, folder, "documents"), learn)
