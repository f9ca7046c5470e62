"""Quality rules on compressed size: repetitive text shrinks too well, noise hardly at all.

Each text is compressed with zstandard as a whole and in chunks of equal size, and both ratios
are held against limits that depend on length, since short texts compress worse. The whole-text
ratio finds repetition across a document; the chunks find a spoilt part of a long one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import (IS_SPACE, Texts, Words, find_words, mix, per_text, span_hashes,
                                        text_blocks, window_hashes)
from sparkfold.tables import read_table


class Band(NamedTuple):
    """Limits of compressed size over size for texts of ``size`` bytes; between two sizes they are interpolated."""
    size: int
    lowest: float
    highest: float


# For texts of any kind, so they find only gross repetition and noise: repeated words or lines
# compress at level 3 to under 0.2, legal and technical prose to 0.3 and more, random characters
# to over 0.75. ``fit_bands`` draws limits close to the texts of a given corpus.
BANDS = (Band(50, 0.0, 9.9), Band(100, 0.40, 1.25), Band(300, 0.35, 0.90), Band(1000, 0.30, 0.75),
         Band(3000, 0.25, 0.70))
CHUNK_SLACK = 0.03  # by which a chunk may pass its limits, since a long text has many chunks
CHUNK_BYTES = 4096
BAD_CHUNK_SHARE = 0.1

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, bad_chunks double, in_limits boolean")


def _units(texts: Texts) -> np.ndarray:
    """Running count of bytes in which a character beyond the Latin letters counts once.

    Such scripts take two to four bytes a character and so compress to a smaller share.
    """
    extra = sum((texts.data >= lead).astype(np.int64) for lead in (0xCC, 0xE0, 0xF0))
    return np.concatenate([[0], np.cumsum(1 - extra)])


def compression_of(data: bytes, units: np.ndarray, zstd: zstandard.ZstdCompressor, bands: Sequence[Band] = BANDS,
                   chunk_bytes: int = CHUNK_BYTES) -> tuple[float, float, bool]:
    """Compressed share of the whole text, the share of its chunks outside their limits, and whether both will do.

    ``units`` has the running count at each byte bound of the text. Chunks are of equal size, at
    most ``chunk_bytes``, and cover the text to its end.
    """
    if not data:
        return 0.0, 0.0, False
    sizes, lowest, highest = np.array(bands, float).T
    sizes = np.log2(sizes)

    def compressed(start: int, end: int, slack: float = 0.0) -> tuple[float, bool]:
        size, packed = np.log2(end - start), len(zstd.compress(data[start:end]))
        least = np.interp(size, sizes, lowest) * (1 - slack) * (units[end] - units[start])
        return packed / (end - start), bool(
            least <= packed <= np.interp(size, sizes, highest) * (1 + slack) * (end - start))

    ratio, fits = compressed(0, len(data))
    n = -(-len(data) // chunk_bytes)
    if n == 1:
        return ratio, float(not fits), fits
    bounds = [len(data) * i // n for i in range(n + 1)]
    bad = sum(not compressed(a, b, CHUNK_SLACK)[1] for a, b in zip(bounds, bounds[1:])) / n
    return ratio, bad, fits and bad <= BAD_CHUNK_SHARE


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    line = np.searchsorted(breaks, words.start)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.offsets))
    first = np.ones(len(line), bool)
    first[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    line, text = line[first], text[first]
    bounds = np.concatenate([[-1], breaks, [len(texts.data)]])
    start = np.maximum(bounds[line] + 1, texts.offsets[text])
    end = np.minimum(bounds[line + 1], texts.offsets[text + 1])
    return _repeats(span_hashes(texts.data, start, end), text, len(texts.offsets) - 1)


def _repeats(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    keys = mix(hashes + mix(text.astype(np.uint64), 3))
    _, first = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), np.int64)
    repeated[first] = 0
    return np.bincount(text, repeated, n_texts).astype(np.int64)


def repeated_window_words(hashes: np.ndarray, offsets: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words covered by windows of ``size`` words that occur twice or more in it."""
    windows, firsts = window_hashes(hashes, offsets, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    keys = mix(windows + mix(text.astype(np.uint64), 3))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    at = (np.arange(len(keys)) - firsts[text] + offsets[text])[twice]
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[at + k] = True
    return per_text(covered, offsets)


def measure(column: pa.Array, bands: Sequence[Band] = BANDS, chunk_bytes: int = CHUNK_BYTES) -> pa.StructArray:
    """All measures of a column of texts."""
    zstd, parts = zstandard.ZstdCompressor(level=3), []
    for texts in text_blocks(column):
        words = find_words(texts)
        hashes = span_hashes(texts.data, words.start, words.end)
        data, units = texts.data.tobytes(), _units(texts)
        ratios = [compression_of(data[a:b], units[a:b + 1], zstd, bands, chunk_bytes)
                  for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
        leads = (texts.data & 0xC0) != 0x80
        parts.append([np.diff(words.offsets), per_text(leads & ~IS_SPACE[texts.data], texts.offsets),
                      per_text(SYMBOLS[texts.data], texts.offsets), repeated_lines(texts, words),
                      repeated_window_words(hashes, words.offsets), *np.array(ratios).T])
    names = [field.split()[0] for field in RESULT.split(", ")]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(names)
    kinds = {"ratio": float, "bad_chunks": float, "in_limits": bool}
    return pa.StructArray.from_arrays([pa.array(c.astype(kinds.get(n, np.int64))) for n, c in zip(names, columns)], names)


def judge_quality(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  bands: Sequence[Band] = BANDS, chunk_bytes: int = CHUNK_BYTES,
                  text: str = "text") -> DataFrame:
    """Documents with their measures, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those in which over
    ``max_repeat_percent`` percent of the words stand in repeated three-word windows. A text
    is kept if it passes this, its compressed share lies within its length's limits, and at
    most a tenth of its chunks lie clearly outside theirs. Null and empty texts have no words and fail.
    Input columns named like a result are replaced; all others stay.
    """
    @F.arrow_udf(RESULT)
    def measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield measure(column, bands, chunk_bytes)

    rows = boxed(documents, m=measured.asNondeterministic()(F.col(text)))
    failed = ((F.col("m.n_words") < min_words)
              | (100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words")))
    names = [field.split()[0] for field in RESULT.split(", ") if field != "in_limits boolean"]
    return unboxed(rows, documents.columns, {**{n: F.col(f"m.{n}") for n in names},
                                             "base_failed": failed, "kept": ~failed & F.col("m.in_limits")})


def fit_bands(documents: DataFrame, labels: DataFrame, min_class: int = 20, min_words: int = 50,
              doc_id: str = "doc_id", text: str = "text") -> tuple[Band, ...]:
    """Limits drawn from the corpus itself: from all its documents that ``labels`` gives the ``quality`` 1.

    Around every half power of two in size, the lowest is the 1 % quantile of the compressed shares,
    less their trend within the class, to four decimals, and the highest a tenth above the greatest.
    Only the limits are gathered. Classes of fewer than ``min_class`` texts are left to their
    neighbours; without any, ``BANDS`` hold. ``min_words`` is that of the judgement to come, so that
    shorter texts have limits where they may stay.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good"))
    size = F.log2(F.greatest(F.octet_length("text"), F.lit(1)))
    # Measured before the join, so that no texts are shuffled.
    judged = judge_quality(documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")), min_words,
                           chunk_bytes=1 << 40).where("not base_failed").select("_id", size.alias("size"), "ratio")
    shares = saved(judged.join(good, F.col("_id") == F.col("_good"), "left_semi")
                   .withColumn("centre", F.rint(2 * F.col("size")) / 2)
                   .select("centre", (F.col("size") - F.col("centre")).alias("away"), "ratio"), "compressed_shares")
    slope = F.covar_samp("away", "ratio") / F.greatest(F.var_samp("away"), F.lit(1e-9))
    classes = (shares.groupBy("centre").agg(F.count("*").alias("texts"), F.coalesce(slope, F.lit(0.0)).alias("slope"),
                                            F.max("ratio").alias("greatest")).where(F.col("texts") >= min_class))
    # Equal rounded shares are counted first, so a class has some thousands of them whatever its size.
    level = F.round(F.col("ratio") - F.col("slope") * F.col("away"), 4).alias("level")
    limits = (shares.join(F.broadcast(classes), "centre").groupBy("centre", "greatest", level).agg(F.count("*").alias("n"))
              .groupBy("centre", "greatest").agg(F.percentile("level", 0.01, F.col("n")).alias("lowest")).orderBy("centre"))
    bands = [Band(round(2 ** r.centre), r.lowest, r.greatest * 1.1) for r in limits.collect()]
    if not bands:
        return BANDS
    # Outside the sizes seen, limits widen: short texts compress worse, long ones better.
    first, last = bands[0], bands[-1]
    return (Band(max(first.size // 8, 1), first.lowest / 2, first.highest * 2), *bands,
            Band(last.size * 16, last.lowest * 0.75, last.highest))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, by limits drawn from those labelled as good."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(documents, bands=fit_bands(documents, read_table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio", "bad_chunks")
