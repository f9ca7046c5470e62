"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, one on toxic text. Toxic texts are mostly made of
ordinary language, so the toxic dictionary holds what zstandard learns from those passages
of toxic texts that ordinary texts lack, followed by all of the ordinary dictionary. Every text
is cut into windows of a few words, and both dictionaries compress each window. What the toxic
one saves speaks for toxicity. How many bytes count, and how many such windows, is calibrated on
training documents, and so is the length from which a match counts: short ones find new forms of
a known word, long ones are surer where toxic words are made of ordinary parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.llm.saved import saved
from sparkfold.llm.text_batches import LOWER, find_words, mix, per_text, text_blocks
from sparkfold.tables import read_table

WINDOW_WORDS = 8
DICTIONARY_BYTES = 4096  # of each trained part; larger ones also hold what is rare and fits anywhere
PIECES = 5, 7  # bytes that a match has at least; the better one on training documents is taken
MAX_BYTES = 8  # margins are counted up to this many bytes
# Both dictionaries end with this text and every window is followed by it. A window that cannot
# be made smaller is stored as it is, which would hide what a dictionary knows of it.
FRAME = b" the text reads as follows here:"


class Detector(NamedTuple):
    """Contents of both dictionaries and the weights of the score: a constant, then one for each tally."""
    toxic: bytes
    ordinary: bytes
    piece: int = PIECES[0]
    weights: tuple[float, ...] = (-5.0, *[0.0] * (MAX_BYTES + 1))


def _compressor(content: bytes, piece: int):
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, min_match=piece, window_log=16, hash_log=14, chain_log=14, search_log=4,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress


def _tally_column(detector: Detector):
    """Per text: its windows, and those of a margin of at least 1, 2, ... bytes."""
    def tallied(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordinary, toxic = (_compressor(d, detector.piece) for d in (detector.ordinary, detector.toxic))

        def margin(window: bytes) -> int:
            return len(ordinary(window)) - len(toxic(window))

        for column in columns:
            rows = [np.zeros((0, MAX_BYTES + 1), np.int64)]
            for texts in text_blocks(column):
                words, lower = find_words(texts), LOWER[texts.data].tobytes()
                counts = -(-np.diff(words.offsets) // WINDOW_WORDS)
                firsts = np.concatenate([[0], np.cumsum(counts)])
                begin = np.repeat(words.offsets[:-1] - firsts[:-1] * WINDOW_WORDS, counts) + np.arange(firsts[-1]) * WINDOW_WORDS
                last = np.minimum(begin + WINDOW_WORDS, np.repeat(words.offsets[1:], counts)) - 1
                margins = np.array([margin(b" " + lower[a:b] + FRAME) for a, b in
                                    zip(words.start[begin].tolist(), words.end[last].tolist())], np.int64)
                rows.append(np.stack([counts, *[per_text(margins >= m, firsts) for m in range(1, MAX_BYTES + 1)]], 1))
            table = np.concatenate(rows)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * (MAX_BYTES + 1), pa.int32()),
                                           pa.array(table.ravel(), pa.int64()))
    return F.arrow_udf(tallied, "array<long>").asNondeterministic()


def _trained(samples: list[bytes]) -> bytes:
    """What zstandard learns from the samples; the most frequent ones where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        distinct, counts = np.unique(np.array(samples, object), return_counts=True)
        return b"".join(distinct[np.argsort(counts, kind="stable")].tolist())[-DICTIONARY_BYTES:]


def _pieces(text: bytes, piece: int, bits: int = 24) -> np.ndarray:
    """A number for each run of ``piece`` bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    runs = np.zeros(max(len(data) - piece + 1, 0), np.uint64)
    for i in range(piece):
        runs = (runs << np.uint64(8)) | data[i:len(runs) + i]
    return (mix(runs) >> np.uint64(64 - bits)).astype(np.int64)


def _texts_with(texts: Iterable[bytes], piece: int, bits: int = 24) -> np.ndarray:
    """In how many texts each run of bytes occurs."""
    found = np.zeros(1 << bits, np.int32)
    for text in texts:
        found[np.unique(_pieces(text, piece, bits))] += 1
    return found


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes], piece: int, least_odds: float = 20,
                       least_texts: int = 5) -> Detector:
    """Dictionaries from lower-case passages of both kinds.

    What toxic texts have of their own are runs of ``piece`` bytes or more that are at least
    ``least_odds`` times as frequent in them, and occur in ``least_texts`` of them.
    """
    here, there = _texts_with(toxic, piece), _texts_with(ordinary, piece)
    own = (here >= least_texts) & (here * float(len(ordinary)) >= least_odds * len(toxic) * (there + 0.5))
    passages = set()
    for text in toxic:
        marked = np.zeros(len(text) + 2, np.int8)
        for at in np.flatnonzero(own[_pieces(text, piece)]).tolist():
            marked[at + 1:at + 1 + piece] = 1
        edges = np.flatnonzero(np.diff(marked)).tolist()
        passages.update(b" " + text[a:b] + b" " for a, b in zip(edges[::2], edges[1::2]))
    shared = _trained([text[a:a + 50] for text in ordinary for a in range(0, min(len(text), 5000), 50)]) + FRAME
    special = _trained(sorted(passages)) if passages else b""
    # The shared part lies equally far from a window in both, so references to it cost the same.
    return Detector(special + shared, bytes(len(special)) + shared, piece)


def _inputs(tallies: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(tallies)), np.log1p(tallies)])


def _fit(tallies: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of a constant and the tallies' logarithms, by damped Newton steps."""
    x = _inputs(tallies)
    width = x.shape[1]

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - toxic * z).sum() + 0.5 * w @ w)

    w = np.zeros(width)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(width), x.T @ (p - toxic) + w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
    return w


def train_detector(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, passage_chars: int = 8000,
                   doc_id: str = "doc_id", text: str = "text") -> Detector:
    """Train on documents with a label ``toxic`` (1 or 0), on about ``max_rows`` of them at most.

    Rows are drawn by a hash of their id before any text is read. The driver gets one passage of
    at most ``passage_chars`` characters of each, from anywhere in it, and a line of counts over its
    whole text. Without examples of both sides, the detector finds nothing toxic.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col(doc_id).alias("id")).agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(10**9)) < int(min(share, 1) * 10**9))
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    sample = saved(rows.join(F.broadcast(chosen), "id").select("id", "text", "toxic"), "labelled")
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1
    part = F.pmod(F.xxhash64("id"), F.lit(4)).alias("part")  # one in four rows only judges the dictionaries
    passages = sample.select("toxic", part, F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("text"))
    sides = [[], []]
    for row in passages.where("part > 0").limit(2 * max_rows).toLocalIterator():
        sides[row.toxic].append(LOWER[np.frombuffer(row.text.encode(), np.uint8)].tobytes())
    if not all(sides):
        return Detector(FRAME, FRAME)
    fitted = []
    for piece in PIECES:
        detector = train_dictionaries(sides[1], sides[0], piece)
        rows = sample.select("toxic", part, _tally_column(detector)("text").alias("t")).collect()
        toxic, group, table = (np.array([r[i] for r in rows], float) for i in range(3))
        judges = group == 0
        z = _inputs(table[judges]) @ _fit(table[~judges], toxic[~judges])
        loss = (np.logaddexp(0, z) - toxic[judges] * z).sum()
        fitted.append((loss, piece, detector._replace(weights=tuple(map(float, _fit(table, toxic))))))
    return min(fitted)[2]


def score_toxicity(documents: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Documents with ``toxicity``, from 0 to 1: the calibrated likelihood that a text is toxic.

    Null and empty texts have no windows and get the score of a text without findings. An input
    column ``toxicity`` is replaced.
    """
    rows = boxed(documents, t=_tally_column(detector)(F.col(text)))
    found = F.lit(detector.weights[0])
    for i, weight in enumerate(detector.weights[1:]):
        found += weight * F.log1p(F.get("t", F.lit(i)))
    return unboxed(rows, documents.columns, {"toxicity": 1 / (1 + F.exp(-found))})


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a detector that never saw the fifth marked as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    detector = train_detector(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, detector).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
