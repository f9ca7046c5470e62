"""Finding licence texts and notices by the Dice coefficient over word bigrams.

Texts are reduced to lower-case letters and digits. For each licence template, the passages
of its length around shared bigrams are compared with it. A text that holds too few of a
template's bigrams to reach the wanted coefficient at any size is not compared at all. Where
the passages of several licences overlap, such as two versions of one, the best match counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.llm.license_texts import TEMPLATES
from sparkfold.llm.text_batches import LOWER, find_words, span_hashes, text_blocks, window_hashes
from sparkfold.tables import read_table

_PLAIN = LOWER.copy()  # letters and digits in lower case, bytes beyond ASCII as they are, all else a blank
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def text_bigrams(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the word bigrams of each normalised text, in order."""
    for texts in text_blocks(column):
        texts = texts._replace(data=_PLAIN[texts.data])
        words = find_words(texts)
        pairs, firsts = window_hashes(span_hashes(texts.data, words.start, words.end), words.offsets, 2)
        yield from np.split(pairs, firsts[1:-1])


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """Dice coefficient of two sets of distinct values."""
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / max(len(a) + len(b), 1)


def best_match(text: np.ndarray, template: np.ndarray, min_dice: float) -> tuple[float, int] | None:
    """Greatest coefficient over passages of the template's length, and where that passage begins."""
    wanted, best = np.unique(template), None
    where = np.flatnonzero(np.isin(text, wanted))
    if len(np.unique(text[where])) < min_dice * len(wanted) / (2 - min_dice):
        return None  # too small a common part, whatever else the passage holds
    places = {int(h): i for i, h in reversed(list(enumerate(template)))}
    starts = np.unique([max(int(w) - places[int(text[w])], 0) for w in where])
    for start in starts.tolist():
        score = dice(np.unique(text[start:start + len(template)]), wanted)
        if score >= min_dice and (best is None or score > best[0]):
            best = (score, start)
    return best


def license_finder(templates: Mapping[str, str | Sequence[str]], min_dice: float):
    """A function giving name, coefficient and first word of each licence in a text's bigrams."""
    wordings = [(name, text) for name, texts in templates.items()
                for text in ([texts] if isinstance(texts, str) else texts)]
    bigrams = text_bigrams(pa.array([text for _, text in wordings], pa.string()))
    known = [(name, pairs) for (name, _), pairs in zip(wordings, bigrams) if len(pairs)]
    every = np.unique(np.concatenate([*(pairs for _, pairs in known), np.zeros(0, np.uint64)]))
    holds = np.array([np.isin(every, pairs) for _, pairs in known], np.float32).reshape(len(known), len(every))
    needed = holds.sum(1) * min_dice / (2 - min_dice)

    def find(pairs: np.ndarray) -> list[tuple[str, float, int]]:
        common = np.unique(pairs[np.isin(pairs, every)])
        if not len(common):
            return []
        present = np.zeros(len(every), np.float32)
        present[np.searchsorted(every, common)] = 1
        found = []
        for k in np.flatnonzero(holds @ present >= needed - 1e-3).tolist():
            name, template = known[k]
            if m := best_match(pairs, template, min_dice):
                found.append((m[0], len(template), name, m[1]))
        best, taken = {}, []
        for score, size, name, start in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            # Passages that share over half of the shorter one are the same notice.
            if all(min(start + size, b) - max(start, a) <= min(size, b - a) / 2 for a, b in taken):
                taken.append((start, start + size))
                best.setdefault(name, (name, score, start))
        return list(best.values())
    return find


def find_licenses(documents: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, min_dice: float = 0.8,
                  text: str = "text") -> DataFrame:
    """One row per document and licence found in it: ``license``, ``dice`` and ``word_at``.

    ``word_at`` is the first word of the best passage. Null and empty texts and texts without a
    licence give no row. Other columns stay; those named like a result are replaced.
    """
    find = license_finder(TEMPLATES if templates is None else templates, min_dice)
    kind = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("word_at", pa.int64())])

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = [[{"license": name, "dice": score, "word_at": start} for name, score, start in find(pairs)]
                   for pairs in text_bigrams(column)]
            yield pa.array(out, pa.list_(kind))

    scanned = F.arrow_udf(scan, "array<struct<license:string,dice:double,word_at:long>>").asNondeterministic()
    rows = boxed(documents, found=scanned(F.col(text))).select("_row", F.explode("found").alias("f"))
    return unboxed(rows, documents.columns, {n: F.col(f"f.{n}") for n in ("license", "dice", "word_at")})


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
