"""Whole results of the corpus operators against plain Python over small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkfold.llm.language_model import score_texts
from sparkfold.llm.line_dedup import drop_shared_lines
from sparkfold.llm.near_dedup import group_near_copies
from sparkfold.llm.quality import judge_quality

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    """Only A to Z in lower case."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of repeated lines and near copies, with empty, blank and null ones."""
    rng = random.Random(11)
    words = ["ÄRGER", "Tom", "x", "#1", "a|b", "naïve", "日本語", *("w%d" % i for i in range(60))]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 4, 12, 14]))) for _ in range(40)]
    texts = {i: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(lines) + rng.choice(["", "\r"])
                          for _ in range(rng.choice([1, 3, 8, 20]))) for i in range(1, 90)}
    for i in range(90, 130):  # one template, edited more and more
        copy = ["t%d" % k for k in range(120)]
        for at in rng.sample(range(120), i % 4):
            copy[at] = f"edit{i}"
        texts[i] = " ".join(copy)
    return texts | {130: None, 131: "", 132: " \n\t ", 133: "One", 134: "one", 135: texts[1].upper(), 136: "\n\n"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_shared_lines(documents, texts):
    keys = {i: [lower(line.strip(BLANKS)) for line in (t or "").split("\n")] for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    expected = {}
    for i, own in keys.items():
        kept = [line for line, key in zip((texts[i] or "").split("\n"), own)
                if len(key) < 40 or len(holders[key]) < 5 or i == max(holders[key])]
        expected[i] = (len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = drop_shared_lines(documents).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.digest) for r in found} == expected
    assert any(dropped for _, dropped, _ in expected.values())


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(documents, texts, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:
        before = dict(least)
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(documents, size).collect()}
    assert found == {i: (len(sets[i]), least[i], least[i] == i) for i in texts}
    assert max(Counter(least.values()).values()) > 16  # one group fills large buckets


def test_quality_measures(documents, texts):
    expected = {}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    judged = judge_quality(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in judged} == expected
    assert not any(r.kept and r.base_failed for r in judged)


def test_base_scores_of_the_language_model(documents, texts):
    tokens = {i: [*WORD.findall(lower(text or "")), None] for i, text in texts.items()}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 2 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    scored = score_texts(documents, F.col("doc_id") % 7 != 2).collect()
    assert len(scored) == len(texts)
    for r in scored:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 7 == 2, len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
