"""Phrase mining against counts of every sequence in plain Python."""

import random
import re
from collections import Counter

from sparkfold.llm.phrases import collocations, frequent_sequences, mine_phrases
from tests.conftest import folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_phrases(rows, min_count, top=2000, size=5):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, size + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inner = {q[i:i + k] for q, b in known.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                 if b >= own[q[i:i + k]]}
        ranked = []
        for p in known.keys() - inner:
            score, _, l, r = min((1000 * own[p] * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -own[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_of_odd_texts(spark):
    rng = random.Random(5)
    parts = ["the", "The", "a", "old", "sea", "a\x01", "a\x00b", "É", "中", "x" * 50, ".", ",", "\n", "\t", "!", "  ", "\xa0"]
    rows = [(rng.choice(["en", "fr", None, "e\x00n"]), " ".join(rng.choices(parts, k=rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("de", "one")] + [("en", "the same words in all of these rows")] * 30
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top in (2000, 3):
        assert sorted(map(tuple, mine_phrases(texts, top, min_count=6).collect())) == expected_phrases(rows, 6, top)
    assert mine_phrases(texts.limit(0)).count() == 0


def test_very_long_texts_are_counted_whole(spark):
    texts = spark.createDataFrame([("en", "one two three. " * 300_000), ("en", "four " * 600_000)], "lang string, text string")
    counts = {r.phrase: r.n for r in frequent_sequences(texts).collect()}
    assert counts["one two three"] == 300_000 and counts["four four four four four"] == 599_996
    assert counts[""] == 1_500_000 and "three one" not in counts


def test_phrases_of_the_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(folder("odd") + "/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, collocations(spark, folder("odd")).collect())) == expected_phrases(rows, 100)
