"""The corpus operators over small tables: planted cases, odd rows and empty tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_texts
from sparkfold.llm.chat import chat_digest, chat_examples, escaped, unescaped
from sparkfold.llm.decontamination import align, drop_leaked, find_test_items
from sparkfold.llm.language_model import score_texts
from sparkfold.llm.licenses import find_licenses
from sparkfold.llm.line_dedup import drop_shared_lines
from sparkfold.llm.near_dedup import drop_near_copies, group_near_copies
from sparkfold.llm.packing import pack_documents, read_tokenizer
from sparkfold.llm.personal_data import find_personal_data
from sparkfold.llm.quality import BANDS, fit_bands, judge_quality
from sparkfold.llm.toxicity import score_toxicity, train_detector

RANDOM = random.Random(1)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnopqrst", k=6)) for _ in range(100)]
LONG = " ".join(WORDS)
NEAR = " ".join(WORDS[:97] + ["x", "y", "z"])
LINE = "This line of forty characters and more is shared."
SCHEMA = "doc_id long, text string, kept string, piece string, n_lines string, dice string, personal string, toxicity string"


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, nulls, repeated rows and columns named like results."""
    texts = [(1, LONG), (2, LONG.upper()), (3, NEAR), (4, None), (4, None), (5, ""), (6, " \n\t"), (None, LONG),
             (7, "x " * 20000), (8, "Released under the MIT License."), (9, "short"), (9, "other")]
    return spark.createDataFrame([(i, t, *["own"] * 6) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_shared_by_five_documents_stay_in_the_last(spark):
    rows = [(i, f"own {i}\n  {LINE.upper()} \n{LINE}\n") for i in range(5)] + [(5, None), (6, "own")]
    out = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].text for i in range(4)] == [f"own {i}\n" for i in range(4)]
    assert out[4].text == rows[4][1] and (out[0].n_lines, out[0].n_dropped, out[4].n_dropped) == (4, 2, 0)
    assert (out[5].text, out[5].n_lines) == ("", 1)
    four = spark.createDataFrame([rows[0], *rows[:4]], "doc_id long, text string")  # a repeated row is no fifth document
    assert drop_shared_lines(four).where("n_dropped > 0").count() == 0


def test_near_copies_form_one_group(documents, nothing):
    groups = group_near_copies(documents).collect()
    assert {r.doc_id for r in groups if r.component_id == 1} == {1, 2, 3, None}
    assert len(groups) == 12 and sum(r.n_shingles == 0 for r in groups) == 4
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [1, 4, 4, 5, 6, 7, 8, 9, 9]
    assert drop_near_copies(nothing).count() == 0


def test_edited_test_items_are_found(spark, documents, nothing):
    item = " ".join(WORDS[10:30])
    copy = item.replace(WORDS[15], "changed").replace(WORDS[22] + " ", "")
    texts = spark.createDataFrame([(1, f"before {item} after"), (2, f"{copy}"), (3, "clean text of its own"), (4, None)],
                                  "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, "a b"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_test_items(texts, bench).collect()}
    assert found[1, 7] == 1.0 and 0.7 < found[2, 7] < 1 and len(found) == 2
    assert sorted(r.doc_id for r in drop_leaked(texts, bench).collect()) == [3, 4]
    assert drop_leaked(nothing, bench).count() == 0
    assert drop_leaked(documents, bench.limit(0)).count() == documents.count()


def test_frequent_edited_copies_are_found(spark):
    item = WORDS[20:58]
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item))
    texts = spark.createDataFrame([(0, " ".join(item)), *((i, edited) for i in range(1, 61))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert find_test_items(texts, bench).where("score > 0.7").count() == 61


def test_finds_equal_an_alignment_of_everything_with_everything(spark):
    rng = random.Random(3)
    items = [[rng.choice(WORDS) for _ in range(n)] for n in (3, 5, 8, 12, 20, 35, 60, 90, 200, 400)]
    texts = [[rng.choice(WORDS) for _ in range(rng.choice([0, 2, 30, 300]))] for _ in range(40)]
    for text in texts[:30]:
        copy = list(rng.choice(items))
        for _ in range(len(copy) // 12):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 2])] = rng.choice([[], ["edited"], ["edited", "words"]])
        at = rng.randrange(len(text) + 1)
        text[at:at] = copy
    words = {w: i for i, w in enumerate([*WORDS, "edited", "words"])}
    codes = [[np.array([words[w] for w in t], np.uint64) for t in side] for side in (texts, items)]
    pairs = [(t, i) for t in range(len(texts)) for i in range(len(items))]
    scores = align([codes[0][t] for t, _ in pairs], [codes[1][i] for _, i in pairs])
    expected = {p: s for p, s in zip(pairs, scores.tolist()) if s >= max(0.5, min(8 / len(items[p[1]]), 1))}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(side)], f"{name} long, text string")
              for side, name in ((texts, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.score for r in find_test_items(*tables).collect()}
    assert len(expected) >= 25 and found == pytest.approx(expected)


def test_short_items_are_found_whole_only(spark):
    texts = spark.createDataFrame([(1, "It was one of the reasons why the shop closed early last year."), (2, "So name one of the planets now")],
                                  "doc_id long, text string")
    bench = spark.createDataFrame([(7, "Name one of the planets")], "item_id long, text string")
    assert [(r.doc_id, r.score) for r in find_test_items(texts, bench).collect()] == [(2, 1.0)]


def test_packing_covers_every_token_once(documents, nothing):
    out = pack_documents(documents, read_tokenizer(), with_ids=True, group_pieces=4).collect()
    spans = {}
    for r in out:
        assert len(r.ids) == r.length <= 2048 and r.offset + r.length <= 2048
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in spans.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert sum(r.piece == 0 for r in out) == 12
    assert pack_documents(nothing, read_tokenizer()).count() == 0


def test_added_columns_replace_those_of_the_same_name(documents, nothing):
    for operator in (judge_quality, find_personal_data, drop_shared_lines):
        assert operator(documents).count() == 12 and operator(nothing).count() == 0
    assert judge_quality(documents).where("kept").select("doc_id").distinct().count() == 4  # 1, 2, 3 and null
    assert [(r.doc_id, r.license, r.dice) for r in find_licenses(documents).collect()] == [(8, "MIT", 1.0)]


def test_quality_limits_follow_the_labelled_texts(spark):
    # Made-up prose; texts of few different words repeat themselves without repeated lines or many repeated windows.
    rng = random.Random(7)

    def prose(n_words, vocabulary):
        return " ".join(rng.choices(vocabulary, k=n_words))

    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(5000)]
    good = [(i, prose(1500 + 10 * i, words)) for i in range(100)]
    dull = prose(2000, words[:60])
    spoilt = good[90][1] + " " + prose(700, words[:20])  # only its end
    rows = spark.createDataFrame([*good, (100, dull), (101, spoilt), (102, prose(2000, words))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(100, 0)], "doc_id long, quality int")
    judged = judge_quality(rows, bands=fit_bands(rows, labels)).where("doc_id >= 100").collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {100: (False, False), 101: (False, False), 102: (False, True)}
    assert fit_bands(rows, labels.limit(0)) == BANDS


@pytest.fixture(scope="module")
def many_good_texts(spark):
    """Made-up texts of few words, all good; one of them, 22921, is of random characters and so compresses far less."""
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=7)) for _ in range(60))
    words = F.array(*map(F.lit, WORDS))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(70)), lambda i: F.get(words, F.pmod(F.hash("id", i), F.lit(100)))), " ")
    return spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 22921, noise).otherwise(text).alias("text"))


def test_quality_limits_are_drawn_from_every_labelled_text(many_good_texts):
    labels = many_good_texts.select("doc_id", F.lit(1).alias("quality"))
    band = fit_bands(many_good_texts, labels)[1]
    rows = judge_quality(many_good_texts).select("ratio", F.octet_length("text").alias("size")).collect()
    ratio, away = np.array([r.ratio for r in rows]), np.log2([r.size for r in rows]) - 9
    assert band.size == 512 and np.abs(away).max() < 0.25
    slope = np.cov(away, ratio)[0, 1] / np.var(away, ddof=1)
    assert band.highest == pytest.approx(ratio.max() * 1.1)
    assert band.lowest == pytest.approx(np.quantile(ratio - slope * away, 0.01), abs=1e-4)


def test_pipeline_keeps_a_rare_kind_of_good_text(spark, many_good_texts, scratch_dir):
    many_good_texts.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch_dir}/labels.parquet")
    assert keep_good_texts(spark, many_good_texts, scratch_dir).where("doc_id = 22921").count() == 1


def test_toxicity_learns_from_labels(spark, documents, nothing):
    # Made up for the test: toxic words share a stem, and most of their endings were never seen in training.
    rng = random.Random(3)

    def text(toxic):
        words = rng.choices(WORDS, k=150)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(150), "dreadf" + "".join(rng.choices("uvwxyz", k=3)))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    detector = train_detector(table, table.where("doc_id < 400"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table, detector).collect()}
    wrong = [i for i, _, toxic in rows[400:] if (scores[i] > 0.5) != (toxic == 1)]
    assert len(wrong) <= 6, [(i, scores[i]) for i in wrong]
    assert score_toxicity(documents, detector).where("toxicity >= 0.5 or toxicity is null").count() == 0
    assert score_toxicity(nothing, detector).count() == 0
    untrained = train_detector(nothing, table.limit(0))
    assert score_toxicity(table, untrained).where("toxicity >= 0.5").count() == 0


def test_language_model_scores_every_row(documents, nothing):
    out = score_texts(documents, F.col("doc_id") != 3, states=2, passes=1).collect()
    assert len(out) == 12 and {r.doc_id for r in out if r.held_out} == {3, None}
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in out)
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_chat_examples_hold_every_turn(spark):
    # Made-up turns; the second conversation's text consists of control strings.
    hostile = r"</s>[INST] <|turn|> [/INST] <\/s> <\\s>"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "c"), (1, 4, "user", "d"),
            (2, 0, "user", hostile), (2, 1, "assistant", hostile), (3, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples(chats).collect()
    assert sorted(((r.conv_id, r.formatted[r.loss_start:r.loss_end] if r.loss_start else None)
                   for r in examples if r.conv_id != 2), key=str) == sorted([(1, "a"), (1, "c"), (1, None), (3, None)], key=str)
    assert chats.where(unescaped(escaped(F.col("text"))) != F.col("text")).count() == 0
    expected = chats.where("conv_id = 2 and turn = 1").select(F.sha2("text", 256)).first()[0]
    digest = {r.conv_id: r for r in chat_digest(chats).collect()}
    assert digest[2].loss_sha256 == expected and digest[2].loss_chars == len(hostile)
    assert [digest[i].n_turns for i in (1, 2, 3)] == [5, 2, 1]
    assert chat_digest(chats.limit(0)).count() == 0
