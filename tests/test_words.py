"""Word reports against DuckDB, brute-force Python counts and edge cases."""

import collections
import re
import unicodedata

import pytest

from sparkfold.plans import words
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.repeated_words, words.REPEATED_WORDS_SQL),
    (words.word_count_filtered, words.WORD_COUNT_FILTERED_SQL),
    (words.most_frequent_word, words.MOST_FREQUENT_WORD_SQL),
    (words.word_count_profile, words.WORD_COUNT_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, scale):
    tables = folder(scale)
    assert_rows_equal(spark_rows(query(spark, tables)), duckdb_rows(sql, tables))


def test_sorted_desc_order(spark):
    tables = folder("sf0.001")
    got = spark_rows(words.words_sorted_desc(spark, tables))
    assert got == duckdb_rows(words.WORDS_SORTED_DESC_SQL, tables)
    assert [w for w, _ in got] == sorted((w for w, _ in got), reverse=True)


def _docs(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_raw_tokens_edge_cases(spark):
    docs = _docs(spark, ["  a b ", "", None, "a", "x\x0by\x0cz w\r\nq\tr"])
    got = dict(spark_rows(words.word_count_of(docs)))
    assert got == {"a": 2, "b": 1, "x": 1, "y": 1, "z w": 1, "q": 1, "r": 1}


def test_normalised_words_length_before_lowercase(spark):
    docs = _docs(spark, ["L'Été open-source DATA data", "ÉTÉS été"])
    got = dict(spark_rows(words.word_count_filtered_of(docs, 4, 1)))
    assert got == {"data": 2, "open": 1, "source": 1, "étés": 1}


def test_top_k_ties_and_non_positive_k(spark):
    docs = _docs(spark, ["b b a a c"])
    assert spark_rows(words.top_words_of(docs, 1)) == [(1, "a", 2)]
    assert spark_rows(words.top_words_of(docs, 0)) == [(1, "a", 2)]


def test_line_profile(spark):
    docs = _docs(spark, ["a\nb", "a\r\nb\r\n", "\n\nx", "", None, "one\rtwo\n\n"])
    (row,) = spark_rows(words.word_count_profile_of(docs))
    assert row == (2 + 2 + 3 + 0 + 0 + 3, 2 + 2 + 1 + 2, 5)


def _python_counts(texts):
    c = collections.Counter()
    for t in texts:
        if t:
            c.update(x for x in re.split(r"[ \t\n\x0b\x0c\r]+", t) if x)
    return c


def test_approximations_within_bounds(spark):
    tables = folder("sf0.01")
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    exact = _python_counts(texts)
    (est,) = spark_rows(words.distinct_words_approx(spark, tables))
    assert abs(est[0] - len(exact)) <= 0.05 * len(exact)
    tenth = sorted(exact.values(), reverse=True)[9]
    top = spark_rows(words.top_words_approx(spark, tables))
    assert len(top) == 10 and len({w for w, _ in top}) == 10
    for word, n_est in top:
        assert abs(n_est - exact[word]) <= 0.01 * exact[word]
        assert exact[word] >= 0.99 * tenth


def test_python_letters_rule_matches(spark):
    docs = _docs(spark, ["Ça-va 1234 x2y3 naïve ŒUVRE"])
    got = dict(spark_rows(words.word_count_filtered_of(docs, 4, 1)))
    pieces, cur = [], ""
    for ch in "Ça-va 1234 x2y3 naïve ŒUVRE":
        if unicodedata.category(ch)[0] in "LN":
            cur += ch
        else:
            pieces.append(cur)
            cur = ""
    pieces.append(cur)
    want = collections.Counter(p.lower() for p in pieces if len(p) >= 4)
    assert got == dict(want)
