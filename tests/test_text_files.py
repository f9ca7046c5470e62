"""Readers for raw text folders and the generic grouping operators."""

import os


from sparkfold.operators.relational import group_distinct, group_totals, sort_by
from sparkfold.plans import words
from sparkfold.sources.text_files import (project_fields, read_csv, read_csv_rejects, read_lines, read_tbl,
                                          read_tbl_rejects)
from tests.conftest import spark_rows


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_lines_routes_files_and_counts_words(spark, scratch_dir):
    _write(scratch_dir, "a.txt", "  a b \n\nb c\r\n")
    _write(scratch_dir, "notes.md", "ignored words\n")
    lines = read_lines(spark, scratch_dir, "*.txt")
    assert sorted(r.line for r in lines.collect()) == ["", "  a b ", "b c"]
    got = dict(spark_rows(words.word_count_of(lines.withColumnRenamed("line", "text"))))
    assert got == {"a": 1, "b": 2, "c": 1}


def test_read_csv_drops_repeated_headers_and_keeps_quoted_commas(spark, scratch_dir):
    # Made-up retail lines for the test.
    _write(scratch_dir, "s1.csv", 'Row ID,Product,Profit\n1,"Desk, oak",7.5\nRow ID,Product,Profit\n2,Chair,\n')
    df = read_csv(spark, scratch_dir, ["row_id", "product", "profit"], marker="row_id", title="Row ID")
    rows = sorted(spark_rows(df), key=lambda r: r[0])
    assert rows == [("1", "Desk, oak", "7.5"), ("2", "Chair", None)]


def test_read_csv_sets_lines_of_another_length_aside(spark, scratch_dir):
    # A made-up line whose decimal comma splits a field.
    _write(scratch_dir, "s.csv", "id,n,price\n1,0,5\n2,0,015,7\n3,0\n")
    assert spark_rows(read_csv(spark, scratch_dir, ["id", "n", "price"])) == [("1", "0", "5")]
    assert sorted(r.line for r in read_csv_rejects(spark, scratch_dir, ["id", "n", "price"]).collect()) == [
        "2,0,015,7", "3,0"]


def test_tbl_and_positions(spark, scratch_dir):
    _write(scratch_dir, "c.tbl", "1|Ann|x|\n2|Bob|\n\n3|Cy|z|\n")
    good = sorted(spark_rows(read_tbl(spark, scratch_dir, ["k", "name", "comment"]).drop("file_name")))
    assert good == [("1", "Ann", "x"), ("3", "Cy", "z")]
    assert read_tbl_rejects(spark, scratch_dir, 3).count() == 2
    df = spark.createDataFrame([("a,b,c,d",), ("x",)], "line string")
    got = spark_rows(project_fields(df, "line", ",", {"first": 0, "last": -1, "third": 2}))
    assert got == [("a,b,c,d", "a", "d", "c"), ("x", "x", "x", None)]


def test_group_operators(spark):
    df = spark.createDataFrame([("o1", "p:1", 2), ("o1", "p:1", 3), ("o1", "p2", 1), ("o2", "p2", 4)],
                               "order_id string, product_id string, quantity long")
    assert sorted(spark_rows(group_distinct(df, ["order_id"], "product_id", ["quantity"]))) == [
        ("o1", 2, 6), ("o2", 1, 4)]
    assert sorted(spark_rows(group_totals(df, ["order_id"], count="n", sums=["quantity"]))) == [
        ("o1", 3, 6), ("o2", 1, 4)]
    keys = spark.createDataFrame([("10",), ("2",), (None,), ("b",)], "k string")
    assert [r.k for r in sort_by(keys, ["k"]).collect()] == ["10", "2", "b", None]
    assert [r.k for r in sort_by(keys, ["k"], descending=True).collect()] == ["b", "2", "10", None]
