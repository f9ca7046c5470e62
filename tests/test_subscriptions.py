"""Subscription reports against DuckDB statements of the same results, plus edge cases."""

import pytest


def _facts(spark, rows):
    return spark.createDataFrame(rows, "date_id string, offer_id string, region_id string, "
                                       "segment_id string, new_subscribers string, "
                                       "active_subscribers string, cancellations string")


def test_line_separators_do_not_pass_as_digits(spark):
    # Unicode line and next-line separators after a digit: not numbers; a trailing
    # line feed is trimmed from measures but not accepted by the integer rule.
    from sparkfold.functions.clean import integer_text, measure
    df = spark.createDataFrame([("5\u2028",), ("5\u0085",), ("5",), ("5\n",)], "s string")
    got = [tuple(r) for r in df.select(integer_text("s"), measure("s")).collect()]
    assert got == [(None, None), (None, None), (5, 5.0), (None, 5.0)]
