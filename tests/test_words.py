"""Tokenisers and word counts."""

from pyspark.sql import functions as F

from eventlens.operators.words import WHITESPACE_CHARS, count_tokens, delimited_tokens, lower_words


def _counts(spark, lines, tokens):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return {r.word: r.n for r in count_tokens(df, tokens).collect()}


def test_lower_words(spark):
    got = _counts(spark, ["To be, or not to BE", "Café a_b", "汉字", ""], lower_words(F.col("line")))
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "caf": 1, "a_b": 1}


def test_space_tokens_keep_leading_and_inner_empties(spark):
    got = _counts(spark, [" a  b  ", "", "   ", "x\ty"], delimited_tokens(F.col("line")))
    assert got == {"": 3, "a": 1, "b": 1, "x\ty": 1}


def test_whitespace_tokens(spark):
    got = _counts(spark, ["a\tb c\r", "\t\t", "d\u00a0e"], delimited_tokens(F.col("line"), WHITESPACE_CHARS))
    assert got == {"a": 1, "b": 1, "c": 1, "d\u00a0e": 1}
