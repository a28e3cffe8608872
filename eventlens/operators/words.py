"""Tokenisers and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_keep_inner_empties

# Runs of characters other than ASCII letters, digits and '_' separate words.
NON_WORD = "[^A-Za-z0-9_]+"
# The single characters counted as white space by the whitespace splitter:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \\t\\n\\x0B\\f\\r"
SPACE_CHAR = " "


def lower_words(line: Column) -> Column:
    """Lower-cased word tokens of a line, empty tokens dropped (an array)."""
    return F.filter(F.split(F.lower(line), NON_WORD, -1), lambda w: w != "")


def delimited_tokens(line: Column, delimiters: str = SPACE_CHAR) -> Column:
    """Case-kept tokens between single delimiter characters (an array).

    Leading and inner empty tokens stay, trailing ones are dropped; an empty
    line gives one empty token.
    """
    return split_keep_inner_empties(line, delimiters)


def count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    """One row per distinct token: word, n.

    Tokens are counted map-side before the shuffle on the word, so a very
    frequent word costs one partial count per task, not one row per use.
    """
    exploded = lines.select(F.explode(tokens).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def token_occurrences(lines: DataFrame, seq_col: str, tokens: Column) -> DataFrame:
    """One row per token occurrence: the line's sequence number, 1-based pos, word."""
    return lines.select(F.col(seq_col), F.posexplode(tokens).alias("_p", "word")).select(
        seq_col, (F.col("_p") + 1).cast("long").alias("pos"), "word"
    )
