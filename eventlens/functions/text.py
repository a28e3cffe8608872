"""String expressions for delimited lines.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (controls, tab, CR, LF and space): the set
# that a field trim removes from both ends of a delimited field.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A base-10 integer with an optional sign and ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def trim_control(col: Column) -> Column:
    """Trim every character at or below U+0020 from both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def fields_without_trailing_empties(line: Column, delimiter: str = ",", limit: int = -1) -> Column:
    """Split on every delimiter and drop empty fields at the end only.

    Leading and inner empty fields stay. Trailing delimiters are removed
    before the split, which is the same as dropping trailing empty fields.
    With a positive ``limit`` the split stops after ``limit - 1`` delimiters
    and the last element holds the unsplit rest, so a decoder that needs only
    the first fields does not cut up arbitrarily long extra fields.
    """
    stripped = F.rtrim(line, F.lit(delimiter))
    return F.split(stripped, re.escape(delimiter), limit)


def long_or_null(text: Column) -> Column:
    """The 64-bit integer spelled by ``text``, or null if it is not one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def int_or_null(text: Column) -> Column:
    """The 32-bit integer spelled by ``text``, or null if it is not one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def split_keep_inner_empties(line: Column, delimiters: str) -> Column:
    """Tokens between single delimiter characters, keeping case.

    Each delimiter character separates two tokens, so leading and inner empty
    tokens stay; empty tokens at the end of the line are dropped. An empty
    line gives one empty token and a line made only of delimiters gives none.
    ``delimiters`` is a regex character class body, e.g. ``" "`` or ``" \\t"``.
    """
    klass = f"[{delimiters}]"
    stripped = F.regexp_replace(line, f"{klass}+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, klass, -1))
    )
