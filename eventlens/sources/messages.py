"""Decoders for JSON topic messages.

Fields are read by name, in any order; of a repeated name the last value
counts. Two policies exist:

* strict: a non-null value that is not a JSON object fails the query;
* lenient: such messages are skipped (and can be quarantined), and fields
  that cannot be read become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rows import keep_where
from eventlens.functions.text import long_or_null
from eventlens.functions.time import seconds_ts_from_millis

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"
_END_MARKER = "~end of message~"

MESSAGE_KEY = ("topic", "part_no", "msg_offset")
BOOK_FIELDS = ("user_id", "book_id", "book_type_id", "behavior", "create_time")
REGISTRATION_FIELDS = ("id", "username", "create_time")


# JSON as the standard has it, without the leniency of Spark's defaults.
_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _object_text(value: Column) -> Column:
    """The message if the whole text is one JSON object, else null.

    The JSON parser ignores text after a complete value. In an array with an
    end marker behind the message, such text breaks the parse or adds elements.
    """
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(f',"{_END_MARKER}"]')), "array<string>", _STANDARD)
    alone = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _END_MARKER)
    return F.when(alone & F.ltrim(value, F.lit(JSON_WHITESPACE)).startswith("{"), F.get(parts, F.lit(0)))


def _members(text: Column, names: tuple[str, ...]) -> Column:
    """The named members of an object, each as a VARIANT that keeps its JSON type."""
    return F.from_json(text, ", ".join(f"`{n}` variant" for n in names), _STANDARD)


def _integer_member(name: str) -> Column:
    """A member holding a JSON integer, or a JSON string of only a base-10
    integer, as a 64-bit number; null for anything else."""
    member = F.col(f"_m.{name}")
    whole = F.schema_of_variant(member).isin("BIGINT", "STRING")
    return F.when(whole, long_or_null(F.try_variant_get(member, "$", "string")))


def _string_member(name: str) -> Column:
    """A member holding a JSON string, unescaped; null for any other type."""
    member = F.col(f"_m.{name}")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def _read(messages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Messages with ``_ok`` (one JSON object) and its members ``_m``."""
    texts = messages.select(*MESSAGE_KEY, "kafka_ts", "value", _object_text(F.col("value")).alias("_text"))
    return texts.select(
        *MESSAGE_KEY, "kafka_ts", "value", F.col("_text").isNotNull().alias("_ok"), _members(F.col("_text"), names).alias("_m")
    )


def decode_book_actions(messages: DataFrame) -> DataFrame:
    """Strictly decode book action messages.

    Output: topic, part_no, msg_offset, kafka_ts, user_id, book_id,
    book_type_id, behavior, create_time and ts (create_time truncated toward
    zero to whole UTC seconds). Messages with a null value are left out; any
    other value that is not a JSON object fails the query. A number that is
    not an integer, or text that is not one, gives null, and so does a
    behavior that is not text.
    """
    failure = F.raise_error(F.concat(F.lit("malformed message: "), F.to_json(F.col("_where"))))
    typed = _read(messages.where(F.col("value").isNotNull()), BOOK_FIELDS).select(
        *MESSAGE_KEY,
        "kafka_ts",
        "_ok",
        _integer_member("user_id").alias("user_id"),
        _integer_member("book_id").alias("book_id"),
        _integer_member("book_type_id").alias("book_type_id"),
        _string_member("behavior").alias("behavior"),
        _integer_member("create_time").alias("create_time"),
        F.struct(*MESSAGE_KEY, F.substring("value", 1, 200).alias("value")).alias("_where"),
    )
    decoded = keep_where(typed, F.col("_ok"), [*MESSAGE_KEY, "kafka_ts", *BOOK_FIELDS], otherwise=failure)
    return decoded.withColumn("ts", seconds_ts_from_millis(F.col("create_time")))


def _parse_registrations(messages: DataFrame) -> DataFrame:
    return _read(messages, REGISTRATION_FIELDS).select(
        *MESSAGE_KEY,
        "kafka_ts",
        "value",
        "_ok",
        _integer_member("id").alias("id"),
        _string_member("username").alias("username"),
        _integer_member("create_time").alias("create_time"),
    )


def decode_registrations(messages: DataFrame) -> DataFrame:
    """Leniently decode registration messages.

    Output: topic, part_no, msg_offset, kafka_ts, id, username, create_time,
    ts. Null, truncated or otherwise malformed values give no row; ``id`` and
    ``create_time`` accept a JSON integer or a string of only digits;
    ``username`` must be a JSON string. Anything else is null.
    """
    parsed = _parse_registrations(messages)
    decoded = keep_where(parsed, F.col("_ok"), [*MESSAGE_KEY, "kafka_ts", *REGISTRATION_FIELDS])
    return decoded.withColumn("ts", seconds_ts_from_millis(F.col("create_time")))


def registration_rejects(messages: DataFrame) -> DataFrame:
    """Messages the lenient decoder skips, copied unchanged for quarantine."""
    return keep_where(
        _parse_registrations(messages), ~F.col("_ok"), ["part_no", "msg_offset", "kafka_ts", "value"]
    )
