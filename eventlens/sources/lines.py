"""Decoders for delimited log lines.

A decoder turns the raw ``line`` column into typed columns with Spark
expressions. It returns three views of the same parse:

* the decoded rows, in ``skip`` mode (bad lines left out) or ``strict`` mode
  (the first bad line fails the query);
* the rejected lines with a short reason, for a quarantine table.

Every line lands in exactly one of the decoded rows and the rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rows import keep_where
from eventlens.functions.text import (
    fields_without_trailing_empties,
    int_or_null,
    long_or_null,
    trim_control,
)
from eventlens.functions.time import millis_to_ts

SKIP = "skip"
STRICT = "strict"


@dataclass(frozen=True)
class Decoded:
    """A parse of raw lines: typed columns plus a ``reason`` for rejects."""

    parsed: DataFrame
    columns: tuple[str, ...]
    reject_columns: tuple[str, ...]

    def rows(self, mode: str = SKIP, columns: tuple[str, ...] | None = None) -> DataFrame:
        """The lines that decode; ``strict`` raises on the first one that does not.

        ``columns`` limits the output to the decoded columns a query needs, so
        the others are neither read nor computed (every field is still
        checked, since a line decodes only if all of them do).
        """
        wanted = self.columns if columns is None else tuple(columns)
        unknown = set(wanted) - set(self.columns)
        if unknown:
            raise ValueError(f"not decoded columns: {sorted(unknown)}")
        ok = F.col("reason").isNull()
        if mode == SKIP:
            return keep_where(self.parsed, ok, wanted)
        if mode == STRICT:
            failure = F.raise_error(
                F.concat(
                    F.lit("undecodable input ("),
                    F.col("reason"),
                    F.lit("): "),
                    F.substring(F.to_json(F.struct(*self.reject_columns[:-1])), 1, 300),
                )
            )
            return keep_where(self.parsed, ok, wanted, otherwise=failure)
        raise ValueError(f"unknown decode mode {mode!r}; use 'skip' or 'strict'")

    def rejects(self) -> DataFrame:
        """The lines that do not decode, unchanged, with the first failing check."""
        return keep_where(self.parsed, F.col("reason").isNotNull(), self.reject_columns)


def write_with_quarantine(decoded: Decoded, path: str, mode: str = "overwrite") -> None:
    """Write decoded rows and rejected lines from one pass over the input.

    The Parquet dataset at ``path`` is partitioned by ``status``: ``ok`` rows
    carry the decoded columns, ``rejected`` rows the original line and the
    reason. Readers select a partition, e.g. ``status = 'rejected'`` for the
    quarantine table.
    """
    cols = list(dict.fromkeys([*decoded.columns, *decoded.reject_columns]))
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    good = F.col("reason").isNull()

    def kept(c: str) -> Column:
        in_good, in_bad = c in decoded.columns, c in decoded.reject_columns
        if in_good and in_bad:
            return F.col(c)
        return F.when(good if in_good else ~good, F.col(c))

    out = decoded.parsed.select(*[kept(c).alias(c) for c in cols], status.alias("status"))
    out.write.mode(mode).partitionBy("status").parquet(path)


def _field(i: int) -> Column:
    """Field ``i`` of the split line, trimmed of characters at or below U+0020."""
    return trim_control(F.get(F.col("_f"), i))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def parse_behavior_lines(lines: DataFrame) -> Decoded:
    """Behaviour lines ``user_id,item_id,type_id,behavior,event_ms``.

    Fields are split on every comma with trailing empty fields dropped; at
    least five must remain and later ones are ignored. Each field is trimmed of
    characters at or below U+0020. user_id, item_id and event_ms must be 64-bit
    integers and type_id a 32-bit one; behavior keeps its case and may be empty.
    """
    f = fields_without_trailing_empties(F.col("line"), limit=6)
    staged = lines.select("file_name", "line_no", "line", f.alias("_f"))
    typed = staged.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        long_or_null(_field(0)).alias("user_id"),
        long_or_null(_field(1)).alias("item_id"),
        int_or_null(_field(2)).alias("type_id"),
        _field(3).alias("behavior"),
        long_or_null(_field(4)).alias("event_ms"),
    )
    reason = _first_failure(
        [
            (F.col("_n") < 5, "fewer than 5 fields"),
            (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
            (F.col("item_id").isNull(), "item_id is not a 64-bit integer"),
            (F.col("type_id").isNull(), "type_id is not a 32-bit integer"),
            (F.col("event_ms").isNull(), "event_ms is not a 64-bit integer"),
        ]
    )
    parsed = typed.withColumn("reason", reason).withColumn("ts", millis_to_ts(F.col("event_ms")))
    return Decoded(
        parsed,
        ("file_name", "line_no", "user_id", "item_id", "type_id", "behavior", "event_ms", "ts"),
        ("file_name", "line_no", "line", "reason"),
    )


def parse_order_lines(lines: DataFrame) -> Decoded:
    """Order lines ``order_id, event_type, tx_id, event_ms``.

    Four fields at least, trimmed like behaviour fields. order_id and event_ms
    must be 64-bit integers; event_type keeps its case; an empty tx_id stays an
    empty string, never null.
    """
    f = fields_without_trailing_empties(F.col("line"), limit=5)
    staged = lines.select("file_name", "line_no", "line", f.alias("_f"))
    typed = staged.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        long_or_null(_field(0)).alias("order_id"),
        _field(1).alias("event_type"),
        _field(2).alias("tx_id"),
        long_or_null(_field(3)).alias("event_ms"),
    )
    reason = _first_failure(
        [
            (F.col("_n") < 4, "fewer than 4 fields"),
            (F.col("order_id").isNull(), "order_id is not a 64-bit integer"),
            (F.col("event_ms").isNull(), "event_ms is not a 64-bit integer"),
        ]
    )
    parsed = typed.withColumn("reason", reason).withColumn("ts", millis_to_ts(F.col("event_ms")))
    return Decoded(
        parsed,
        ("file_name", "line_no", "order_id", "event_type", "tx_id", "event_ms", "ts"),
        ("file_name", "line_no", "line", "reason"),
    )


def parse_user_lines(lines: DataFrame) -> Decoded:
    """User export lines ``id,username,password``, nothing trimmed.

    Three fields at least; id must be a 64-bit integer exactly as written (a
    leading space or a letter rejects the line); username and password are
    kept verbatim.
    """
    f = fields_without_trailing_empties(F.col("line"), limit=4)
    staged = lines.select("file_name", "line_no", "line", f.alias("_f"))
    typed = staged.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        long_or_null(F.get(F.col("_f"), 0)).alias("id"),
        F.get(F.col("_f"), 1).alias("username"),
        F.get(F.col("_f"), 2).alias("password"),
    )
    reason = _first_failure(
        [
            (F.col("_n") < 3, "fewer than 3 fields"),
            (F.col("id").isNull(), "id is not a 64-bit integer"),
        ]
    )
    parsed = typed.withColumn("reason", reason)
    return Decoded(
        parsed,
        ("file_name", "line_no", "id", "username", "password"),
        ("file_name", "line_no", "line", "reason"),
    )
