"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

RAW_TABLES = ["behavior_log", "order_log", "user_export", "book_actions", "registrations", "text_feed"]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds, so time zones cannot differ."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_rows(df)]
    got_c, exp_c = Counter(got), Counter(expected)
    missing = list((exp_c - got_c).elements())[:5]
    extra = list((got_c - exp_c).elements())[:5]
    assert got_c == exp_c, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
