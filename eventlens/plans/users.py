"""User export: decoding and the latest username per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.lines import SKIP, parse_user_lines
from eventlens.sources.tables import read_table

USERS_HASH = "users"


def user_rows(spark: SparkSession, data_dir: str, mode: str = SKIP) -> DataFrame:
    return parse_user_lines(read_table(spark, data_dir, "user_export")).rows(mode)


def decode_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user export line that decodes: id, username, password, untrimmed."""
    return user_rows(spark, data_dir)


def latest_per_key(rows: DataFrame, key: str, value: str, order_cols: list[str]) -> DataFrame:
    """The value of each key's last row in ``order_cols`` order: key, value.

    ``max_by`` is a mergeable aggregate, so a key with many rows is reduced
    map-side before the shuffle.
    """
    last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order_cols]))
    return rows.groupBy(key).agg(last.alias(value))


def hash_fields(latest: DataFrame, hash_name: str, key: str, value: str) -> DataFrame:
    """Key-value hash entries: hash, field (the key as text), value."""
    return latest.select(
        F.lit(hash_name).alias("hash"),
        F.col(key).cast("string").alias("field"),
        F.col(value).alias("value"),
    )


def user_hash_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user id's latest username as entries of the ``users`` hash."""
    latest = latest_per_key(user_rows(spark, data_dir), "id", "username", ["file_name", "line_no"])
    return hash_fields(latest, USERS_HASH, "id", "username")


def export_users_to_hash(
    spark: SparkSession, data_dir: str, client_factory, mode: str = SKIP, batch_size: int = 1000
) -> None:
    """Decode the user export and upsert each id's latest username into the ``users`` hash."""
    from eventlens.sinks.keyvalue import write_hash

    latest = latest_per_key(user_rows(spark, data_dir, mode), "id", "username", ["file_name", "line_no"])
    write_hash(hash_fields(latest, USERS_HASH, "id", "username"), client_factory, batch_size)
