"""Followed-by matching: pair each start event with the first later follow event.

Within a key, events are ordered by time and then by arrival. A start's
match is the first later event of its key that satisfies the follow
condition; other events in between are skipped and two starts may share one
follow. This is a keyed forward as-of self-join, computed without a join
between all starts and all follows.

To keep one busy key from landing in a single task, each key's events are cut
into time buckets. Inside a bucket a descending window with a growing frame
finds the first follow after each row in one pass. The first follow of every
bucket is then carried backwards over the buckets of its key (one row per key
and bucket that has events), and a start with no follow left in its own bucket
takes the first follow of a later bucket.

When only follows within a limit count, ``followed_within`` needs no carrying:
buckets are as long as the limit, and each follow also visits the bucket before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Time bucket of the first scan: a busy key is split into one task per bucket
# of its events, and the carried table holds a row per key and bucket.
BUCKET_MS = 15_000


def first_follow(
    events: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: Sequence[str],
    is_start: Column,
    is_follow: Column,
    follow_cols: Sequence[str],
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Every start row with its first following follow row (null if none).

    ``events`` is ordered per ``key`` by ``time_ms`` then ``tiebreak``
    (ascending), which must identify a row within its key. The output keeps
    the start rows' columns and adds ``follow``, a struct of ``time_ms``, the
    tiebreak columns and ``follow_cols`` of the matched row.
    """
    order_cols = [time_ms, *tiebreak]
    payload = list(dict.fromkeys([*order_cols, *follow_cols]))
    marked = (
        events.withColumn("_start", is_start)
        .withColumn("_follow", is_follow)
        .where(F.col("_start") | F.col("_follow"))
        .withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    )
    follow_struct = F.when(F.col("_follow"), F.struct(*[F.col(c) for c in payload]))

    # First follow strictly after each row within its key and bucket: rows in
    # descending order, frame = everything before the current row.
    later_first = Window.partitionBy(key, "_bucket").orderBy(
        *[F.col(c).desc() for c in order_cols]
    ).rowsBetween(Window.unboundedPreceding, -1)
    scanned = marked.withColumn("_in_bucket", F.min(follow_struct).over(later_first))

    # First follow of each bucket, then the first follow of any later bucket.
    per_bucket = scanned.groupBy(key, "_bucket").agg(F.min(follow_struct).alias("_first"))
    later_buckets = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_bucket.select(
        key, "_bucket", F.min("_first").over(later_buckets).alias("_after_bucket")
    )

    starts = scanned.where(F.col("_start"))
    joined = starts.join(carried, [key, "_bucket"], "left")
    out_cols = [c for c in events.columns]
    return joined.select(
        *out_cols, F.coalesce(F.col("_in_bucket"), F.col("_after_bucket")).alias("follow")
    )


def followed_within(
    events: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: Sequence[str],
    is_start: Column,
    is_follow: Column,
    limit_ms: int,
) -> DataFrame:
    """Every start row, with ``followed``: whether a follow comes after it in less than ``limit_ms``.

    Rows are ordered as in ``first_follow``. The events are read and shuffled once.
    """
    bucket = F.expr(f"`{time_ms}` div {limit_ms}")
    marked = (
        events.withColumn("_start", is_start)
        .withColumn("_follow", is_follow)
        .where(F.col("_start") | F.col("_follow"))
        .withColumn("_own", bucket)
        .withColumn("_bucket", F.explode(F.when(F.col("_follow"), F.array("_own", F.col("_own") - 1)).otherwise(F.array("_own"))))
    )
    later = Window.partitionBy(key, "_bucket").orderBy(
        *[F.col(c).desc() for c in (time_ms, *tiebreak)]
    ).rowsBetween(Window.unboundedPreceding, -1)
    scanned = marked.withColumn("_next", F.min(F.when(F.col("_follow"), F.col(time_ms))).over(later))
    followed = F.coalesce(F.col("_next") - F.col(time_ms) < limit_ms, F.lit(False))
    return scanned.where(F.col("_start") & (F.col("_bucket") == F.col("_own"))).select(
        *events.columns, followed.alias("followed")
    )
