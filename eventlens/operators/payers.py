"""Follows within a limit, summed up from both sides of a bucket border.

All follows less than ``limit_ms`` after a start lie in the start's own bucket
of that length, after it, or in the next bucket, before the start's place in
its own. So two growing frames see each of them once, however busy the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_follows(
    events: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: Sequence[str],
    is_start: Column,
    is_follow: Column,
    limit_ms: int,
    values: dict[str, Column],
) -> DataFrame:
    """Every start row with the least of each of ``values`` among the follows within the limit (null without any).

    A follow comes later in the order of ``time_ms`` and ``tiebreak``, and by
    less than ``limit_ms``. ``values`` names columns of the follow, not null.
    """
    place = F.pmod(F.col(time_ms), F.lit(limit_ms))
    bucket = F.expr(f"`{time_ms}` div {limit_ms}") - F.when(F.col(time_ms) % limit_ms < 0, 1).otherwise(0)
    marked = events.withColumn("_start", is_start).withColumn("_follow", is_follow).where("_start OR _follow")
    own = F.struct(bucket.alias("bucket"), F.lit(True).alias("own"))
    following = F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own"))
    placed = marked.withColumn("_place", place).select(
        "*", F.inline(F.when(F.col("_start"), F.array(own, following)).otherwise(F.array(own)))
    )
    visits = ~F.col("own")  # a start in the bucket after its own
    order = [F.col("_place"), visits.cast("int").desc(), *(F.col(c) for c in tiebreak)]
    before = Window.partitionBy(key, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key, "bucket").orderBy(
        F.col("_place").desc(), visits.cast("int"), *(F.col(c).desc() for c in tiebreak)
    ).rowsBetween(Window.unboundedPreceding, -1)
    seen = {name: F.when(F.col("_follow") & F.col("own"), value) for name, value in values.items()}
    least = [F.when(F.col("own"), F.min(v).over(after)).otherwise(F.min(v).over(before)).alias(f"_{name}") for name, v in seen.items()]
    halves = placed.select("*", *least).where("_start")
    return halves.groupBy(*events.columns).agg(*(F.min(f"_{name}").alias(name) for name in values))
