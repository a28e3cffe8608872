"""Items bought by the same users, exactly, also where single users bought very many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n_per_group
from eventlens.plans.activity import BUY
from eventlens.plans.behavior import behavior_events

BOUGHT_TOGETHER_N = 3
LARGE_BASKET = 200
"""Baskets up to this size are expanded into pairs, which costs at most this much per purchase."""


def bought_together(buys: DataFrame, n: int = BOUGHT_TOGETHER_N, large: int = LARGE_BASKET) -> DataFrame:
    """For every item the ``n`` others with the most common buyers: ``item_id, rnk, other_item_id, user_count``.

    ``buys`` has ``user_id`` and ``item_id``; repeated rows count once. Ties go
    to the smaller item.

    Small baskets are expanded into pairs of items. A large basket would make a
    quadratic number of them, but what large baskets add to a pair depends only
    on which of them hold each item. Items held by the same large baskets form
    a group, and of a group only its ``n + 1`` first items can be anyone's best
    partner on that account. So groups are paired instead of items.
    """
    buys = buys.select("user_id", "item_id").distinct()
    heavy = buys.groupBy("user_id").count().where(F.col("count") > large).select("user_id")
    small = buys.join(heavy, "user_id", "left_anti")
    holders = buys.join(heavy, "user_id", "left_semi").groupBy("item_id").agg(F.sort_array(F.collect_list("user_id")).alias("holders"))

    pairs = (
        small.alias("a").join(small.alias("b"), "user_id").where("a.item_id < b.item_id")
        .groupBy(F.col("a.item_id").alias("a"), F.col("b.item_id").alias("b")).count()
    )
    held = lambda name: holders.select(F.col("item_id").alias(name), F.col("holders").alias(f"{name}_holders"))
    both_large = F.greatest(F.size(F.array_intersect("a_holders", "b_holders")), F.lit(0))  # 0 if one has none
    counted = pairs.join(held("a"), "a", "left").join(held("b"), "b", "left").select(
        "a", "b", (F.col("count") + both_large).alias("n")
    )
    way = lambda item, other: F.struct(F.col(item).alias("item_id"), F.col(other).alias("other"), "n")
    directed = counted.select(F.inline(F.array(way("a", "b"), way("b", "a"))))

    by_item = Window.partitionBy("holders").orderBy("item_id")
    first = holders.withColumn("place", F.row_number().over(by_item)).where(F.col("place") <= n + 1)
    groups = holders.select("holders").distinct().select("holders", F.explode("holders").alias("user_id"))
    meeting = groups.alias("x").join(groups.alias("y"), "user_id").groupBy(
        F.col("x.holders").alias("own"), F.col("y.holders").alias("holders")
    ).agg(F.count(F.lit(1)).alias("n"))
    best = top_n_per_group(
        meeting.join(first, "holders").select("own", F.col("item_id").alias("other"), "n"), ["own"], [F.desc("n"), F.asc("other")], n + 1
    )
    by_group = holders.join(best.select(F.col("own").alias("holders"), "other", "n"), "holders").where("item_id != other")

    total = directed.unionByName(by_group.select("item_id", "other", "n")).groupBy("item_id", "other").agg(F.max("n").alias("n"))
    ranked = top_n_per_group(total, ["item_id"], [F.desc("n"), F.asc("other")], n)
    return ranked.select("item_id", "rnk", F.col("other").alias("other_item_id"), F.col("n").alias("user_count"))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item bought, the three others that most of its buyers bought too."""
    events = behavior_events(spark, data_dir, columns=("user_id", "item_id", "behavior"))
    return bought_together(events.where(F.col("behavior") == BUY))
