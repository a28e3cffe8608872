"""One daily report over all logs and topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import millis_to_ts, utc_day
from eventlens.plans.activity import BUY, behavior_events_once
from eventlens.plans.behavior import VIEW
from eventlens.plans.books import THUMBS, decode_book_actions
from eventlens.plans.orders import CREATE, PAY, order_events
from eventlens.plans.registrations import registration_rows

FIGURES = ("page_views", "active_users", "buyers", "orders_created", "orders_paid", "new_accounts", "book_thumbs")


def _on_days(rows: DataFrame, ts: Column) -> DataFrame:
    return rows.where(ts.isNotNull()).withColumn("report_day", utc_day(F.unix_millis(ts)))


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, users, buyers, orders, payments, new accounts and likes of every UTC day with any row.

    Users and orders are first brought down to a row per day, so that distinct
    ones are counted without remembering them all in one task.
    """
    kind, behavior = F.col("event_type"), F.col("behavior")
    events = _on_days(behavior_events_once(spark, data_dir), millis_to_ts(F.col("event_ms")))
    users = events.groupBy("report_day", "user_id").agg(
        F.count_if(behavior == VIEW).alias("views"), F.count_if(behavior == BUY).alias("buys")
    )
    orders = _on_days(order_events(spark, data_dir, columns=("order_id", "event_type", "ts")), F.col("ts")).groupBy(
        "report_day", "order_id"
    ).agg(F.count_if(kind == CREATE).alias("creates"), F.count_if(kind == PAY).alias("pays"))
    accounts = _on_days(registration_rows(spark, data_dir).select("id", "ts"), F.col("ts")).groupBy("report_day", "id").count()
    books = _on_days(decode_book_actions(spark, data_dir).select("behavior", "ts"), F.col("ts"))
    sources = [
        users.groupBy("report_day").agg(
            F.sum("views").alias("page_views"), F.count("user_id").alias("active_users"), F.count_if(F.col("buys") > 0).alias("buyers")
        ),
        orders.groupBy("report_day").agg(
            F.count_if(F.col("creates") > 0).alias("orders_created"), F.count_if(F.col("pays") > 0).alias("orders_paid")
        ),
        accounts.groupBy("report_day").agg(F.count("id").alias("new_accounts")),
        books.groupBy("report_day").agg(F.count_if(behavior == THUMBS).alias("book_thumbs")),
    ]
    days = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), sources)
    return days.groupBy("report_day").agg(*(F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES))
