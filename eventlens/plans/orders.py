"""Queries over the order log: decoding, pay matching, timeouts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import millis_to_ts, utc_day
from eventlens.operators.payers import least_follows
from eventlens.operators.progress import with_watermark_ms
from eventlens.operators.sequences import first_follow, followed_within
from eventlens.operators.windows import DAY_MS, MINUTE_MS, has_window, tumbling_window
from eventlens.sources.lines import SKIP, parse_order_lines
from eventlens.sources.tables import read_table

CREATE = "create"
PAY = "pay"
PAY_LIMIT_MS = 15_000
# Result messages of the order timeout job: paid in time, and timed out.
MATCHED_MSG = "payed successfully"
TIMED_OUT_MSG = "timeOut"
AUDIT_DELAY_MS = 3_000


def order_events(
    spark: SparkSession, data_dir: str, mode: str = SKIP, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed order events from the order log (optionally only some columns)."""
    return parse_order_lines(read_table(spark, data_dir, "order_log")).rows(mode, columns)


def decode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order log line that decodes, as typed order events."""
    return order_events(spark, data_dir)


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order log lines that do not decode, unchanged, with a reason."""
    return parse_order_lines(read_table(spark, data_dir, "order_log")).rejects()


def creates_with_first_pay(orders: DataFrame) -> DataFrame:
    """Every create with the first later pay of its order (``follow``, or null).

    Order within an order id: event time, then arrival (file name, line).
    """
    return first_follow(
        orders.select("file_name", "line_no", "order_id", "event_type", "tx_id", "event_ms", "ts"),
        key="order_id",
        time_ms="event_ms",
        tiebreak=["file_name", "line_no"],
        is_start=F.col("event_type") == CREATE,
        is_follow=F.col("event_type") == PAY,
        follow_cols=["tx_id"],
    )


def order_outcomes(orders: DataFrame, limit_ms: int = PAY_LIMIT_MS) -> DataFrame:
    """Each create with ``result_msg``: paid within the limit, or timed out."""
    creates = followed_within(
        orders.select("file_name", "line_no", "order_id", "event_type", "event_ms", "ts"),
        key="order_id",
        time_ms="event_ms",
        tiebreak=["file_name", "line_no"],
        is_start=F.col("event_type") == CREATE,
        is_follow=F.col("event_type") == PAY,
        limit_ms=limit_ms,
    )
    message = F.when(F.col("followed"), F.lit(MATCHED_MSG)).otherwise(F.lit(TIMED_OUT_MSG))
    return creates.select("file_name", "line_no", "order_id", "ts", message.alias("result_msg"))


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every create: paid within 15 s, or timed out."""
    return order_outcomes(order_events(spark, data_dir)).select(
        "file_name", "line_no", "order_id", "result_msg"
    )


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The main output (matched) and the side output (timed out)."""
    return (
        outcomes.where(F.col("result_msg") == MATCHED_MSG),
        outcomes.where(F.col("result_msg") == TIMED_OUT_MSG),
    )


def order_pay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every create with the first pay that follows it, and the delay (null if no long holds it)."""
    matched = creates_with_first_pay(order_events(spark, data_dir)).where(F.col("follow").isNotNull())
    latency = F.try_subtract("follow.event_ms", "event_ms")
    return matched.select(
        "file_name",
        "line_no",
        "order_id",
        F.col("follow.file_name").alias("pay_file_name"),
        F.col("follow.line_no").alias("pay_line_no"),
        F.col("follow.tx_id").alias("tx_id"),
        latency.alias("latency_ms"),
        F.coalesce(latency < PAY_LIMIT_MS, F.lit(False)).alias("within_limit"),
    )


def order_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-minute window of creation: creates, matched, timed out and match rate."""
    outcomes = order_outcomes(order_events(spark, data_dir)).where(has_window("ts", 5 * MINUTE_MS))
    matched = F.col("result_msg") == MATCHED_MSG
    counted = outcomes.groupBy(tumbling_window("ts", 5 * MINUTE_MS).alias("_w")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("timed_out"),
    )
    return counted.select(
        F.col("_w.start").alias("window_start"),
        "creates",
        "matched",
        "timed_out",
        (F.col("matched") / F.col("creates")).alias("match_rate"),
    )


def order_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row's watermark at arrival (3 s delay, per file) and lateness."""
    orders = order_events(spark, data_dir, columns=("file_name", "line_no", "event_ms"))
    audited = with_watermark_ms(orders, ["file_name"], "line_no", "event_ms", AUDIT_DELAY_MS)
    return audited.select("file_name", "line_no", "event_ms", "watermark_ms", "is_late")


# Relative rank error of the latency quantile sketch is about 1 / accuracy.
LATENCY_ACCURACY = 10_000


def order_pay_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of order creation: paid creates and their pay latency quantiles.

    Quantiles (median, 90th, 99th percentile in milliseconds) come from a
    mergeable sketch with bounded memory per day, however many orders a day
    holds; useful to check whether the 15 s limit fits real payment times.
    """
    pairs = creates_with_first_pay(order_events(spark, data_dir)).where(
        F.col("follow").isNotNull() & has_window("ts", DAY_MS)
    )
    latency = F.try_subtract("follow.event_ms", "event_ms")
    day = F.timestamp_seconds(F.floor(F.col("event_ms") / F.lit(86_400_000)) * F.lit(86_400))
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], LATENCY_ACCURACY)
    grouped = pairs.groupBy(day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("paid_creates"),
        F.count_if(latency < PAY_LIMIT_MS).alias("paid_within_limit"),
        q.alias("_q"),
    )
    return grouped.select(
        "day_start",
        "paid_creates",
        "paid_within_limit",
        F.col("_q")[0].alias("p50_latency_ms"),
        F.col("_q")[1].alias("p90_latency_ms"),
        F.col("_q")[2].alias("p99_latency_ms"),
    )


CANCEL = "cancel"


def order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates, distinct payments and cancels of each order, with flags for what does not add up.

    A pay sent again with the same transaction id is one payment.
    """
    events = order_events(spark, data_dir, columns=("order_id", "event_type", "tx_id"))
    kind = F.col("event_type")
    counted = events.where(kind.isin(CREATE, PAY, CANCEL)).groupBy("order_id").agg(
        F.count_if(kind == CREATE).alias("creates"),
        F.count_distinct(F.when(kind == PAY, F.col("tx_id"))).alias("payments"),
        F.count_if(kind == CANCEL).alias("cancels"),
    )
    return counted.select(
        "*",
        (F.col("payments") > 1).alias("paid_twice"),
        ((F.col("payments") > 0) & (F.col("creates") == 0)).alias("paid_without_create"),
        ((F.col("payments") > 0) & (F.col("cancels") > 0)).alias("paid_and_cancelled"),
    )


STREAM_DELAY_MS = 5_000


def order_late_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of payment: pays, those a live timeout job sees too late, and wrong timeouts among them.

    A pay is late when the watermark of its file had passed the create's limit
    before it arrived. The timeout was wrong if the pay itself was in time.
    """
    orders = order_events(spark, data_dir, columns=("file_name", "line_no", "order_id", "event_type", "event_ms"))
    pairs = first_follow(
        with_watermark_ms(orders, ["file_name"], "line_no", "event_ms", STREAM_DELAY_MS),
        key="order_id",
        time_ms="event_ms",
        tiebreak=["file_name", "line_no"],
        is_start=F.col("event_type") == CREATE,
        is_follow=F.col("event_type") == PAY,
        follow_cols=["watermark_ms"],
    ).where(F.col("follow").isNotNull() & millis_to_ts(F.col("follow.event_ms")).isNotNull())
    seen_live = F.col("watermark_ms").isNull() | (F.col("event_ms") > F.col("watermark_ms"))
    arrives_first = F.struct("file_name", "line_no") < F.struct("follow.file_name", "follow.line_no")
    expired = F.coalesce(
        F.try_subtract("follow.watermark_ms", "event_ms") >= PAY_LIMIT_MS, F.col("follow.watermark_ms") > 0, F.lit(False)
    )  # a difference that no long holds is as large as its sign says
    late = seen_live & arrives_first & expired
    in_time = F.coalesce(F.try_subtract("follow.event_ms", "event_ms") < PAY_LIMIT_MS, F.lit(False))
    pays = pairs.groupBy("follow.file_name", "follow.line_no", "follow.event_ms").agg(
        F.bool_or(late).alias("late"), F.bool_or(late & in_time).alias("wrong")
    )
    return pays.groupBy(utc_day(F.col("event_ms")).alias("pay_day")).agg(
        F.count(F.lit(1)).alias("pays"),
        F.count_if("late").alias("late_pays"),
        F.count_if("wrong").alias("wrong_timeouts"),
    )


def timeout_reports(orders: DataFrame, limit_ms: int = PAY_LIMIT_MS, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """What a self-correcting timeout job reports: revision 1 of every create, and 2 where a late pay changes it.

    A pay is in time if it arrives before its create, or before the watermark of
    its file has passed the create's limit.
    """
    arrival = F.struct("file_name", "line_no")
    events = with_watermark_ms(
        orders.select("file_name", "line_no", "order_id", "event_type", "event_ms"), ["file_name"], "line_no", "event_ms", delay_ms
    ).drop("is_late")
    creates = least_follows(
        events, "order_id", "event_ms", ["file_name", "line_no"], F.col("event_type") == CREATE, F.col("event_type") == PAY, limit_ms,
        {"first_arrival": arrival, "least_watermark": F.coalesce("watermark_ms", F.lit(-(2**63)))},
    )
    expires = F.try_subtract("least_watermark", "event_ms")
    in_time = (F.col("first_arrival") < arrival) | F.coalesce(expires < limit_ms, F.col("least_watermark") < 0)
    paid, known = F.col("first_arrival").isNotNull(), F.coalesce(in_time, F.lit(False))
    report = lambda revision, message: F.struct(F.lit(revision).cast("long").alias("revision"), F.lit(message).alias("result_msg"))
    reports = (
        F.when(known, F.array(report(1, MATCHED_MSG)))
        .when(paid, F.array(report(1, TIMED_OUT_MSG), report(2, MATCHED_MSG)))
        .otherwise(F.array(report(1, TIMED_OUT_MSG)))
    )
    return creates.select("file_name", "line_no", "order_id", F.inline(reports))


def order_timeout_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every create what was reported when its limit passed, and the correction if a late pay changed that."""
    return timeout_reports(order_events(spark, data_dir))
