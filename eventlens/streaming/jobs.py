"""Long-running jobs: decode a stream, aggregate by event time, write results.

Every job takes a streaming DataFrame of raw rows, so the same code runs
against a topic, a socket or a folder being filled with files, and returns
the started ``StreamingQuery``. Durable jobs require a checkpoint location;
together with idempotent sinks this lets them stop and resume without losing
or repeating output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import hour_of_day
from eventlens.operators.ranking import top_n_per_group
from eventlens.plans.behavior import HOT_N, HOT_SLIDE_MS, HOT_WINDOW_MS, VIEW, hot_items_report, report_text
from eventlens.plans.books import THUMBS, index_documents
from eventlens.plans.orders import CREATE, MATCHED_MSG, PAY, PAY_LIMIT_MS, TIMED_OUT_MSG
from eventlens.plans.registrations import APPROX_RSD, REGISTER_WINDOW_MS
from eventlens.plans.traffic import distinct_sketch, traffic_figures
from eventlens.sinks import files, jdbc, search
from eventlens.sources.lines import SKIP, parse_behavior_lines, parse_order_lines
from eventlens.sources.messages import decode_book_actions, decode_registrations
from eventlens.operators.words import lower_words

WATERMARK_DELAY = "5 seconds"


def _start(frame: DataFrame, name: str, checkpoint: str, mode: str, sink: Callable, trigger: dict | None):
    writer = (
        frame.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def quarantine_stream(
    lines: DataFrame,
    parser: Callable,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the raw lines that ``parser`` rejects, with their reason, to Parquet files.

    The file sink records what each micro-batch wrote in its own log, so a
    restarted job writes every reject exactly once.
    """
    writer = (
        parser(lines).rejects().writeStream.queryName("quarantine")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def windowed_view_counts(lines: DataFrame, decode_mode: str = SKIP, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming per-(window, item) view counts from raw behaviour lines.

    Every decoded event advances event time, views or not: the view test is a
    conditional count rather than a filter in front of the watermark, so a
    quiet item stream still closes its windows.
    """
    events = parse_behavior_lines(lines).rows(decode_mode).withWatermark("ts", delay)
    win = F.window("ts", f"{HOT_WINDOW_MS} milliseconds", f"{HOT_SLIDE_MS} milliseconds")
    counts = events.groupBy(win.alias("window"), "item_id").agg(
        F.count_if(F.col("behavior") == VIEW).alias("view_count")
    )
    return counts.where(F.col("view_count") > 0).select(
        F.col("window.end").alias("window_end"), "item_id", "view_count"
    )


def hot_items_report_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    decode_mode: str = SKIP,
    print_reports: bool = True,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Report the top three viewed items of every sliding hour window as it closes.

    Counts are emitted once per window when the watermark passes its end, so
    every window's complete counts arrive in one micro-batch and are ranked
    there; reports go to UTF-8 text files (one folder per micro-batch,
    overwritten on replay) and, optionally, to the console.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], HOT_N)
        reports = hot_items_report(ranked).orderBy("window_end").persist()
        files.write_text_batch(reports, "report", output_path, batch_id)
        if print_reports:
            files.print_rows(reports, "report")
        reports.unpersist()

    return _start(windowed_view_counts(lines, decode_mode, delay), "hot_items_report", checkpoint, "append", sink, trigger)


RANKING_PARTS = 64
"""A window's items are ranked in so many parts first, so that no task holds all of them."""


def hot_items_text_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    decode_mode: str = SKIP,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Write the report of every sliding hour to text files in a folder per hour of processing, exactly once.

    The file sink's own log commits the files, so readers of ``output_path``
    never see what a failed micro-batch left behind.
    """
    events = parse_behavior_lines(lines).rows(decode_mode, ("item_id", "behavior", "ts")).withWatermark("ts", delay)
    win = F.window("ts", f"{HOT_WINDOW_MS} milliseconds", f"{HOT_SLIDE_MS} milliseconds")
    counts = events.groupBy(win.alias("window"), "item_id").agg(F.count_if(F.col("behavior") == VIEW).alias("views"))
    entry = F.when(F.col("views") > 0, F.struct((-F.col("views")).alias("order"), "item_id", F.col("views").alias("view_count")))
    first = lambda entries: F.slice(F.sort_array(entries), 1, HOT_N)
    parts = counts.groupBy("window", F.pmod(F.xxhash64("item_id"), F.lit(RANKING_PARTS)).alias("part")).agg(
        first(F.collect_list(entry)).alias("top")
    )
    tops = parts.groupBy("window").agg(first(F.flatten(F.collect_list("top"))).alias("top")).where(F.size("top") > 0)
    reports = tops.select(
        report_text(F.col("window.end"), F.col("top")).alias("report"), F.date_format(F.current_timestamp(), "yyyy-MM-dd--HH").alias("hour")
    )
    writer = (
        reports.writeStream.queryName("hot_items_text").outputMode("append").format("text").partitionBy("hour")
        .option("path", output_path).option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def order_results_stream(
    lines: DataFrame, limit_ms: int = PAY_LIMIT_MS, decode_mode: str = SKIP, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Streaming order results: one row per create, matched or timed out.

    Creates and pays come from one watermarked stream. A left outer interval
    join finds any pay of the same order after the create (by time, then
    arrival) and less than the limit later; if the first following pay is in
    time some pay matches, and if none does the create times out when the
    watermark passes its deadline. Several matching pays give one row.
    """
    events = parse_order_lines(lines).rows(decode_mode).withWatermark("ts", delay)
    # Conditions on the watermark column stay above the watermark, so that every
    # event advances time, not only the creates and pays.
    timed = lambda kind: F.when(F.col("ts").isNotNull(), F.col("event_type") == kind)
    creates = events.where(timed(CREATE)).select(
        "file_name", "line_no", "order_id", "event_ms", "ts"
    )
    pays = events.where(timed(PAY)).select(
        F.col("file_name").alias("p_file"),
        F.col("line_no").alias("p_line"),
        F.col("order_id").alias("p_order"),
        F.col("event_ms").alias("p_ms"),
        F.col("ts").alias("p_ts"),
    )
    after = (F.col("p_ms") > F.col("event_ms")) | (
        (F.col("p_ms") == F.col("event_ms"))
        & (
            (F.col("p_file") > F.col("file_name"))
            | ((F.col("p_file") == F.col("file_name")) & (F.col("p_line") > F.col("line_no")))
        )
    )
    cond = (
        (F.col("p_order") == F.col("order_id"))
        & (F.col("p_ts") >= F.col("ts"))
        & (F.col("p_ts") <= F.col("ts") + F.expr(f"INTERVAL {limit_ms} MILLISECONDS"))
        & after
        & (F.col("p_ms") - F.col("event_ms") < limit_ms)
    )
    joined = creates.join(pays, cond, "leftOuter")
    results = joined.select(
        "file_name",
        "line_no",
        "order_id",
        "ts",
        F.when(F.col("p_ms").isNotNull(), F.lit(MATCHED_MSG)).otherwise(F.lit(TIMED_OUT_MSG)).alias("result_msg"),
    )
    return results.dropDuplicatesWithinWatermark(["file_name", "line_no"])


def order_timeout_stream(
    lines: DataFrame,
    write_matched: Callable[[DataFrame, int], None],
    write_timed_out: Callable[[DataFrame, int], None],
    checkpoint: str,
    decode_mode: str = SKIP,
    trigger: dict | None = None,
    limit_ms: int = PAY_LIMIT_MS,
    delay: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Run the order timeout job: matches to the main output, timeouts to a side output."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "order_id", "result_msg").persist()
        write_matched(batch.where(F.col("result_msg") == MATCHED_MSG), batch_id)
        write_timed_out(batch.where(F.col("result_msg") == TIMED_OUT_MSG), batch_id)
        batch.unpersist()

    return _start(order_results_stream(lines, limit_ms, decode_mode, delay), "order_timeout", checkpoint, "append", sink, trigger)


def site_traffic_stream(lines: DataFrame, decode_mode: str = SKIP, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming traffic figures of every sliding hour, once, when it closes.

    Each 5-minute slice keeps a count and two sketches of fixed size; the hours
    merge those of their slices, so no user is remembered and no row copied.
    """
    events = parse_behavior_lines(lines).rows(decode_mode, ("user_id", "item_id", "behavior", "ts")).withWatermark("ts", delay)
    slices = events.groupBy(F.window("ts", f"{HOT_SLIDE_MS} milliseconds").alias("slice")).agg(
        F.count_if(F.col("behavior") == VIEW).alias("views"), distinct_sketch("user_id").alias("viewers"), distinct_sketch("item_id").alias("items")
    )
    hour = F.window("slice", f"{HOT_WINDOW_MS} milliseconds", f"{HOT_SLIDE_MS} milliseconds")
    hours = slices.groupBy(hour.alias("hour")).agg(
        F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers"), F.hll_union_agg("items").alias("items")
    )
    return traffic_figures(hours.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "views", "viewers", "items"))


def thumbs_per_hour_stream(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming hourly thumbs counts (window_start, hour_of_day, book_thumbs) from raw messages."""
    actions = decode_book_actions(messages).where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    counts = actions.groupBy(F.window("ts", "1 hour").alias("window")).agg(
        F.count_if(F.col("behavior") == THUMBS).alias("book_thumbs")
    )
    return counts.where(F.col("book_thumbs") > 0).select(
        F.col("window.start").alias("window_start"),
        hour_of_day(F.col("window.start")).alias("hour_of_day"),
        "book_thumbs",
    )


def book_thumbs_index_stream(
    messages: DataFrame,
    client_factory: Callable[[], object],
    checkpoint: str,
    batch_size: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Index one document per closed hour window; ids from the window start make replays overwrite."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        search.index_documents(index_documents(batch), client_factory, batch_size)

    return _start(thumbs_per_hour_stream(messages), "book_thumbs_per_hour", checkpoint, "append", sink, trigger)


def register_counts_stream(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming distinct ids per 5-minute window (start_time, end_time, user_count).

    Exact distinct counts are two chained aggregations: one row per window
    and id (duplicates collapse), then a count of non-null ids per window.
    """
    regs = decode_registrations(messages).where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    win = F.window("ts", f"{REGISTER_WINDOW_MS} milliseconds")
    per_id = regs.groupBy(win.alias("window"), "id").agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_id.groupBy("window").agg(F.count("id").alias("user_count"))
    return per_window.select(
        F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"), "user_count"
    )


def approx_register_counts_stream(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming estimated distinct ids per 5-minute window (start_time, end_time, approx_user_count).

    Each open window keeps one fixed-size sketch instead of every id seen, so
    state stays small however many ids arrive.
    """
    regs = decode_registrations(messages).where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    win = F.window("ts", f"{REGISTER_WINDOW_MS} milliseconds")
    counts = regs.groupBy(win.alias("window")).agg(
        F.approx_count_distinct("id", APPROX_RSD).cast("double").alias("approx_user_count")
    )
    return counts.select(
        F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"), "approx_user_count"
    )


def register_count_jdbc_stream(
    messages: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one row per closed window to a relational table; replays add nothing twice."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_new_keys(batch, url, table, ["start_time"], properties)

    return _start(register_counts_stream(messages), "register_count", checkpoint, "append", sink, trigger)


def running_word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running totals per lower-cased word; in update mode each micro-batch emits the changed totals."""
    words = lines.select(F.explode(lower_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_console_stream(lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print the changed word totals after every micro-batch."""
    writer = (
        running_word_counts_stream(lines)
        .writeStream.queryName("word_count")
        .outputMode("update")
        .format("console")
        .option("truncate", False)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
