"""Every exactly-defined query equals its DuckDB statement on the sample tables."""

import os

import pytest

from eventlens.plans import activity, baskets, behavior, books, daily, orders, registrations, topics, users, words
from eventlens.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows

QUERIES = {
    "decode_behavior_lines": behavior.decode_behavior_lines,
    "behavior_line_rejects": behavior.behavior_line_rejects,
    "sliding_item_counts": behavior.sliding_item_counts,
    "hot_items_topn": behavior.hot_items_topn,
    "hot_items_report_job": behavior.hot_items_report_job,
    "hot_items_by_behavior": behavior.hot_items_by_behavior,
    "hot_items_per_category": behavior.hot_items_per_category,
    "hourly_behavior_counts": behavior.hourly_behavior_counts,
    "distinct_users_per_window": behavior.distinct_users_per_window,
    "behavior_late_rows": behavior.behavior_late_rows,
    "late_views_per_window": behavior.late_views_per_window,
    "decode_order_lines": orders.decode_order_lines,
    "order_line_rejects": orders.order_line_rejects,
    "order_timeout_job": orders.order_timeout_job,
    "order_pay_pairs": orders.order_pay_pairs,
    "order_outcome_rates": orders.order_outcome_rates,
    "order_watermark_audit": orders.order_watermark_audit,
    "decode_user_lines": users.decode_user_lines,
    "user_hash_export_job": users.user_hash_export_job,
    "decode_book_actions": books.decode_book_actions,
    "book_thumbs_per_hour_job": books.book_thumbs_per_hour_job,
    "hourly_book_actions": books.hourly_book_actions,
    "thumbs_index_documents": books.thumbs_index_documents,
    "decode_registrations": registrations.decode_registrations,
    "registration_rejects": registrations.registration_rejects,
    "register_count_job": registrations.register_count_job,
    "daily_distinct_registrations": registrations.daily_distinct_registrations,
    "topic_late_messages": topics.topic_late_messages,
    "socket_word_count_job": words.socket_word_count_job,
    "batch_word_count_job": words.batch_word_count_job,
    "whitespace_word_count": words.whitespace_word_count,
    "running_word_count": words.running_word_count,
    "top_words": words.top_words,
    "behavior_funnel_per_day": behavior.behavior_funnel_per_day,
    "hot_categories_topn": behavior.hot_categories_topn,
    "late_rows_per_collector": behavior.late_rows_per_collector,
    "behavior_events_once": activity.behavior_events_once,
    "user_sessions_job": activity.user_sessions_job,
    "user_retention_by_cohort": activity.user_retention_by_cohort,
    "order_reconciliation_job": orders.order_reconciliation_job,
    "order_late_pays": orders.order_late_pays,
    "order_timeout_corrections_job": orders.order_timeout_corrections_job,
    "daily_report_job": daily.daily_report_job,
    "cart_reminder_job": activity.cart_reminder_job,
    "bought_together_job": baskets.bought_together_job,
}

SCALES = ["sf0.001", "sf0.01", "odd"]


def test_every_statement_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(QUERIES[name](spark, data_dir), data_dir, BY_QUERY[name])
