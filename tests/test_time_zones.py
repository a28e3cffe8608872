"""Results do not depend on the session time zone."""

import os

import pytest

from eventlens.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows
from tests.test_reference_sql import QUERIES

ZONE_SENSITIVE = [
    "hot_items_report_job",
    "book_thumbs_per_hour_job",
    "hourly_book_actions",
    "thumbs_index_documents",
    "daily_distinct_registrations",
    "behavior_funnel_per_day",
    "late_rows_per_collector",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_rows_in_another_zone(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(QUERIES[name](spark, data_dir), data_dir, BY_QUERY[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
