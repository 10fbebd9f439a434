"""Reports that use days, hours or instants give the same rows whatever the session zone."""

from __future__ import annotations

import pytest

from quarry.jobs import incremental, inventory, logs, ratings
from tests.conftest import data_dir, rows_of

JOBS = [logs.log_operation_summary, logs.log_error_rate_by_hour, logs.trailing_window_filter,
        logs.log_egress_by_container_daily, inventory.cold_blobs,
        ratings.country_rating_trend_daily, incremental.order_day_totals_upsert]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_zone(spark, job):
    utc = rows_of([tuple(r) for r in job(spark, data_dir("odd")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = rows_of([tuple(r) for r in job(spark, data_dir("odd")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
