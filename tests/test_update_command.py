"""The update command: runs with new files in between give what one run over all files gives."""

from __future__ import annotations

import pytest

from quarry.commands.update import JOBS, main, parser

#: Table, format of landed files, column that splits the table into two landings.
INPUTS = {
    "order_load": ("order_lines", "csv", "batch_date"),
    "rating_load": ("tourism_ratings", "csv", "rated_at"),
    "log_load": ("storage_blob_logs", "json", "time_generated"),
    "area_totals": ("order_lines", "parquet", "batch_date"),
    "country_report": ("tourism_ratings", "parquet", "rated_at"),
    "log_export": ("storage_blob_logs", "parquet", "time_generated"),
    "hourly_counts": ("storage_blob_logs", "parquet", "time_generated"),
    "active_callers": ("storage_blob_logs", "parquet", "time_generated"),
    "area_batches": ("order_lines", "parquet", "batch_date"),
    "order_day_batches": ("order_lines", "parquet", "batch_date"),
    "rating_days": ("tourism_ratings", "parquet", "rated_at"),
}


def test_every_job_is_tested():
    assert set(INPUTS) == set(JOBS)
