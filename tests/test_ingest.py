"""Tests for ingestion: landing, catch-up loads, quarantine and database extraction."""

import json
import os
import subprocess
import sys
import textwrap
import uuid
from datetime import date, datetime

import pytest
from noticemill.plans.ingest.raw_lines import quarantine_lines
from noticemill.settings import BROADCAST_BYTES, CATALOG_DATABASE
from noticemill.sources.warehouse import Warehouse
from tests.support import make_input_df, to_sorted_tuples

PUBLISH_TIMES = {
    1: datetime(2021, 4, 29, 16, 19, 59),
    2: datetime(2021, 4, 29, 16, 20),
    3: datetime(2021, 4, 30, 16, 19, 59),
    4: datetime(2021, 4, 30, 16, 20),
}


@pytest.fixture
def source(spark):
    events = [
        {"auto_inc": key, "news_id": f"n{key}", "event_subject": "甲\r\n\x01公司"}
        for key in PUBLISH_TIMES
    ]
    announcements = [
        {"news_id": f"n{key}", "news_type": 5, "pubdate": publish_time, "url": ""}
        for key, publish_time in PUBLISH_TIMES.items()
    ]
    return make_input_df(spark, "announcement_events", events), make_input_df(
        spark, "announcements", announcements
    )


@pytest.fixture
def landing(spark, tmp_path):
    return Warehouse.under(spark, str(tmp_path)).landing


def test_each_line_is_accepted_or_quarantined(spark, tmp_path):
    def make_lines_df(*texts):
        rows = [
            {"line_id": n, "dt": "20210201", "line_text": text}
            for n, text in enumerate(texts)
        ]
        return make_input_df(spark, "landing_lines", rows)

    def read_output(table, *columns):
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / table)).select(*columns)
        )

    valid_line = "\x01".join(["7", "", "", "", "05", *[""] * 6])
    quarantine_lines(make_lines_df(valid_line, "", valid_line + "\x01"), str(tmp_path))
    assert read_output("accepted", "line_id", "id", "news_type") == [(0, 7, 5)]
    expected_reasons = [(1, "too_few_fields"), (2, "too_many_fields")]
    assert read_output("quarantine", "line_id", "reason") == expected_reasons
    assert read_output("counts", "accepted_count", "rejected_count") == [(1, 2)]

    quarantine_lines(make_lines_df(valid_line, valid_line), str(tmp_path))
    assert read_output("quarantine", "line_id") == []
    assert read_output("counts", "accepted_count", "rejected_count") == [(2, 0)]
