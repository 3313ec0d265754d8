"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

from datetime import datetime
from functools import partial

import pytest

from noticemill.jobs import JOBS
from noticemill.settings import STREAM_BATCH_BYTES
from noticemill.sources.tables import read_afresh, stream_table
from noticemill.streaming import matching
from noticemill.streaming.landing import read_landed, start_landing
from noticemill.streaming.monitors import read_volumes, start_volumes
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add_file,
    sample_dir,
    settings,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

STREAMED_TABLES = {
    "stream_ingest_landing": ["announcement_events"],
    "stream_announcement_match": ["announcement_events", "announcements"],
    "stream_event_result": ["landed_events"],
    "stream_announcement_volume": ["announcements"],
    "stream_negative_alerts": ["announcement_events"],
}


def delete_last_commit(out_dir):
    """Simulate a crash after the last micro-batch was written but before its checkpoint commit."""
    (commits_dir,) = out_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def run_incrementally_with_replay(spark, tmp_path, job_name, streamed_tables):
    """Stream unordered rows in three files, with a restart and batch replay after the first."""
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_tables(
        data_dir, **{name: tables[name] for name in tables.keys() - streamed_tables}
    )
    for table in streamed_tables:
        add_file(data_dir, table, tables[table][0::3])
    JOBS[job_name](spark, str(data_dir), str(out_dir))
    delete_last_commit(out_dir)
    for table in streamed_tables:
        add_file(data_dir, table, tables[table][1::3])
        add_file(data_dir, table, tables[table][2::3])
    with settings(spark, {STREAM_BATCH_BYTES.key: 1}):
        return JOBS[job_name](spark, str(data_dir), str(out_dir)), str(data_dir)


def assert_deduplicated(result_df, data_dir):
    events = read_table_rows(data_dir, "announcement_events")
    linked_events = (row for row in events if row["news_id"] is not None)
    source_rows = {
        tuple(row[column] for column in result_df.columns) for row in linked_events
    }
    rows = to_sorted_tuples(result_df)
    assert set(rows) <= source_rows
    assert (
        len(rows)
        == len({row[:4] for row in rows})
        == len({row[:4] for row in source_rows})
    )


def test_deduplicates_across_restart(spark, tmp_path):
    streamed_tables = ["announcement_events"]
    assert_deduplicated(
        *run_incrementally_with_replay(
            spark, tmp_path, "stream_event_dedup", streamed_tables
        )
    )


def test_deduplicates_sample_table(spark):
    data_dir = sample_dir("sf0.01")
    assert_deduplicated(JOBS["stream_event_dedup"](spark, data_dir), data_dir)


def test_alert_fires_on_third_negative_type_and_updates_on_late_event(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", event_types=make_edge_case_tables()["event_types"]
    )

    def ingest_and_get_alerts(**hours_by_type):
        events = [
            {
                "auto_inc": hour,
                "subject_id": "c",
                "event_type": event_type,
                "created_at": datetime(2021, 5, 1, hour),
            }
            for event_type, hour in hours_by_type.items()
        ]
        add_file(tmp_path / "data", "announcement_events", events)
        alerts_df = JOBS["stream_negative_alerts"](
            spark, data_dir, str(tmp_path / "out")
        )
        return [
            (alert_time.hour, len(event_types))
            for _, _, alert_time, event_types in to_sorted_tuples(alerts_df)
        ]

    assert ingest_and_get_alerts(亏损=9, 处罚=10, 盈利=11) == []
    assert ingest_and_get_alerts(诉讼=15) == [(15, 3)]
    assert ingest_and_get_alerts(停产=8) == [(10, 4)]

    add_file(
        tmp_path / "data",
        "event_types",
        [{"event_type": "退市", "event_property": "利空"}],
    )
    with pytest.raises(ValueError, match="negative_types"):
        ingest_and_get_alerts()


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    query = start_volumes(
        stream_table(spark, data_dir, "announcements"), out_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        announcement = {"news_type": 5, "pubdate": datetime(2021, 5, 1)}
        add_file(tmp_path / "data", "announcements", [announcement])
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_volumes(spark, out_dir).count() == 3


def test_event_is_landed_even_if_announcement_arrives_late(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    landing_dir = f"{out_dir}/streamed_landing"

    def append_rows(table, *row_ids):
        common_fields = {"news_type": 5, "pubdate": datetime(2021, 5, 1)}
        rows = [
            {"auto_inc": row_id, "news_id": f"n{row_id}", **common_fields}
            for row_id in row_ids
        ]
        # Stage the file and then rename it, so the running stream never reads a partial file.
        add_file(tmp_path / "outbox", table, rows)
        (staged_file,) = (tmp_path / f"outbox/{table}.parquet").iterdir()
        staged_file.rename(f"{data_dir}/{table}.parquet/new-{row_ids[0]}.parquet")

    read_announcements = partial(read_afresh, spark, data_dir, "announcements")
    events_df = stream_table(spark, data_dir, "announcement_events")
    query = start_landing(events_df, read_announcements, landing_dir, every="1 second")
    try:
        for announcement_ids, event_ids, expected_ids in (
            ([1], [1, 2, 4], [1]),
            ([2, 3], [3], [1, 2, 3]),
        ):
            append_rows("announcements", *announcement_ids)
            append_rows("announcement_events", *event_ids)
            query.processAllAvailable()
            assert [
                row[0] for row in to_sorted_tuples(read_landed(spark, landing_dir))
            ] == expected_ids
    finally:
        query.stop()
    append_rows("announcements", 4)
    assert JOBS["stream_ingest_landing"](spark, data_dir, out_dir).count() == 4


def test_new_event_rematches_only_affected_announcement(spark, tmp_path, monkeypatch):
    noon = datetime(2021, 5, 1, 12)
    announcements = [
        {"news_id": f"n{n}", "news_type": 5, "pubdate": noon} for n in range(30)
    ]
    data_dir = write_tables(tmp_path / "data", announcements=announcements)
    JOBS["stream_announcement_match"](spark, data_dir, str(tmp_path / "out"))

    rematch_counts = []
    original_match = matching._match_days
    monkeypatch.setattr(
        matching,
        "_match_days",
        lambda *args: rematch_counts.append(original_match(*args).count())
        or original_match(*args),
    )
    event = {"auto_inc": 1, "news_id": "n7", "created_at": noon}
    add_file(tmp_path / "data", "announcement_events", [event])
    matches_df = JOBS["stream_announcement_match"](
        spark, data_dir, str(tmp_path / "out")
    )
    assert (matches_df.count(), matches_df.dropna().count(), rematch_counts) == (
        30,
        1,
        [1],
    )
