"""End-to-end tests for the daily job: outputs, reruns and failure handling."""

import csv
from datetime import date

import pytest
from pyspark import TaskContext

from noticemill.jobs import JOBS
from noticemill.plans.results import daily, export
from noticemill.sources.schemas import EVENT_RESULT
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import add_file, snapshot_files, to_sorted_tuples

HEADER = (
    "舆情事件ID,公司1简称,公司1,公司1 ID,公司1 类型,公司1 关联上市公司,与公司1的关系,公司2简称,公司2,公司2 ID,"
    "公司2类型,公司2 关联上市公司,与公司2的关系,事件类型,事件属性,事件热度,来源类型,事件网址,新闻来源,事件原文"
)


def outputs(spark, output_dir):
    """Return the result rows, exported CSV records and manifest for 2021-04-30."""
    warehouse = Warehouse.under(spark, str(output_dir))
    (export_path,) = (output_dir / "exports/20210430").glob("*.csv")
    with export_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert ",".join(header) == HEADER
    results_df = warehouse.results.read(["20210430"])
    manifests_df = warehouse.manifests.read(["20210430"])
    return to_sorted_tuples(results_df), sorted(records), to_sorted_tuples(manifests_df)


def fail(*_):
    raise OSError("stopped")


def fail_first_attempt(df):
    """Return a DataFrame whose tasks fail on their first attempt, after yielding all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_outputs_are_consistent_and_other_partitions_are_unchanged(
    spark, odd_dir, tmp_path
):
    daily.daily_announcement_run(spark, odd_dir, str(tmp_path), date(2021, 4, 29))
    snapshot = snapshot_files(tmp_path)
    previous_day_files = {
        path: state for path, state in snapshot.items() if "20210429" in str(path)
    }
    daily.daily_announcement_run(spark, odd_dir, str(tmp_path), date(2021, 4, 30))

    results, records, manifest = outputs(spark, tmp_path)
    table_rows = sorted([value or "" for value in row[:4]] for row in results)
    assert table_rows == [row[:4] for row in records]
    message = f"今天的公告数据已导出，共{len(records)}条，详情见附件，请查收，谢谢"
    assert manifest == [
        ("20210430", 1, len(records), 0, "20210430-公告数据导出", message)
    ]
    assert (
        previous_day_files
        and previous_day_files.items() <= snapshot_files(tmp_path).items()
    )
    catalog_df = spark.table(Warehouse.under(spark, str(tmp_path)).results.name)
    assert catalog_df.columns == EVENT_RESULT.names


def test_failed_export_clears_manifest_until_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    daily.daily_announcement_run(spark, odd_dir, str(tmp_path))
    initial_outputs = outputs(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "write_export", fail)
        daily.daily_announcement_run(spark, odd_dir, str(tmp_path))
    assert Warehouse.under(spark, str(tmp_path)).manifests.read().isEmpty()

    daily.daily_announcement_run(spark, odd_dir, str(tmp_path))
    assert outputs(spark, tmp_path) == initial_outputs


def test_failed_ingestion_stops_downstream_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily, "land_run_date", fail)
    with pytest.raises(OSError):
        daily.daily_announcement_run(spark, odd_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_date_without_events_writes_header_only_export(spark, odd_dir, tmp_path):
    assert daily.daily_announcement_run(
        spark, odd_dir, str(tmp_path), date(2020, 1, 1)
    ).isEmpty()
    (export_path,) = (tmp_path / "exports/20200101").glob("*.csv")
    assert export_path.read_text(encoding="utf-8") == HEADER + "\n"
    assert Warehouse.under(spark, str(tmp_path)).manifests.read().first().row_count == 0


def test_downstream_jobs_can_read_daily_output(spark, tmp_path):
    tables = make_edge_case_tables()
    for name in ("announcements", "announcement_events", "listed_a", "listed_h"):
        add_file(tmp_path, name, tables[name])
    data_dir = str(tmp_path)
    daily.daily_announcement_run(spark, data_dir, data_dir)
    results, _, manifest = outputs(spark, tmp_path)
    assert (
        to_sorted_tuples(
            JOBS["event_result"](spark, data_dir, run_date=date(2021, 4, 30))
        )
        == results
    )
    assert to_sorted_tuples(JOBS["export_manifest"](spark, data_dir)) == manifest


def test_backfill_preserves_partitions_without_landed_data(spark, odd_dir, tmp_path):
    JOBS["event_result"](spark, odd_dir, str(tmp_path), date(2020, 1, 1))
    before = snapshot_files(tmp_path / "event_result/dt=20200101")
    initial_rows = to_sorted_tuples(
        JOBS["event_result_backfill"](spark, odd_dir, str(tmp_path))
    )
    assert (
        to_sorted_tuples(JOBS["event_result_backfill"](spark, odd_dir, str(tmp_path)))
        == initial_rows
    )
    assert snapshot_files(tmp_path / "event_result/dt=20200101") == before
