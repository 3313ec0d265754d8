"""Tests that upserts are idempotent and independent of how the input is batched or ordered."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

from noticemill.jobs import JOBS
from noticemill.plans.listings.history import ListingHistory
from noticemill.plans.listings.lists import MARKET_TABLES
from noticemill.plans.results.history import EventHistory
from noticemill.plans.scores.ranking import TopRecordsTable
from noticemill.sources.keyed import merge_by_key
from noticemill.sources.tables import collect_dates, read_table
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    snapshot_files,
    make_input_df,
    to_sorted_tuples,
)


def test_event_history_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    landed_df = read_table(spark, odd_dir, "landed_events")
    dates = collect_dates(landed_df)
    for batch_dates in (dates[5:], dates[:3], dates[2:7], dates[-1:]):
        EventHistory(spark, str(tmp_path)).merge(landed_df, batch_dates)
    history_df = EventHistory(spark, str(tmp_path)).read()
    assert_matches_sql(history_df, odd_dir, STATEMENTS["event_history_upsert"])


def test_top_records_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    scores_df = read_table(spark, odd_dir, "company_scores")
    is_recent = coalesce(col("pub_date") >= "2021-04", lit(False))
    for batch_filter in (is_recent, ~is_recent, is_recent):
        TopRecordsTable(spark, str(tmp_path)).merge(scores_df.filter(batch_filter))
    top_records_df = TopRecordsTable(spark, str(tmp_path)).read()
    assert_matches_sql(
        top_records_df, odd_dir, STATEMENTS["company_best_record_upsert"]
    )


@pytest.mark.parametrize("partitions", [[], ["dt"]])
@pytest.mark.parametrize("name", ["event_history_upsert", "approx_coverage_counts"])
def test_reloaded_date_replaces_previously_merged_rows(
    spark, tmp_path, name, partitions
):
    data_dir = str(tmp_path / "the data")
    out_dir = tmp_path / "out"

    def load_and_run(*rows):
        landed = [dict(zip(("id", "subject_id", "dt"), row)) for row in rows]
        writer = make_input_df(spark, "landed_events", landed).write.mode("overwrite")
        writer.partitionBy(partitions).parquet(f"{data_dir}/landed_events.parquet")
        return to_sorted_tuples(JOBS[name](spark, data_dir, str(out_dir)))

    unchanged_rows = [(5, "a", "20210101"), (6, None, "20210102"), (9, "a", "20210104")]
    load_and_run(
        *unchanged_rows,
        (1, "a", "20210102"),
        (2, "gone", "20210102"),
        (3, "a", "20210103"),
    )
    reload_result = load_and_run(
        *unchanged_rows,
        (7, "a", "20210102"),
        (8, "a", "20210102"),
        (4, "b", "20210102"),
    )
    assert reload_result == to_sorted_tuples(JOBS[name](spark, data_dir))

    before = snapshot_files(out_dir)
    assert to_sorted_tuples(JOBS[name](spark, data_dir, str(out_dir))) == reload_result
    assert snapshot_files(out_dir) == before


def test_single_row_batch_rewrites_one_partition(spark, tmp_path):
    initial_batch = [
        {"qiye_id": f"c{n}", "subject_id": f"c{n}", "dt": "20210101"} for n in range(40)
    ]
    update_batch = [{**initial_batch[0], "dt": "20210102", "score": "1"}]
    top_records = TopRecordsTable(spark, f"{tmp_path}/b")
    history = EventHistory(spark, f"{tmp_path}/h")
    for batch in (initial_batch, update_batch):
        top_records.merge(make_input_df(spark, "company_scores", batch))
        history.merge(make_input_df(spark, "landed_events", batch), [batch[0]["dt"]])
    for target in (top_records, history):
        version = target.table.table.version
        assert (len(version.written), len(version.folders), target.read().count()) == (
            1,
            4,
            40,
        )


def test_merge_by_key_only_affects_keys_in_batch(spark, at_any_size):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3)], "key string, value bigint"
    )
    batch_df = spark.createDataFrame([(None, 10), ("c", 20)], target_df.schema)
    merged_df = merge_by_key(
        target_df, batch_df, ["key"], lambda df: df.selectExpr("key", "-value value")
    )
    assert set(to_sorted_tuples(merged_df)) == {
        ("a", 1),
        ("b", 2),
        (None, -3),
        (None, -10),
        ("c", -20),
    }


def test_listing_history_applies_snapshots_incrementally(spark, odd_dir, tmp_path):
    history = ListingHistory(spark, str(tmp_path))
    for market, table in MARKET_TABLES.items():
        listings_df = read_table(spark, odd_dir, table)
        for dt in collect_dates(listings_df) * 2:
            history.apply(market, listings_df.filter(col("dt") == dt))
    assert_matches_sql(history.read(), odd_dir, STATEMENTS["listing_history"])
    with pytest.raises(ValueError, match="older"):
        history.apply("h", listings_df.withColumn("dt", lit("20200101")))
