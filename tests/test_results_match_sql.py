"""Test that each job with a reference SQL query returns the same result as that query."""

import pytest

from noticemill.jobs import JOBS
from noticemill.sources.tables import NoPartitionError
from tests.odd_tables import make_edge_case_tables
from tests.support import STATEMENTS, assert_matches_sql, sample_dir, write_tables

JOBS_REQUIRING_PARTITION = [
    "daily_announcement_run",
    "event_result",
    "event_result_enriched",
    "event_export_csv",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        event_types=make_edge_case_tables()["event_types"],
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_tables(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_case_tables_with_salted_hot_keys(spark, as_if_huge, odd_dir, name):
    result_df = JOBS[name](spark, odd_dir)
    assert assert_matches_sql(result_df, odd_dir, STATEMENTS[name]) > 0


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name not in JOBS_REQUIRING_PARTITION]
)
def test_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS_REQUIRING_PARTITION)
def test_no_partition_error_includes_table_name(spark, empty_dir, name):
    with pytest.raises(NoPartitionError, match="landed_events|listed_a"):
        JOBS[name](spark, empty_dir)
