"""Test date-partitioned tables, scratch tables and the supported input sources."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, raise_error

from noticemill.plans.ingest.partitions import catalog_partitions
from noticemill.sources import scratch
from noticemill.sources.dated import DatePartitionedTable, resolve_catalog_name
from noticemill.sources.schemas import LISTED
from noticemill.sources.tables import (
    NoPartitionError,
    get_latest_dt,
    read_latest_partition,
    read_table,
)
from tests.support import snapshot_files, get_physical_plan, to_sorted_tuples

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_listed_df(spark, *rows):
    return spark.createDataFrame(list(rows), LISTED)


def inject_failure(df):
    return df.withColumn("company_name", raise_error("stopped").cast("string"))


def create_dated_table(spark, table_dir):
    return DatePartitionedTable(
        spark,
        str(table_dir),
        LISTED,
        resolve_catalog_name(spark, "listed", str(table_dir)),
    )


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    table = create_dated_table(spark, tmp_path)
    table.replace_dates(create_listed_df(spark, ("a", "20210101"), ("b", "20210102")))
    files_before = snapshot_files(tmp_path / "dt=20210101")
    table.replace_date("20210102", create_listed_df(spark, ("c", "ignored")))
    assert to_sorted_tuples(table.read()) == [("a", "20210101"), ("c", "20210102")]
    assert to_sorted_tuples(spark.table(table.name)) == to_sorted_tuples(table.read())

    table.replace_date("20210102", create_listed_df(spark))
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(spark.table(table.name))
        == [("a", "20210101")]
    )
    assert snapshot_files(tmp_path / "dt=20210101") == files_before


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    table = create_dated_table(spark, tmp_path)
    table.replace_dates(create_listed_df(spark, ("a", "20210101")))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        table.replace_date(
            "20210101", inject_failure(create_listed_df(spark, ("b", "20210101")))
        )
    assert to_sorted_tuples(table.read()) == [("a", "20210101")]


def test_externally_written_partitions_are_registered_once(spark, tmp_path):
    df = create_listed_df(
        spark, ("a", "20201230"), (None, "20210102"), (None, "20210102")
    )
    df.write.partitionBy("dt").parquet(str(tmp_path / "t"))
    tables = {"listed": create_dated_table(spark, tmp_path / "t")}
    expected = [
        ("listed", "20201230", 1, None, False),
        ("listed", "20210102", 2, 3, True),
    ]
    assert to_sorted_tuples(catalog_partitions(tables)) == expected
    assert to_sorted_tuples(catalog_partitions(tables)) == expected

    new_partition_df = create_listed_df(spark, ("b", "20210103"))
    new_partition_df.write.mode("append").partitionBy("dt").parquet(str(tmp_path / "t"))
    assert to_sorted_tuples(catalog_partitions(tables))[-1] == (
        "listed",
        "20210103",
        1,
        1,
        True,
    )


def test_catalog_partitions_raises_when_table_has_no_partitions(spark, tmp_path):
    with pytest.raises(NoPartitionError, match=tmp_path.name):
        catalog_partitions({"listed": create_dated_table(spark, tmp_path)})


def test_reads_only_latest_non_empty_partition(spark, tmp_path):
    table = create_dated_table(spark, tmp_path / "listed_a.parquet")
    table.replace_dates(
        create_listed_df(spark, ("old", "20210101"), ("new", "20210108"))
    )
    table.clear_date("20210115")
    latest_df = read_latest_partition(spark, str(tmp_path), "listed_a")
    assert to_sorted_tuples(latest_df) == [("new", "20210108")]
    assert "= 20210108)], PushedFilters: []" in get_physical_plan(latest_df)
    assert all("dt=20210108" in path for path in latest_df.inputFiles())


def test_reads_catalog_inputs_with_different_column_types(spark):
    spark.sql("CREATE DATABASE inputs")
    snapshots = [("old", 20210101), ("new", 20210108)]
    df = spark.createDataFrame(snapshots, "company_name string, dt int")
    df.write.partitionBy("dt").saveAsTable("inputs.listed_a")
    spark.sql(
        "CREATE VIEW inputs.listed_h AS SELECT * FROM inputs.listed_a WHERE dt < 20210108"
    )
    assert to_sorted_tuples(
        read_latest_partition(spark, "catalog:inputs", "listed_a")
    ) == [("new", "20210108")]
    assert get_latest_dt(spark, "catalog:inputs", "listed_h") == "20210101"


def test_reads_csv_input_with_columns_in_any_order(spark, tmp_path):
    csv_text = 'line_text,note,line_no,news_id\n"甲,乙",x,1,007\n"",,first,\n'
    (tmp_path / "announcement_lines.csv").write_text(csv_text, encoding="utf-8")
    lines_df = read_table(spark, str(tmp_path), "announcement_lines")
    assert to_sorted_tuples(lines_df) == [("007", 1, "甲,乙"), (None, None, "")]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    unscoped = scratch.stage(spark.range(2), "outside")
    with scratch.scratch_scope(spark):
        scoped = scratch.stage(spark.range(3), "inside", rows=count("*"))
        assert scoped.path.startswith(spark.conf.get(scratch.CHECKPOINT_DIR))
        assert scoped.measured == {"rows": 3}
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        scoped.rows.collect()
    assert to_sorted_tuples(unscoped.rows) == [(0,), (1,)]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
