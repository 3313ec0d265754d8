"""Tests that results are unaffected by task retries and input partitioning."""

import pytest
from pyspark import TaskContext

from noticemill.llm import queries
from noticemill.llm.__main__ import REPORTS, main
from noticemill.llm.corpus import read_documents
from tests.support import sample_dir, settings, to_sorted_tuples


def unreliable_documents(spark, data_dir):
    """Read and repartition the documents, making each task fail on its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    docs_df = read_documents(spark, data_dir).repartition(3, "source")
    return docs_df.mapInArrow(fail_once, docs_df.schema)


@pytest.mark.parametrize("name", REPORTS)
def test_run_with_retries_and_repartitioning_matches_cli_output(
    spark, tmp_path, monkeypatch, name
):
    data_dir = sample_dir("sf0.001")
    output_path = str(tmp_path / "saved")
    main([name, "--data", data_dir, "--save", output_path])
    expected = to_sorted_tuples(spark.read.parquet(output_path))
    monkeypatch.setattr(queries, "read_documents", unreliable_documents)
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert to_sorted_tuples(REPORTS[name](spark, data_dir)) == [
            pytest.approx(row) for row in expected
        ]
