"""Tests for small, large and missing event type vocabularies."""

import pytest
from pyspark.errors import AnalysisException

from noticemill.plans.vocabulary import (
    negative_types,
    filter_by_vocabulary,
    collect_type_names,
    with_sentiment,
)
from noticemill.sources.tables import read_table
from tests.support import make_input_df, to_sorted_tuples


@pytest.mark.parametrize("unused_types", [0, 1500])
def test_event_types_match_exactly_regardless_of_vocabulary_size(spark, unused_types):
    sentiment_by_type = {"盈利": "利好", "亏损": "利空"} | {
        f"t{n}": "利空" for n in range(unused_types)
    }
    rows = [
        {"event_type": name, "event_property": sentiment}
        for name, sentiment in sentiment_by_type.items()
    ]
    vocabulary_df = make_input_df(spark, "event_types", rows)
    event_rows = [(name,) for name in ("盈利", "亏损", "亏损", "亏损 ", "", None)]
    events_df = spark.createDataFrame(event_rows, "event_type string")

    assert to_sorted_tuples(with_sentiment(events_df, vocabulary_df)) == [
        (name, sentiment_by_type.get(name, ""))
        for (name,) in to_sorted_tuples(events_df)
    ]
    assert (
        to_sorted_tuples(filter_by_vocabulary(events_df, negative_types(vocabulary_df)))
        == [("亏损",)] * 2
    )
    assert collect_type_names(vocabulary_df) == sorted(sentiment_by_type)


def test_reads_csv_vocabulary_and_raises_when_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="event_types"):
        read_table(spark, str(tmp_path), "event_types")
    (tmp_path / "event_types.csv").write_text(
        "event_type,event_property\n盈利,利好\n", "utf-8"
    )
    assert to_sorted_tuples(read_table(spark, str(tmp_path), "event_types")) == [
        ("盈利", "利好")
    ]
