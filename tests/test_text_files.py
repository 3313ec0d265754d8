"""Tests for CSV and text file I/O: round trips, ranking, tokenization and export reimport."""

import csv
import io
import itertools
import re
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from noticemill.plans.results.delivered import export_reimport, parse_records
from noticemill.plans.scores.ranking import rank_csv, rank_records
from noticemill.plans.text.phrases import tokenize_files
from noticemill.sources import files
from noticemill.sources.csv_files import read_csv, write_csv
from noticemill.sources.exports import read_export_files, split_export_texts
from noticemill.sources.tables import read_table
from tests.odd_tables import HEADER
from tests.support import (
    assert_ranked,
    snapshot_files,
    make_input_df,
    sort_rows,
    sample_dir,
    settings,
    read_table_rows,
    to_sorted_tuples,
)

SINGLE_LINE_VALUES = [
    None,
    "",
    " ",
    " x ",
    "a,b",
    '"',
    'a""b',
    '"a"',
    "\\",
    "\\N",
    "#",
    "\0",
    "𠮷",
]
MULTILINE_VALUES = ["a\r\nb", "\r", "\n", '"\n"']


def create_pairs_df(spark, values):
    pairs = list(itertools.product(values, repeat=2))
    return spark.createDataFrame(pairs, "`公司 ID` string, b string")


@pytest.mark.parametrize(
    "values", [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES]
)
@pytest.mark.parametrize("layout", ["joined parts", "one task", "many files"])
def test_csv_round_trip_preserves_values(spark, tmp_path, monkeypatch, layout, values):
    if layout == "one task":
        monkeypatch.setattr(files, "can_concatenate", lambda *_: False)
    df = create_pairs_df(spark, values)
    out_dir = tmp_path / "out"
    write_csv(df, str(out_dir), single_file=layout != "many files")
    restored_df = read_csv(spark, str(out_dir))
    assert (restored_df.columns, to_sorted_tuples(restored_df)) == (
        df.columns,
        to_sorted_tuples(df),
    )
    data_files = [
        path
        for path in out_dir.iterdir()
        if path.name != "_SUCCESS" and path.name[0] != "."
    ]
    assert (len(data_files) == 1) == (layout != "many files")


def test_single_csv_file_is_written_and_read_in_parallel(spark, tmp_path):
    partition_id = spark_partition_id().cast("string")
    df = spark.range(4000, numPartitions=4).select(partition_id.alias("writer"))
    write_csv(df, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        partition_ids = to_sorted_tuples(
            read_csv(spark, str(tmp_path / "out")).withColumn("reader", partition_id)
        )
    assert Counter(writer for writer, _ in partition_ids) == dict.fromkeys("0123", 1000)
    assert len({reader for _, reader in partition_ids}) > 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end):
    values = ["plain"] * 40 + ['a\n"b",\n\nc', "\n", "long\n" * 600, ',"\r\n",']
    records = [(str(number), value) for number, value in enumerate(values * 5)]
    with (tmp_path / "in.csv").open("w", encoding="utf-8-sig", newline="") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [("number", "a\nnote"), *records]
        )
        csv_file.write(f'{line_end}stray,5" disk{line_end}last,')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = read_csv(spark, str(tmp_path / "in.csv"))
        assert df.columns == ["number", "a\nnote"]
        assert to_sorted_tuples(df) == sort_rows(
            [*records, ("stray", '5" disk'), ("last", None)]
        )
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
            partition_ids_df = read_csv(spark, str(tmp_path / "in.csv")).select(
                spark_partition_id()
            )
            assert len(set(to_sorted_tuples(partition_ids_df))) > 4


@pytest.mark.parametrize("single_file", [True, False])
def test_failed_overwrite_preserves_previous_export(spark, tmp_path, single_file):
    write_csv(spark.range(3), str(tmp_path / "out"), single_file)
    before = snapshot_files(tmp_path)
    failing_df = spark.range(3).select(
        raise_error("stopped").cast("string").alias("id")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_csv(failing_df, str(tmp_path / "out"), single_file, mode="overwrite")
    assert snapshot_files(tmp_path) == before


def test_failed_write_leaves_no_partial_csv(spark, tmp_path):
    failing_df = spark.range(3).select(
        raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_csv(failing_df, str(tmp_path / "out"))
    assert not list(tmp_path.rglob("*.csv"))


def test_rank_csv_writes_ranked_records_to_single_file(
    spark, at_any_size, odd_dir, tmp_path
):
    scores_df = read_table(spark, odd_dir, "company_scores")
    write_csv(scores_df, str(tmp_path / "in"), single_file=False)
    ranked_df = rank_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_ranked(to_sorted_tuples(ranked_df), to_sorted_tuples(scores_df))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1


def test_rank_csv_resolves_columns_by_header(spark, tmp_path):
    input_path = tmp_path / "in.csv"
    header = "note,score,pub_date,qiye_status,qiye_id"
    input_path.write_text(
        f"{header}\nx,007,2021-01-02,注销,c\n,1,2020,存续,c\n", encoding="utf-8"
    )
    ranked_df = rank_csv(spark, str(input_path), str(tmp_path / "out"))
    assert to_sorted_tuples(ranked_df) == [
        ("c", "存续", "2020", "1", 1),
        ("c", "注销", "2021-01-02", "007", 2),
    ]


def test_dates_rank_lexicographically_unless_parsed(spark, at_any_size):
    raw_dates = ["2021-10-01", "2021/3/5", "20210401", "2021年1月2日", "2021-02-30"]
    scores_df = make_input_df(
        spark, "company_scores", [{"pub_date": text} for text in raw_dates]
    )

    def get_ranked_dates(parse_dates):
        ranked_df = rank_records(scores_df, parse_dates).select("rk", "pub_date")
        return [text for _, text in to_sorted_tuples(ranked_df)]

    assert get_ranked_dates(parse_dates=False) == sorted(raw_dates, reverse=True)
    assert get_ranked_dates(parse_dates=True) == [
        raw_dates[index] for index in (0, 2, 1, 3, 4)
    ]


def test_tokenizer_keeps_empty_tokens_and_writes_multiple_files(spark, tmp_path):
    lines = ["a，b。，c：", "", " x, Y. ", "：", "𠮷" * 20_000] * 4
    (tmp_path / "in.txt").write_text("\n".join(lines), encoding="utf-8")
    tokens_df = tokenize_files(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    expected = Counter(
        (token,) for line in lines for token in re.split("[，。：]", line)
    )
    assert Counter(to_sorted_tuples(tokens_df)) == expected
    assert len(list((tmp_path / "out").glob("part-*"))) == 5


def test_tokenizer_accepts_regex_metacharacters_as_delimiters(spark, tmp_path):
    (tmp_path / "in.txt").write_text("a]b^c\\d-e，f", encoding="utf-8")
    tokens_df = tokenize_files(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "out"), 1, "^]-\\"
    )
    assert [token for (token,) in to_sorted_tuples(tokens_df)] == [
        "a",
        "b",
        "c",
        "d",
        "e，f",
    ]


def reimport_by_csv_module(exports):
    def parse_list(text):
        if text and text.startswith("[") and text.endswith("]"):
            return text[1:-1].split(", ") if text != "[]" else []
        return None

    for export in exports:
        buffer = io.StringIO(export["csv_text"].removeprefix("\ufeff"), newline="")
        for record in itertools.islice(filter(None, csv.reader(buffer)), 1, None):
            if len(record) <= 20:
                values = [value or None for value in record] + [None] * 20
                list_fields = map(parse_list, values[17:19])
                yield (
                    export["file_id"],
                    export["dt"],
                    *values[:5],
                    values[13],
                    *list_fields,
                )


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_reimport_matches_csv_module(spark, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else sample_dir("sf0.01")
    expected = reimport_by_csv_module(read_table_rows(data_dir, "export_files"))
    assert to_sorted_tuples(export_reimport(spark, data_dir)) == sort_rows(expected)


def test_read_export_files_matches_split_export_texts(spark, odd_dir, tmp_path):
    non_empty_exports = [
        export
        for export in read_table_rows(odd_dir, "export_files")
        if export["csv_text"]
    ]
    for export in non_empty_exports:
        date_dir = tmp_path / "all exports" / export["dt"]
        date_dir.mkdir(parents=True, exist_ok=True)
        (date_dir / f"{export['file_id']}.csv").write_bytes(export["csv_text"].encode())
    from_files_df = read_export_files(spark, str(tmp_path / "all exports"))
    from_texts_df = split_export_texts(
        make_input_df(spark, "export_files", non_empty_exports)
    )
    assert to_sorted_tuples(from_files_df.drop("file_id")) == to_sorted_tuples(
        from_texts_df.drop("file_id")
    )


def test_unquoted_export_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "20210101").mkdir()
    (tmp_path / "20210101/a.csv").write_text(
        HEADER + "\nGG1,x" * 2000, encoding="utf-8"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        partition_ids = to_sorted_tuples(
            read_export_files(spark, str(tmp_path)).select(spark_partition_id())
        )
    assert len(partition_ids) == 2001 and len(set(partition_ids)) > 4


def test_parser_tolerates_large_fields_and_malformed_quotes(spark):
    # Synthetic input: one valid file with a very large field and two deliberately malformed files.
    texts = ['h\n"' + 'a""\n' * 100_000 + '",x', 'h\nGG1,"open\nGG2,y', 'h\na"b,"c"d,"']
    exports = [
        {"file_id": n, "dt": "20210101", "csv_text": text}
        for n, text in enumerate(texts)
    ]
    rows = to_sorted_tuples(
        parse_records(split_export_texts(make_input_df(spark, "export_files", exports)))
    )
    assert rows[0][:4] == (0, "20210101", 'a"\n' * 100_000, "x")
    assert {row[0] for row in rows} == {0, 1, 2}
