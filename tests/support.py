"""Helpers for building small tables and for comparing results."""

import io
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import noticemill
from noticemill.sources.schemas import INPUT_TABLES

STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(noticemill.__file__).parent.rglob("*.sql"))
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    schema = INPUT_TABLES[table]
    return spark.createDataFrame(
        [[row.get(name) for name in schema.names] for row in rows], schema
    )


def add_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as two files, empty unless rows are given; return the directory."""
    for table in INPUT_TABLES:
        rows = list(tables.get(table, []))
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples for order-independent comparison."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples by string representation, comparing floats to six significant digits."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that columns, types and rows match the DuckDB query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_ranked(ranked_rows: list[tuple], records: list[tuple]) -> None:
    """Assert that all score records are ranked per company by active status, then latest date."""
    expected = Counter(tuple(value or None for value in record) for record in records)
    assert Counter(row[:4] for row in ranked_rows) == expected
    sort_keys_by_company = defaultdict(list)
    for company_id, status, pub_date, _, rank in sorted(
        ranked_rows, key=lambda row: row[4]
    ):
        sort_keys_by_company[company_id].append(
            ("存续" in (status or ""), pub_date or "")
        )
        assert rank == len(sort_keys_by_company[company_id])
    assert all(
        keys == sorted(keys, reverse=True) for keys in sort_keys_by_company.values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, raising the metadata length limit to avoid truncation."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_columns = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(set(node.schema().fieldNames()))
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
    return shuffle_columns


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def snapshot_files(directory: Path) -> dict[Path, tuple[int, bytes]]:
    """Return the mtime and content of every file under a directory, to detect modifications."""
    file_paths = (path for path in directory.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in file_paths}
