"""Intermediate tables in the cluster's shared checkpoint folder.

Writing Parquet there truncates lineage, so losing an executor reruns one stage instead of the whole
job, and the next step is planned with accurate input size statistics.
"""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from noticemill.sources.files import TempFolderManager

CHECKPOINT_DIR = "spark.checkpoint.dir"

_folders = TempFolderManager()


@functools.cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="noticemill-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, which must be configured unless running in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _local_root()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Allocate and return a unique folder path under the scratch root."""
    return _folders.new(scratch_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this process created within the scope.

    Results may read from those folders, so consume them inside the scope, and do not overlap
    scopes across threads.
    """
    existing_paths = _folders.paths()
    try:
        yield
    finally:
        _folders.remove(spark, _folders.paths() - existing_paths)


@dataclass(frozen=True)
class StagedTable:
    """A DataFrame staged in a scratch folder, with the aggregates observed during the write."""

    rows: DataFrame
    path: str
    measured: dict[str, Any]

    def discard(self) -> None:
        """Delete the scratch folder. Call only when the staged rows are no longer needed."""
        _folders.remove(self.rows.sparkSession, {self.path})


def stage(rows: DataFrame, label: str, /, **aggregates: Column) -> StagedTable:
    """Write rows to scratch, computing the named aggregates over them in the same pass."""
    spark = rows.sparkSession
    path = scratch_dir(spark, label)
    observation = Observation()
    if aggregates:
        rows = rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
    rows.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return StagedTable(staged_df, path, observation.get if aggregates else {})


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by the scratch files."""
    return stage(rows, label).rows


def read_staged(tables: Sequence[StagedTable]) -> DataFrame:
    """Read several staged tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )
