"""Aggregate each group into its first row and sorted arrays of its values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    flatten,
    isnull,
    sort_array,
    struct,
)

from noticemill.operators.skew import SALT, HotKeys, find_hot_keys


def _collect_flattened(name: str) -> Column:
    return flatten(collect_list(name))


@dataclass(frozen=True)
class GroupAggregator:
    """A grouped aggregation whose result is independent of row order and batching.

    ``first`` columns come from the group's first row when sorted by those columns (ascending, nulls
    last). ``distinct`` and ``repeated`` columns become sorted arrays of the group's non-null
    values; only ``distinct`` is deduplicated. All columns keep their names.
    """

    keys: Sequence[str]
    first: Sequence[str]
    distinct: str
    repeated: Sequence[str] = ()

    def of_rows(self, df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Aggregate ``df`` to one row per group.

        Hot keys are salted by the hash of the distinct column, so that many tasks deduplicate and
        sort disjoint subsets of the group. The final task only merges sorted runs, and receives
        only the data needed for the output row.
        """
        hot = find_hot_keys(df, self.keys) if hot is None else hot
        unskewed = self._group(
            hot.light(df, self.keys), self.keys, collect_set, collect_list
        )
        if not hot:
            return unskewed
        salted = hot.heavy(df, self.keys).withColumn(
            SALT, hot.scatter(self.keys, self.distinct)
        )
        partials = self._group(salted, [*self.keys, SALT], collect_set, collect_list)
        return unskewed.unionByName(
            self._group(partials, self.keys, _collect_flattened, _collect_flattened)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from different batches."""
        return self._group(
            partials,
            self.keys,
            lambda name: array_distinct(_collect_flattened(name)),
            _collect_flattened,
        )

    def precedence(self) -> Column:
        """Return a struct sort key that orders by the ``first`` columns, with nulls last."""
        nulls_last = ((isnull(name).alias(f"no_{name}"), name) for name in self.first)
        return struct(*(field for pair in nulls_last for field in pair))

    def _group(
        self,
        df: DataFrame,
        keys: Sequence[str],
        collect_distinct: Callable[[str], Column],
        collect_all: Callable[[str], Column],
    ) -> DataFrame:
        grouped = df.groupBy(*keys).agg(
            F.min(self.precedence()).alias("_first"),
            sort_array(collect_distinct(self.distinct)).alias(self.distinct),
            *(sort_array(collect_all(name)).alias(name) for name in self.repeated),
        )
        first_cols = (f"_first.{name}" for name in self.first)
        return grouped.select(*keys, *first_cols, self.distinct, *self.repeated)
