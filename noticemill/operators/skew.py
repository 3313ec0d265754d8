"""Detect hot keys and salt skewed joins to avoid straggler tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which excludes joins to an aggregate, and it never splits a window or a list aggregation. Hot keys
are therefore detected by sampling and salted explicitly. Without hot keys, every operator here
produces the regular, unsalted plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from noticemill import settings
from noticemill.operators.sizes import is_small, shuffle_partitions

# A hot key must account for at least 1/N of an average task's load, which also caps their number.
_KEYS_PER_TASK = 4
# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLE_HITS = 100

# Bloom filter size in 64-bit words.
_BLOOM_FILTER_WORDS = 2**20

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot key values, each mapped to its number of salt buckets.

    These only affect partitioning: a missed key or a hash collision cannot change a result.
    Hot keys detected in a table's raw rows can be reused for any aggregate of those rows.
    """

    ways: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.ways)

    def heavier_than(self, other: "HotKeys") -> "HotKeys":
        """Return the keys that have more salt buckets here than in ``other``."""
        return HotKeys(
            {key: n for key, n in self.ways.items() if n > other.ways.get(key, 1)}
        )

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate for whether a row's key is hot. It is never null."""
        return xxhash64(*keys).isin(list(self.ways))

    def light(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not hot."""
        return rows.filter(~self.holds(keys)) if self else rows

    def heavy(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is hot. There are at most a few such keys per task."""
        return rows.filter(self.holds(keys))

    def scatter(self, keys: Sequence[str], by: str | None = None) -> Column:
        """Return a row's salt, derived from the hash of column ``by``, or 0 if its key is not hot.

        If ``by`` is omitted, the partition ID is used instead. This also distributes exact
        duplicates and, unlike a random salt, is deterministic across task retries.
        """
        salt_source = xxhash64(by) if by else spark_partition_id()
        return pmod(salt_source, self._ways_of(keys)).cast("int")

    def salts(self, keys: Sequence[str]) -> Column:
        """Return an array of all salts that :meth:`scatter` can assign to this row's key."""
        return sequence(lit(0), self._ways_of(keys) - 1)

    def _ways_of(self, keys: Sequence[str]) -> Column:
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.ways.items()
        )
        return when(
            self.holds(keys), expr(f"map({entries})")[xxhash64(*keys)]
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns of ``rows``, which should be cheap to scan.

    Each key gets just enough salt buckets to keep every bucket below the hot key threshold, so the
    data a join replicates per bucket stays a tiny fraction of ``rows``.
    """
    return find_hot_key_sets(rows, [keys])[0]


def find_hot_key_sets(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Detect hot keys for several sets of key columns from a single sample."""
    if is_small(rows):
        return [HotKeys({}) for _ in key_sets]
    threshold = settings.HOT_KEY_ROWS.of(rows.sparkSession)
    min_hits = min(threshold, _SAMPLE_HITS)
    tasks = shuffle_partitions(rows.sparkSession)
    top_keys = (
        rows.select(*dict.fromkeys(key for keys in key_sets for key in keys))
        .sample(min_hits / threshold, seed=0)
        .select(posexplode(array(*(xxhash64(*keys) for keys in key_sets))))
        .groupBy("pos", "col")
        .count()
        .filter(col("count") >= min_hits)
        .orderBy(desc("count"))
        .take(_KEYS_PER_TASK * tasks * len(key_sets))
    )

    def assign_buckets(counts: dict[int, int]) -> HotKeys:
        cutoff = sum(counts.values()) / (_KEYS_PER_TASK * tasks)
        return HotKeys(
            {
                key: min(n // min_hits + 1, tasks)
                for key, n in counts.items()
                if n >= cutoff
            }
        )

    indices = range(len(key_sets))
    return [
        assign_buckets({key: n for pos, key, n in top_keys if pos == i})
        for i in indices
    ]


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``rows``.

    Each key in ``keys_df`` sets two bits in one word of a fixed-size Bloom filter. False positives
    are possible, but matching rows are never dropped.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 12), _BLOOM_FILTER_WORDS)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(bit_hash, 64).cast("int")
        )
        for bit_hash in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    spread_by: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    ``how`` is inner, left, semi or anti. Pass ``hot`` if sampling ``rows`` would repeat a shuffle.
    Hot keys are salted by the ``spread_by`` column, if provided. ``tasks`` sets the number of join
    partitions; by default Spark decides.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        rows = rows.withColumn(SALT, hot.scatter(keys, spread_by))
        lookup = lookup.withColumn(SALT, explode(hot.salts(keys)))
        keys = [*keys, SALT]
    if tasks:
        rows = rows.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    if null_safe:
        return null_safe_join(rows, lookup, keys, how).drop(SALT)
    return rows.join(lookup, list(keys), how).drop(SALT)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    # A key that is hot on both sides is salted on the more skewed side and replicated on the other.
    hot_right = hot_right.heavier_than(hot_left)
    hot_left = hot_left.heavier_than(hot_right)
    if not hot_left and not hot_right:
        return left.join(right, list(keys))

    def add_salt(rows: DataFrame, own_hot: HotKeys, other_hot: HotKeys) -> DataFrame:
        replicated = rows.withColumn(SALT, explode(other_hot.salts(keys)))
        return replicated.withColumn(SALT, col(SALT) + own_hot.scatter(keys))

    left = add_salt(left, hot_left, hot_right)
    right = add_salt(right, hot_right, hot_left)
    return left.join(right, [*keys, SALT]).drop(SALT)
