"""Split documents into shards of nearly equal byte size using sampled range partitioning.

Documents are ordered by a seeded hash of their text, which randomizes the corpus order and keeps
duplicate texts together. Quantiles of a size-weighted sample split that order into many more ranges
than there are shards. Exact range sizes are then computed, and oversized ranges are resampled and
split, within a group of duplicate texts if necessary. Each shard consists of consecutive ranges.
"""

import itertools

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    octet_length,
    row_number,
    substring,
)

from noticemill.llm.corpus import temp_column_names, text_or_empty
from noticemill.llm.expressions import constant_array, hex_hash, uniform_hash
from noticemill.llm.splitters import (
    SAMPLES_PER_RANGE,
    sample_keys,
    quantile_splitters,
    range_index,
)
from noticemill.operators.sizes import shuffle_partitions
from noticemill.sources.scratch import stage

_RANGES_PER_SHARD = 128
# A range is oversized if it exceeds this multiple of the target size.
_MAX_LOAD_FACTOR = 2.5
# Number of leading key digits from the text hash. The rest come from the id hash.
_TEXT_DIGITS = 16


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one for a separator), ``shard`` and ``slot`` to every row.

    ``slot`` is a contiguous, 0-based row number within the shard. A shard deviates from its target
    size by at most 2% or by its largest document, and the result is deterministic. Rows with the
    same id and text get consecutive slots in one shard. With fewer documents than shards, some
    shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_tasks = shuffle_partitions(docs.sparkSession)
    key_col, range_col, task_col = temp_column_names(docs, "key", "range", "task")
    keyed = docs.withColumns(
        {
            key_col: concat(hex_hash(lit(seed), text_or_empty()), hex_hash("doc_id")),
            "size": octet_length(text_or_empty()).cast("bigint") + 1,
        }
    )
    keys = stage(
        keyed.select(col(key_col).alias("key"), "size"),
        "shard-keys",
        total=F.sum("size"),
    )
    total_bytes = keys.measured["total"] or 1
    target_bytes = max(
        total_bytes / max(num_shards * _RANGES_PER_SHARD, num_tasks), SAMPLES_PER_RANGE
    )
    splitters, range_stats = _compute_balanced_ranges(keys.rows, target_bytes)
    keys.discard()

    shard_by_range, task_by_range, slot_offsets = (
        [0] * (len(splitters) + 1) for _ in range(3)
    )
    byte_offset = 0
    shard_row_counts = [0] * num_shards
    for stats in range_stats:
        midpoint = byte_offset + stats.size // 2
        shard_by_range[stats.range] = shard = midpoint * num_shards // total_bytes
        task_by_range[stats.range] = midpoint * num_tasks // total_bytes
        slot_offsets[stats.range] = shard_row_counts[shard]
        shard_row_counts[shard] += stats.rows
        byte_offset += stats.size

    row_index = (
        row_number().over(Window.partitionBy(task_col, range_col).orderBy(key_col)) - 1
    )
    return (
        keyed.withColumn(range_col, range_index(col(key_col), splitters))
        .withColumn(task_col, constant_array(task_by_range, "int")[col(range_col)])
        .repartitionById(num_tasks, task_col)
        .withColumn("shard", constant_array(shard_by_range, "int")[col(range_col)])
        .withColumn(
            "slot", constant_array(slot_offsets, "bigint")[col(range_col)] + row_index
        )
        .drop(key_col, range_col, task_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write Parquet to ``shard=N`` partitions under a new path. File names sort in slot order."""
    sorted_docs = assign_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    keys: DataFrame, target_bytes: float
) -> tuple[list[str], list[Row]]:
    """Return splitters that leave no splittable range oversized, and stats sorted by range."""
    splitters: list[str] = []
    to_split = keys
    key = substring("key", 1, _TEXT_DIGITS)
    for attempt in itertools.count():
        sample = sample_keys(
            to_split, key, col("size"), uniform_hash("key", lit(attempt)), target_bytes
        )
        splitters = sorted({*splitters, *quantile_splitters(sample, target_bytes)})
        keys_with_range = keys.withColumn("range", range_index(col("key"), splitters))
        range_stats = keys_with_range.groupBy("range").agg(
            F.sum("size").alias("size"),
            count("*").alias("rows"),
            nullif(F.max("key"), F.min("key")).alias("last_of_several"),
        )
        range_stats = sorted(range_stats.collect())
        oversized = [
            r
            for r in range_stats
            if r.size > _MAX_LOAD_FACTOR * target_bytes and r.last_of_several
        ]
        if not oversized:
            return splitters, range_stats
        # Splitting off the last key guarantees progress even if the next sample misses the range.
        splitters += [stats.last_of_several for stats in oversized]
        to_split = keys_with_range.filter(
            col("range").isin([stats.range for stats in oversized])
        )
        to_split = to_split.groupBy("key").agg(F.sum("size").alias("size"))
        key = col("key")
