"""Range partitioning with splitters (range boundaries) computed from a sample of the keys.

Unlike Spark's built-in range partitioning, the splitters are exposed, so a range can be measured,
split and identified again in another pass over the same rows. Keys are fixed-width hex strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, greatest, lit, when

from noticemill.llm.expressions import constant_array, let

# Expected number of sampled keys per range, regardless of table size.
SAMPLES_PER_RANGE = 32

# A key with this suffix sorts after every longer key that has it as a prefix.
_MAX_KEY_SENTINEL = "~"

Sample = list[tuple[str, float]]


def sample_keys(
    df: DataFrame, key: Column, weight: Column, rand: Column, target_weight: float
) -> Sample:
    """Sample keys in proportion to ``weight`` and return sorted (key, estimated weight) pairs.

    ``target_weight`` is the desired weight per range. ``rand`` is a uniform value in [0, 1) per row.
    """
    interval = target_weight / SAMPLES_PER_RANGE
    sampled = df.filter(rand * interval < weight).select(
        key.alias("key"), weight.alias("weight")
    )
    key_weights = sampled.groupBy("key").agg(
        F.sum(greatest("weight", lit(round(interval))))
    )
    return sorted(map(tuple, key_weights.collect()))


def quantile_splitters(sample: Sample, target_weight: float) -> list[str]:
    """Return splitters for ranges of about ``target_weight``. A heavier key gets its own range."""
    splitters, range_weight = [], 0.0
    for key, weight in sample:
        if weight > target_weight:
            splitters += [key, key + _MAX_KEY_SENTINEL]
            range_weight = 0.0
        elif range_weight + weight > target_weight:
            splitters.append(key)
            range_weight = weight
        else:
            range_weight += weight
    return splitters


def range_index(key: Column, splitters: Sequence[str]) -> Column:
    """Find a key's range index (the number of sorted splitters <= the key) by binary search."""
    splitter_array = constant_array(splitters, "string")
    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(splitter_array, index + stride - 1) <= target
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(constant_array(strides, "int"), lit(0), advance)

    return let(key, binary_search)
