"""Shingle sets, and the frequency of each shingle across the distinct sets of a corpus.

A shingle is a 64-bit hash. Its *level* is ceil(log2(n)), where n is the number of sets containing
it. Levels order shingles from rare to frequent, and level 0 guarantees that a shingle is unshared.

For counting, shingles are shuffled as packed arrays of *slots*: a bucket and half of the hash.
Shingles that collide in a slot are counted together, which can raise a level but never loses a match.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, desc, explode

from noticemill import settings
from noticemill.llm import arrays
from noticemill.llm.corpus import document_key, text_or_empty
from noticemill.operators.sizes import shuffle_partitions

_HALF_BITS = 32
_LEVEL_BITS = 6
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The number of shingles a task sorts at a time, and the number a map task buffers before flushing.
_SHINGLES_PER_BUCKET = 2**22
_SHINGLES_PER_CHUNK = 2**19
# Expected sample count of a shingle whose frequency is right at the hot-key threshold.
_SAMPLE_HITS = 20
# Any shingle outside this many most frequent ones makes up less than a millionth of all shingles.
_MAX_HOT_SHINGLES = 2**20

_CHUNK_SCHEMA = "bucket int, halves array<int>, holders array<bigint>"
_RESPONSE_COLUMNS = ("halves", "holders", "levels")


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle width, and the hot shingles that are excluded from counting to avoid skew.

    Hot shingles and their levels are estimated from a sample. The estimate only affects shingle
    order, and any order gives the same matches.
    """

    width: int
    hot: np.ndarray
    hot_levels: np.ndarray

    def countable(self, shingles: np.ndarray) -> np.ndarray:
        """Filter out the hot shingles."""
        return shingles[
            arrays.lookup_sorted(self.hot, self.hot_levels, shingles, 0) == 0
        ]

    def levels(
        self, shingles: np.ndarray, shared_slots: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        """Return each shingle's level, given its set's row from :func:`find_shared_slots`."""
        slots, levels = np.divmod(np.sort(shared_slots), 2**_LEVEL_BITS)
        bucket, high_bits = _assign_slots(shingles, num_buckets)
        counted_levels = arrays.lookup_sorted(
            slots, levels, bucket << _HALF_BITS | high_bits, 0
        )
        sampled_levels = arrays.lookup_sorted(self.hot, self.hot_levels, shingles, 0)
        return np.where(sampled_levels > 0, sampled_levels, counted_levels)


def build_shingle_config(docs: DataFrame, width: int) -> ShingleConfig:
    """Build the shingle config by sampling the corpus for hot shingles."""

    @arrow_udf("array<bigint>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(batches):
            yield to_signed_lists(shingle_sets(texts, width))

    hot_threshold = settings.HOT_KEY_ROWS.of(docs.sparkSession)
    min_hits = min(hot_threshold, _SAMPLE_HITS)
    hot_shingles = (
        docs.sample(min_hits / hot_threshold, seed=0)
        .select(explode(shingles_udf(text_or_empty())).alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(col("count") >= min_hits)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hashes = hot_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    levels = _frequency_level(
        hot_shingles["count"].to_numpy() * hot_threshold // min_hits + 1
    )
    return ShingleConfig(width, hashes[order], levels[order])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. Fewer than ``width`` words make one shingle."""
    utf8, offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
    words = arrays.Words.find(
        utf8, (utf8 != 0x20) & ((utf8 < 0x09) | (utf8 > 0x0D)), offsets
    )
    counts = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad each text so that a window cannot extend into the next one.
    starts = arrays.lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + width * words.rows] = words.hashes()
    windows = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        windows = (
            windows * _ROLLING_HASH_MULTIPLIER + padded[step : step + len(windows)]
        )
    ends = starts[:-1] + np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [
        arrays.sorted_distinct(windows[start:end]) for start, end in zip(starts, ends)
    ]


def to_signed_lists(sets: list[np.ndarray]) -> pa.ListArray:
    """Convert arrays of 64-bit hashes to lists of signed integers, as Spark requires."""
    offsets = arrays.lengths_to_offsets(np.array([len(hashes) for hashes in sets]))
    return arrays.to_list_array(np.concatenate(sets).view(np.int64), offsets)


def compute_set_stats(docs: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return each row's ``document`` key and its set's ``size`` and ``fingerprint``, plus the set
    id (``holder``) and a lower bound on its number of ``slots``, both used for counting.
    """

    def compute_stats(shingles: np.ndarray) -> dict:
        slots = arrays.run_start_mask(config.countable(shingles) >> _HALF_BITS).sum()
        fingerprint = _fingerprint(shingles)
        set_id = _set_id(shingles)
        return {
            "size": len(shingles),
            "fingerprint": fingerprint,
            "holder": set_id,
            "slots": slots,
        }

    @arrow_udf("size bigint, fingerprint binary, holder bigint, slots bigint")
    def stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_slices(batches):
            rows = [
                compute_stats(shingles)
                for shingles in shingle_sets(texts, config.width)
            ]
            yield pa.RecordBatch.from_pylist(rows).to_struct_array()

    sets = docs.select(
        document_key().alias("document"), stats_udf(text_or_empty()).alias("set")
    )
    return sets.select("document", "set.*")


def bucket_count(docs: DataFrame, num_shingles: int) -> int:
    """Return a bucket count that gives every task a bucket and lets each bucket fit in memory."""
    return max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(num_shingles / _SHINGLES_PER_BUCKET),
    )


def find_shared_slots(
    docs: DataFrame, config: ShingleConfig, num_buckets: int
) -> DataFrame:
    """Return (holder, shared): the slots a set shares with another, each packed with its level.

    Slots are shuffled in chunks to the bucket that counts them. The shared ones are then shuffled,
    again in chunks, to the bucket of their set id.
    """

    def iter_distinct_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[int, np.ndarray]]:
        buffer, size = {}, 0
        for texts in arrays.iter_slices(batch[0] for batch in batches):
            sets = shingle_sets(texts, config.width)
            buffer |= {
                _set_id(shingles): config.countable(shingles) for shingles in sets
            }
            if (size := size + sum(map(len, sets))) >= _SHINGLES_PER_CHUNK:
                yield buffer
                buffer, size = {}, 0
        if buffer:
            yield buffer

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in iter_distinct_sets(batches):
            set_ids = np.repeat(
                list(sets), [len(shingles) for shingles in sets.values()]
            )
            bucket, high_bits = _assign_slots(
                np.concatenate(list(sets.values())), num_buckets
            )
            halves = high_bits.astype(np.int32)
            yield _pack_by_key(
                "bucket", bucket.astype(np.int32), halves=halves, holders=set_ids
            )

    def count_slots(chunks: pa.Table) -> pa.Table:
        distinct_ids = pc.unique(pc.list_flatten(chunks["holders"]))
        high_bits, set_indices = np.divmod(
            _shared_postings(chunks, distinct_ids), 2**_HALF_BITS
        )
        set_counts = np.diff(
            np.flatnonzero(np.append(arrays.run_start_mask(high_bits), True))
        )
        # Sort by set so that the repeated set ids compress well.
        order = pc.sort_indices(set_indices).to_numpy()
        set_ids = distinct_ids.to_numpy()[set_indices[order]]
        responses = _pack_by_key(
            "bucket",
            (set_ids % num_buckets).astype(np.int32),
            halves=high_bits[order].astype(np.int32),
            holders=set_ids,
            levels=np.repeat(_frequency_level(set_counts), set_counts)[order].astype(
                np.int8
            ),
        )
        source_bucket = pa.repeat(chunks["bucket"][0], responses.num_rows)
        return pa.table(responses.append_column("sender", source_bucket))

    def collect_slots(responses: pa.Table) -> pa.Table:
        high_bits, set_ids, levels = (
            pc.list_flatten(responses[name]).to_numpy() for name in _RESPONSE_COLUMNS
        )
        bucket = np.repeat(
            responses["sender"].to_numpy(), pc.list_value_length(responses["halves"])
        )
        slots = bucket.astype(np.int64) << _HALF_BITS | high_bits.view(np.uint32)
        return pa.table(
            _pack_by_key("holder", set_ids, shared=slots << _LEVEL_BITS | levels)
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        num_partitions = shuffle_partitions(docs.sparkSession)
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    packed = docs.select(text_or_empty().alias("text")).mapInArrow(
        pack_chunks, _CHUNK_SCHEMA
    )
    counted = group_by_bucket(packed).applyInArrow(
        count_slots, f"{_CHUNK_SCHEMA}, levels array<tinyint>, sender int"
    )
    return group_by_bucket(counted).applyInArrow(
        collect_slots, "holder bigint, shared array<bigint>"
    )


def _shared_postings(chunks: pa.Table, set_ids: pa.Array) -> np.ndarray:
    """Return a bucket's sorted distinct (hash half, set index) postings for its shared slots."""
    postings = np.concatenate(pc.list_flatten(chunks["halves"]).chunks, dtype=np.int64)
    postings <<= _HALF_BITS
    postings |= pc.index_in(pc.list_flatten(chunks["holders"]), set_ids).to_numpy()
    arrays.release_memory()
    postings.sort()
    # Use a zero-copy view of the high 32 bits.
    is_slot_start = arrays.run_start_mask(
        postings.view(np.int32)[int(np.little_endian) :: 2]
    )
    is_shared = arrays.run_start_mask(postings) & ~is_slot_start
    slot_prefixes = postings[is_shared] >> _HALF_BITS << _HALF_BITS
    is_shared[np.searchsorted(postings, slot_prefixes)] = True
    return postings[is_shared]


def _pack_by_key(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group by key, collecting each column's values into one list per distinct key."""
    order = pc.sort_indices(keys).to_numpy()
    offsets = np.flatnonzero(np.append(arrays.run_start_mask(keys[order]), True))
    lists = {
        column: arrays.to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.record_batch({key_col: keys[order[offsets[:-1]]], **lists})


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _set_id(shingles: np.ndarray) -> int:
    """Return a 64-bit set id. A sum would miss reordering, as shingles are linear in their words."""
    return int.from_bytes(_fingerprint(shingles)[:8], signed=True)


def _assign_slots(
    shingles: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    bucket = shingles % 2**_HALF_BITS * np.uint64(num_buckets) >> _HALF_BITS
    return bucket.view(np.int64), (shingles >> _HALF_BITS).view(np.int64)


def _frequency_level(set_counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(set_counts)).astype(np.int64)
