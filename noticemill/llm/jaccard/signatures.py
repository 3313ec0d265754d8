"""Multi-shingle prefix signatures (Wang et al., "Local Similarity Search for
Unstructured Text", 2016).

A similarity threshold bounds how many of a set's shingles can be missing from a similar set. With
shingles sorted in a global order, the prefixes of similar sets therefore overlap. A frequent shingle
would generate many candidate pairs, so shingles are classed by frequency level: a rare one is a
signature by itself, while more frequent ones are combined into pairs or triples. Combinations are
formed within the hash buckets of a class, which keeps their number linear in the set size. The first
k - 1 shingles of a bucket yield no signature, so the prefix is extended until enough shingles do.
"""

import numpy as np

from noticemill.llm import arrays

# Maximum levels for indexing shingles singly and in pairs. Higher levels are indexed in triples.
_CLASS_LEVELS = (4, 10)
_NUM_CLASSES = len(_CLASS_LEVELS) + 1
# Below this similarity, buckets would have to be so large that the number of combinations explodes.
_MIN_COMBINATION_PERCENT = 60


def prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct signatures and the overlap upper bound of each.

    Two sets that meet the similarity threshold share a signature whose bound, in both sets, is at
    least the size of their intersection.
    """
    order = np.lexsort((shingles, levels))
    shingles, levels = shingles[order], levels[order]
    min_overlap = -(-len(shingles) * threshold_percent // 100)
    # Both sets must use the same buckets, so the count follows the smaller set's size, in powers of two.
    # It is low enough that fewer shingles fail to complete a signature than the sets have in common.
    size_bands = range(min_overlap.bit_length(), len(shingles).bit_length() + 1)
    bucket_counts = {(threshold_percent << band - 1) // 400 for band in size_bands}
    if threshold_percent < _MIN_COMBINATION_PERCENT:
        bucket_counts = {0}
    parts = [
        part
        for n in bucket_counts
        for part in _combination_signatures(shingles, levels, min_overlap, n)
    ]
    signatures, bounds = (np.concatenate(chunks) for chunks in zip(*parts))
    sorted_idx = np.lexsort((-bounds, signatures))
    distinct_idx = sorted_idx[arrays.run_start_mask(signatures[sorted_idx])]
    return signatures[distinct_idx], bounds[distinct_idx]


def _combination_signatures(
    shingles: np.ndarray, levels: np.ndarray, min_overlap: int, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (signatures, overlap bounds) per combination size. Zero buckets disables combining."""
    num_partners = np.searchsorted(_CLASS_LEVELS, levels) * (num_buckets > 0)
    bucket_ids = (shingles % np.uint64(max(num_buckets, 1))).view(
        np.int64
    ) * _NUM_CLASSES + num_partners
    bucket_order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.diff(
        np.flatnonzero(np.append(arrays.run_start_mask(bucket_ids[bucket_order]), True))
    )
    shingles = shingles[bucket_order]
    levels = levels[bucket_order]
    num_partners = num_partners[bucket_order]
    rank_in_bucket = arrays.segment_positions(bucket_sizes)

    # Take the shingles that complete a signature, in global order. Each lowers the overlap bound by one.
    eligible_idx = np.flatnonzero(rank_in_bucket >= num_partners)
    prefix = eligible_idx[np.argsort(bucket_order[eligible_idx])][
        : len(shingles) - min_overlap + 1
    ]
    bounds = len(shingles) - np.flatnonzero(levels[prefix] > 0)
    last_idx = prefix[levels[prefix] > 0]
    signatures = shingles[last_idx]
    remaining = num_partners[last_idx]

    parts = [(signatures[remaining == 0], bounds[remaining == 0])]
    while remaining.any():
        num_choices = rank_in_bucket[last_idx] * (remaining > 0)
        last_idx = (
            np.repeat(last_idx, num_choices) - 1 - arrays.segment_positions(num_choices)
        )
        signatures = (
            arrays.mix64(np.repeat(signatures, num_choices)) + shingles[last_idx]
        )
        bounds = np.repeat(bounds, num_choices)
        remaining = np.repeat(remaining, num_choices) - 1
        parts.append((signatures[remaining == 0], bounds[remaining == 0]))
    return parts
