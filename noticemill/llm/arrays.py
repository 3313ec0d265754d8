"""Helpers for processing Arrow batches of text as flat NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = range(4)

# A slice's intermediate arrays use tens of bytes of memory per byte of text.
_SLICE_BYTES = 2**19
_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)
# Arrow treats these separators as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def iter_slices(
    batches: Iterable[pa.Array], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of non-null texts into slices of about ``slice_bytes``, keeping texts whole."""
    for texts in batches:
        lengths = pc.binary_length(texts).to_numpy()
        bounds = [
            *np.flatnonzero(
                run_start_mask(lengths_to_offsets(lengths)[:-1] // slice_bytes)
            ),
            len(texts),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield texts[start:end]
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()


def character_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other."""
    code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
    code_points[_SURROGATES] = code_points[_INFORMATION_SEPARATORS] = 0
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = from_byte_buffer(
        encoded, np.append(character_offsets(encoded), len(encoded))
    ).cast(pa.string())
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    masks = [np.asarray(predicate(characters)) for predicate in predicates.values()]
    return np.select(masks, list(predicates), OTHER).astype(np.uint8)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in valid UTF-8."""
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing on large arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query key in a table sorted by key, returning ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(chunks: list[tuple], num_groups: int) -> pa.ListArray:
    """Collect (group ids, integers) array pairs into one list per group, preserving input order."""
    empty = np.empty(0, np.int64)
    group_ids, values = (
        np.concatenate(column) for column in zip((empty, empty), *chunks)
    )
    grouped_values = values.astype(np.int32)[pc.sort_indices(group_ids)]
    return to_list_array(
        grouped_values, lengths_to_offsets(np.bincount(group_ids, minlength=num_groups))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


class Words(NamedTuple):
    """Words in a batch of texts: row indices, lengths, offsets and prefix sums for hashing."""

    rows: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    sums: np.ndarray

    @classmethod
    def find(
        cls, symbols: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        """Find runs of symbols selected by ``word_mask`` in each text delimited by ``offsets``."""
        is_boundary = np.append(run_start_mask(word_mask), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        is_word = word_mask[bounds[:-1]]
        lengths = np.diff(bounds)[is_word]
        words_per_text = np.diff(np.searchsorted(bounds[:-1][is_word], offsets))
        positional_symbols = (
            segment_positions(lengths).view(np.uint64) << 21 | symbols[word_mask]
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(positional_symbols))]
        )
        rows = np.repeat(np.arange(len(words_per_text)), words_per_text)
        return cls(rows, lengths, lengths_to_offsets(lengths)[:-1], prefix_sums)

    def hashes(
        self, selection: np.ndarray | slice = slice(None), prefix: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word, or of its first ``prefix`` symbols."""
        starts = self.starts[selection]
        return mix64(
            self.sums[starts + (prefix or self.lengths[selection])] - self.sums[starts]
        )
