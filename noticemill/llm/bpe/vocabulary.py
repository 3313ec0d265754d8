"""A trained byte-level BPE tokenizer: pre-tokenization, pair merging and decoding."""

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noticemill.llm import arrays

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Words up to this many bytes use the vectorized merge; longer ones are merged singly with a heap.
_SHORT_WORD_LENGTH = 48
# A merge is packed into an int64: its rank in the high 32 bits and the merged id in the low 32.
_HALF_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token id to bytes, byte to token id, pair to merge, and added tokens."""

    pieces: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    added: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a ``tokenizer.json``. Raises ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        pieces = {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids.keys() - added.keys()
        }
        pieces |= {i: token.encode() for token, i in added.items()}
        merges = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges[ids[left] << _HALF_BITS | ids[right]] = (
                rank << _HALF_BITS | ids[left + right]
            )
        return cls(
            pa.array(
                [pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary()
            ),
            np.array(
                [
                    ids[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ]
            ),
            np.array(sorted(merges), np.int64),
            np.array([merges[pair] for pair in sorted(merges)], np.int64),
            added,
            arrays.character_class_table(),
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning all words and each text's offset into them.

        A word is an added token, an English contraction, or a run of one character class. The last
        whitespace character before another run is its own word or, if a space, prefixes that run.
        """
        utf8, offsets = arrays.to_byte_buffer(texts)
        char_offsets = np.append(arrays.character_offsets(utf8), len(utf8))
        code_points = np.append(arrays.decode_code_points(utf8), np.zeros(3, np.uint32))
        char_classes = self.kinds[code_points]
        added_spans = np.searchsorted(
            char_offsets, self._added_spans(utf8.tobytes(), offsets)
        )
        is_boundary = np.zeros(len(code_points), dtype=bool)
        is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[
            added_spans
        ] = True

        is_word_start = arrays.run_start_mask(char_classes) | is_boundary
        is_last_space = (
            (char_classes[:-1] == arrays.SPACE) & is_word_start[1:] & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_space
        is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            hits = apostrophes
            for step, letter in enumerate(suffix, 1):
                hits = hits[
                    (code_points[hits + step] == ord(letter))
                    & ~is_boundary[hits + step]
                ]
            is_word_start[hits + 1], is_word_start[hits + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False

        word_offsets = char_offsets[is_word_start[: len(char_offsets)]]
        return arrays.from_byte_buffer(
            utf8, word_offsets
        ).dictionary_encode(), np.searchsorted(word_offsets, offsets)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by repeatedly merging its leftmost lowest-rank pair."""
        utf8, offsets = arrays.to_byte_buffer(words)
        lengths = np.diff(offsets)
        ids = self.byte_ids[utf8]
        is_added = np.zeros(len(words), dtype=bool)
        ids_by_word: dict[int, list[int]] = {}
        for token, token_id in self.added.items():
            for word in np.flatnonzero(pc.equal(words, token.encode())):
                ids_by_word[word], is_added[word] = [token_id], True
        for word in np.flatnonzero((lengths > _SHORT_WORD_LENGTH) & ~is_added):
            ids_by_word[word] = self._merge_long(ids[offsets[word] : offsets[word + 1]])

        is_short = np.repeat((lengths <= _SHORT_WORD_LENGTH) & ~is_added, lengths)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        parts = self._merge_short(word_indices[is_short], ids[is_short])
        parts += [
            (np.full(len(merged), word), merged) for word, merged in ids_by_word.items()
        ]
        return arrays.group_into_lists(parts, len(words))

    def join(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 gives U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.pieces))
        )
        utf8, offsets = arrays.to_byte_buffer(self.pieces.take(valid_ids))
        text_offsets = offsets[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.from_byte_buffer(utf8, text_offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _added_spans(self, utf8: bytes, offsets: np.ndarray) -> np.ndarray:
        tokens = sorted((token.encode() for token in self.added), key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, tokens)) or b"(?!)")
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(utf8, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return arrays.lookup_sorted(
            self.pairs, self.merges, left << _HALF_BITS | right, _NO_MERGE
        )

    def _merge_short(self, word_indices: np.ndarray, ids: np.ndarray) -> list[tuple]:
        """Apply one merge per word per pass. Return (word index, id) arrays in completion order."""
        finished, merges, stale = [], np.empty_like(ids), np.ones(len(ids), dtype=bool)
        while len(ids):
            is_start = arrays.run_start_mask(word_indices)
            merges[stale] = _NO_MERGE
            pair_starts = np.flatnonzero(stale[:-1] & ~is_start[1:])
            merges[pair_starts] = self._merges_of(
                ids[pair_starts], ids[pair_starts + 1]
            )
            best = np.minimum.reduceat(merges, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            active = best != _NO_MERGE
            finished.append((word_indices[~active], ids[~active]))
            selected = np.flatnonzero(active & (merges == best))
            selected = selected[arrays.run_start_mask(word_indices[selected])]
            ids[selected], active[selected + 1] = (
                merges[selected] % 2**_HALF_BITS,
                False,
            )
            stale[:] = False
            stale[selected - 1] = stale[selected] = True
            word_indices, ids, merges, stale = (
                arr[active] for arr in (word_indices, ids, merges, stale)
            )
        return finished

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge one word in O(n log n) using a linked list and a heap of candidate merges."""
        ids = [*word.tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        candidates = enumerate(self._merges_of(word[:-1], word[1:]).tolist())
        heap = sorted(
            (merge, i, *ids[i : i + 2]) for i, merge in candidates if merge != _NO_MERGE
        )
        while heap:
            merge, i, left, right = heapq.heappop(heap)
            if merge == _NO_MERGE or ids[i] != left or ids[next_pos[i]] != right:
                continue
            ids[i], ids[next_pos[i]] = merge % 2**_HALF_BITS, None
            next_pos[i] = next_pos[next_pos[i]]
            prev_pos[next_pos[i]] = i
            for start in (prev_pos[i], i):
                if start >= 0 and None not in (
                    pair := (ids[start], ids[next_pos[start]])
                ):
                    heapq.heappush(heap, (self._merges_of(*pair).item(), start, *pair))
        return [token for token in ids if token is not None]


def _unicode_to_bytes() -> dict[str, int]:
    """Map token characters to bytes. Space and non-printable bytes use code points above U+00FF."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    invisible = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + n): b for n, b in enumerate(invisible)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, options),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE without a normaliser is supported")
