"""A minimal acyclic transducer from words to token ids, stored as a flat memory-mapped file.

Each id is emitted on the first arc where the input prefix determines it. The remaining output
then depends only on the word's suffix, so equivalent states can be merged (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

import itertools
from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from noticemill.llm import arrays

# End-of-word marker, appended to every word so that the final arc can emit any remaining ids.
_END_SYMBOL = 256
_ALPHABET_SIZE = _END_SYMBOL + 1


class Transducer(NamedTuple):
    """Arcs sorted by state and symbol, each with a target and a list of ids. The root is last."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, list[int]]]) -> "Transducer":
        """Build a transducer from distinct words and their token ids.

        Words are added in sorted order, so a state can be frozen once it is off the current path.
        """
        states: dict[tuple, int] = {(): 0}
        outputs: dict[tuple, int] = {(): 0}
        path, prev_word = [[]], b""

        def register_state(arcs: list[tuple], prefix_len: int) -> int:
            signature = (
                (sym, outputs.setdefault(ids[prefix_len:], len(outputs)), dst)
                for sym, ids, dst in arcs
            )
            return states.setdefault(tuple(signature), len(states))

        def freeze_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                arcs = path.pop()
                prefix = (
                    arcs[0][1]
                    if len(arcs) == 1
                    else commonprefix([arc[1] for arc in arcs])
                )
                path[-1].append(
                    (
                        prev_word[len(path) - 1],
                        prefix,
                        register_state(arcs, len(prefix)),
                    )
                )

        for word, ids in sorted(entries):
            freeze_suffix(len(commonprefix([prev_word, word])))
            path += [[] for _ in range(len(word) + 1 - len(path))]
            path[-1].append((_END_SYMBOL, tuple(ids), 0))
            prev_word = word
        freeze_suffix(0)
        register_state(path[0], 0)

        rows = [
            (src * _ALPHABET_SIZE + sym, dst, out)
            for state, src in states.items()
            for sym, out, dst in state
        ]
        return cls(
            *np.array(sorted(rows), np.int64).reshape(-1, 3).T,
            arrays.lengths_to_offsets(np.array([len(ids) for ids in outputs])),
            np.fromiter(itertools.chain.from_iterable(outputs), np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the five array lengths followed by the arrays, all as 64-bit integers."""
        return (
            np.concatenate([[len(array) for array in self], *self])
            .astype("<i8")
            .tobytes()
        )

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer so that all workers on a host share its pages."""
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        lengths, body = np.split(data, [len(cls._fields)])
        return cls(*np.split(body, np.cumsum(lengths)[:-1]))

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up words in one vectorized pass. Return a match mask and ids, valid for matches."""
        utf8, offsets = arrays.to_byte_buffer(words)
        symbols = np.insert(utf8.astype(np.int64), offsets[1:], _END_SYMBOL)
        in_lexicon = np.zeros(len(words), dtype=bool)
        emitted = []
        active = np.arange(len(words) if len(self.arcs) else 0)
        pos, state = offsets[active] + active, self.arcs[-1:] // _ALPHABET_SIZE
        while len(active):
            arc_keys = state * _ALPHABET_SIZE + symbols[pos]
            arc = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            active, pos, arc = (
                array[self.arcs[arc] == arc_keys] for array in (active, pos, arc)
            )
            starts = self.output_offsets[self.outputs[arc]]
            lengths = self.output_offsets[self.outputs[arc] + 1] - starts
            ids = self.output_ids[
                np.repeat(starts, lengths) + arrays.segment_positions(lengths)
            ]
            emitted.append((np.repeat(active, lengths), ids))
            at_end = symbols[pos] == _END_SYMBOL
            in_lexicon[active[at_end]] = True
            active, pos, state = (
                active[~at_end],
                pos[~at_end] + 1,
                self.targets[arc[~at_end]],
            )
        return in_lexicon, arrays.group_into_lists(emitted, len(words))
