"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as memory-mappable flat arrays.

Words share prefixes as in a trie. Ids are emitted as early as possible, so words with a common suffix also have the
same remaining output, and that suffix is stored only once (Mihov and Maurel, 2001).
"""

import mmap
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from dossier.llm.arrays import Ragged, sizes_to_offsets
from dossier.llm.hash_table import build_table, find_slots

# Sentinel label, outside the byte range, for the arc that terminates each word.
_END_OF_WORD = 256
_NUM_LABELS = 257


class Lexicon(NamedTuple):
    """A compiled FST. ``arcs`` is a hash table keyed by ``state * 257 + label``, aligned with targets and outputs."""

    start: int
    arcs: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    def look_up(self, words: Ragged) -> Ragged:
        """Return each word's token ids, or an empty row if it is unknown. Vectorized over words, one byte per step."""
        labels = np.insert(
            words.values.astype(np.int16), words.offsets[1:], _END_OF_WORD
        )
        paths = Ragged(
            np.full(len(labels), -1), words.offsets + np.arange(words.height + 1)
        )
        positions = paths.offsets[:-1]
        states = np.full(words.height, self.start)
        while len(positions):
            current_labels = labels[positions]
            arc_keys = states * _NUM_LABELS + current_labels
            slots = find_slots(self.arcs, arc_keys)
            exists = self.arcs[slots] == arc_keys
            paths.values[positions] = np.where(exists, slots, -1)
            (active,) = (exists & (current_labels != _END_OF_WORD)).nonzero()
            positions = positions[active] + 1
            states = self.targets[slots[active]].astype(np.int64)
        is_known = paths.values[paths.offsets[1:] - 1] >= 0
        token_ids = self.outputs.take(paths.values[np.repeat(is_known, paths.sizes)])
        return Ragged(
            token_ids.values,
            token_ids.offsets[sizes_to_offsets(paths.sizes * is_known)],
        )


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST that maps each word to its token ids. Words must be short."""
    states: dict[tuple, int] = {(): 0}

    def compile_state(words: list[bytes], depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state id and common output prefix for sorted words that share their first ``depth`` bytes."""
        outgoing = []
        for label, branch in groupby(
            words, key=lambda word: word[depth] if depth < len(word) else _END_OF_WORD
        ):
            if label == _END_OF_WORD:
                outgoing.append((label, states[()], tuple(entries[words[0]])))
            else:
                outgoing.append((label, *compile_state(list(branch), depth + 1)))
        prefix = commonprefix([ids for _, _, ids in outgoing])
        arcs = tuple(
            sorted(
                (label, target, ids[len(prefix) if depth else 0 :])
                for label, target, ids in outgoing
            )
        )
        return states.setdefault(arcs, len(states)), prefix

    start, _ = compile_state(sorted(entries), 0)
    arcs = {
        state * _NUM_LABELS + label: rest
        for outgoing, state in states.items()
        for label, *rest in outgoing
    }
    table = build_table(arcs)
    targets, outputs = zip(*(arcs.get(key, (0, ())) for key in table))
    offsets = accumulate(map(len, outputs), initial=0)
    return np.fromiter(
        chain([start, len(table)], table, targets, offsets, *outputs), "<i4"
    ).tobytes()


def open_lexicon(path: str) -> Lexicon:
    """Memory-map a compiled lexicon read-only, so that all processes on a machine share one copy."""
    with open(path, "rb") as file:
        data = np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<i4"
        )
    start, num_slots = data[:2].tolist()
    arcs, targets, offsets, ids = np.split(
        data[2:], [num_slots, 2 * num_slots, 3 * num_slots + 1]
    )
    return Lexicon(start, arcs, targets, Ragged(ids, offsets))
