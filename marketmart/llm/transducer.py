"""A word-to-token-ids lexicon stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each word is a path of byte arcs terminated by an end arc, and its ids are the outputs along that
path. Each id is emitted as soon as the input prefix determines it. This makes states with identical
suffixes equivalent, so they are stored only once.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from marketmart.llm.ragged import (
    pack_lists,
    unpack_binary,
    search_sorted,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
)

END_LABEL = 256
N_LABELS = 257
CELL_DTYPE = np.dtype("<i4")


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon into a serialized transducer.

    The format is the state and arc counts, followed by the arc keys, targets, output offsets and
    outputs. Each key encodes an arc's source state and label, and keys are in ascending order.
    """
    state_ids: dict[tuple, int] = {}
    # Arc 0 is a sentinel with no source state and no output.
    keys = [-1]
    targets = [0]
    bounds = [0, 0]
    outputs = []

    def build_state(entries: list, depth: int, n_emitted: int) -> int:
        arcs = []
        for label, branch in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(branch)
            id_prefix = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            target = (
                0
                if label == END_LABEL
                else build_state(branch, depth + 1, len(id_prefix))
            )
            arcs.append((label, target, id_prefix[n_emitted:]))
        if (arcs := tuple(arcs)) not in state_ids:
            for label, target, output in arcs:
                keys.append(len(state_ids) * N_LABELS + label)
                targets.append(target)
                outputs.extend(output)
                bounds.append(len(outputs))
            state_ids[arcs] = len(state_ids)
        return state_ids[arcs]

    start = build_state(
        sorted(((*word, END_LABEL), tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    return np.array(
        [start + 1, len(keys), *keys, *targets, *bounds, *outputs], CELL_DTYPE
    ).tobytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, CELL_DTYPE, "r"))
        self.n_states, n_arcs = cells[:2].tolist()
        sections = np.split(cells[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self.keys, self.targets, self.bounds, self.outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up a batch of words. Return a mask of known words and their ids (empty if unknown)."""
        data, offsets = unpack_binary(words)
        labels = np.insert(data.astype(CELL_DTYPE), offsets[1:], END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        path = np.zeros(len(labels), np.int64)
        positions = offsets[:-1]
        states = np.full(len(words), self.n_states - 1, CELL_DTYPE)
        while len(positions):
            arcs, found = search_sorted(
                self.keys, states * N_LABELS + labels[positions]
            )
            path[positions] = arcs * found
            active = found & (labels[positions] != END_LABEL)
            positions = positions[active] + 1
            states = self.targets[arcs[active]]
        in_lexicon = path[offsets[1:] - 1] > 0
        path *= np.repeat(in_lexicon, np.diff(offsets))
        starts = self.bounds[path]
        lengths = self.bounds[path + 1] - starts
        id_offsets = lengths_to_offsets(segment_sum(lengths, offsets))
        return in_lexicon, pack_lists(
            self.outputs[concat_ranges(starts, lengths)], id_offsets
        )
