"""Lay sequences of different lengths side by side so one numpy step serves all of them."""

from __future__ import annotations

import numpy as np


class TimeMajor:
    """Order of tokens by position first: step ``t`` holds token ``t`` of every sequence that is long enough.

    Sequences are ranked longest first, so the ones still running at a step
    are always the first ``active[t]`` lanes, and ``starts[t]`` is where the
    step begins in the packed array. ``slot[i]`` is the packed place of the
    i-th token of the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        lane = np.empty(len(lengths), np.int64)
        lane[self.order] = np.arange(len(lengths))
        steps = int(lengths.max(initial=0))
        ended = np.bincount(lengths, minlength=steps + 1)[: steps + 1]
        self.active = (len(lengths) - np.cumsum(ended))[:steps]
        self.starts = np.concatenate([[0], np.cumsum(self.active)])
        self.begin = np.cumsum(lengths) - lengths
        time = np.arange(lengths.sum()) - np.repeat(self.begin, lengths)
        self.slot = self.starts[time] + np.repeat(lane, lengths)
        self.lengths = lengths

    def pack(self, tokens: np.ndarray) -> np.ndarray:
        packed = np.empty_like(tokens)
        packed[self.slot] = tokens
        return packed

    def sum_by_sequence(self, packed: np.ndarray) -> np.ndarray:
        """Sum of the packed values of each sequence, in the sequences' own order; 0 for empty ones."""
        total = np.zeros((len(self.lengths), *packed.shape[1:]))
        full = self.lengths > 0
        if full.any():
            total[full] = np.add.reduceat(packed[self.slot], self.begin[full], axis=0, dtype=np.float64)
        return total
