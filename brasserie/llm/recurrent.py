"""A gated recurrent language model in numpy, with a class-factored output.

The next token's probability is that of its class times its own within the
class, so one prediction costs two small softmaxes instead of one over the
whole vocabulary. The last class stands for all words outside the vocabulary.

Training is truncated backpropagation: gradients stop at the edge of a window
of tokens, the state runs on into the next window. Scoring carries the state
through the complete text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from brasserie.llm.packing import TimeMajor

END = 0  # ends a text, and is the first input of the next
_TOKENS_AT_ONCE = 32_768


@dataclass
class RecurrentModel:
    """Weights. Token ids run over ``classes * members``; the id after them is any other word."""

    inputs: np.ndarray  # (tokens + 1, 3 * hidden): each token's part of update gate, reset gate and candidate
    state: np.ndarray  # (hidden, 3 * hidden)
    to_class: np.ndarray  # (hidden, classes + 1)
    class_bias: np.ndarray
    to_word: np.ndarray  # (classes, hidden, members)
    word_bias: np.ndarray  # (classes, members)

    @classmethod
    def new(cls, counts: np.ndarray, others: float, members: int, hidden: int, dtype=np.float32) -> RecurrentModel:
        """A model that starts from the tokens' frequencies. ``counts`` is padded to whole classes with 0: never predicted."""
        classes = -(-len(counts) // members)
        padded = np.zeros(classes * members)
        padded[: len(counts)] = counts
        mass = padded.reshape(classes, members)
        rng = np.random.default_rng(11)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(dtype)
        log = lambda x: np.where(x > 0, np.log(np.maximum(x, 1e-9)), -1e4).astype(dtype)
        return cls(
            small(classes * members + 1, 3 * hidden),
            small(hidden, 3 * hidden),
            small(hidden, classes + 1) * 0,
            log(np.append(mass.sum(axis=1), max(others, 1.0))),
            small(classes, hidden, members) * 0,
            log(mass),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def packed(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights])

    def unpacked(self, row: np.ndarray) -> RecurrentModel:
        """A model of this shape with the weights of ``row``."""
        parts = np.split(row, np.cumsum([w.size for w in self.weights])[:-1])
        return RecurrentModel(*(x.reshape(w.shape).astype(w.dtype) for x, w in zip(parts, self.weights, strict=True)))

    def step(self, token_part: np.ndarray, before: np.ndarray):
        """One step for many texts: gates, candidate and the new state."""
        hidden = before.shape[1]
        carried = before @ self.state
        gates = 0.5 * np.tanh(0.5 * (token_part[:, : 2 * hidden] + carried[:, : 2 * hidden])) + 0.5
        update, reset = gates[:, :hidden], gates[:, hidden:]
        old = carried[:, 2 * hidden :]
        candidate = np.tanh(token_part[:, 2 * hidden :] + reset * old)
        return update, reset, old, candidate, candidate + update * (before - candidate)

    def by_class(self, targets: np.ndarray):
        """Class of each target, and for every class but the last its rows and their place in the class."""
        members = self.word_bias.shape[1]
        of = targets // members
        order = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[order], np.arange(len(self.word_bias) + 1))
        present = np.flatnonzero(np.diff(edges))
        return of, [(k, rows := order[edges[k] : edges[k + 1]], targets[rows] % members) for k in present.tolist()]

    def log_probability(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target after its state."""
        of, groups = self.by_class(targets)
        found = _log_softmax_at(states @ self.to_class + self.class_bias, of)
        for k, rows, place in groups:
            found[rows] += _log_softmax_at(states[rows] @ self.to_word[k] + self.word_bias[k], place)
        return found

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each complete text; every text is an id array ending in END."""
        layout = TimeMajor(np.array([len(x) for x in texts]))
        targets = np.concatenate(texts)
        before = np.roll(targets, 1)
        before[layout.begin] = END
        inputs = layout.pack(before)
        hidden = self.state.shape[0]
        states = np.empty((len(inputs), hidden), self.state.dtype)
        now = np.zeros((len(texts), hidden), self.state.dtype)
        starts = layout.starts.tolist()
        for t, k in enumerate(layout.active.tolist()):
            at = slice(starts[t], starts[t] + k)
            now = self.step(self.inputs[inputs[at]], now[:k])[-1]
            states[at] = now
        targets = layout.pack(targets)
        parts = [slice(a, a + _TOKENS_AT_ONCE) for a in range(0, len(targets), _TOKENS_AT_ONCE)]
        return layout.sum_by_sequence(np.concatenate([self.log_probability(states[p], targets[p]) for p in parts]))

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, carried: np.ndarray):
        """Loss, its gradients for one window (time, lane) and the state after it. A text's first input clears the state."""
        steps, lanes = inputs.shape
        hidden = carried.shape[1]
        past, state, token_parts = [], carried, self.inputs[inputs]
        for t in range(steps):
            keep = (inputs[t] != END)[:, None].astype(state.dtype)
            before = state * keep
            *parts, state = self.step(token_parts[t], before)
            past.append((keep, before, *parts, state))
        states, flat = np.concatenate([p[-1] for p in past]), targets.ravel()

        of, groups = self.by_class(flat)
        miss, loss = _softmax_miss(states @ self.to_class + self.class_bias, of)
        grads = [np.zeros_like(w) for w in self.weights]
        grads[2][:], grads[3][:] = states.T @ miss, miss.sum(axis=0)
        to_state = miss @ self.to_class.T
        for k, rows, place in groups:
            miss, more = _softmax_miss(states[rows] @ self.to_word[k] + self.word_bias[k], place)
            loss += more
            grads[4][k], grads[5][k] = states[rows].T @ miss, miss.sum(axis=0)
            to_state[rows] += miss @ self.to_word[k].T
        to_state = to_state.reshape(steps, lanes, hidden)

        later = np.zeros_like(carried)
        to_inputs = np.empty((steps, lanes, 3 * hidden), self.inputs.dtype)
        to_carried = np.empty_like(to_inputs)
        for t in range(steps - 1, -1, -1):
            keep, before, update, reset, old, candidate, _ = past[t]
            slope = to_state[t] + later
            to_candidate = slope * (1 - update) * (1 - candidate * candidate)
            to_inputs[t, :, :hidden] = slope * (before - candidate) * update * (1 - update)
            to_inputs[t, :, hidden : 2 * hidden] = to_candidate * old * reset * (1 - reset)
            to_inputs[t, :, 2 * hidden :] = to_candidate
            to_carried[t] = to_inputs[t]
            to_carried[t, :, 2 * hidden :] *= reset
            later = (slope * update + to_carried[t] @ self.state.T) * keep
        grads[1][:] = np.concatenate([p[1] for p in past]).T @ to_carried.reshape(-1, 3 * hidden)
        order = np.argsort(inputs.ravel(), kind="stable")
        tokens, first = np.unique(inputs.ravel()[order], return_index=True)
        grads[0][tokens] = np.add.reduceat(to_inputs.reshape(-1, 3 * hidden)[order], first, axis=0)
        return loss, grads, state


def _log_softmax_at(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    chosen = scores[np.arange(len(at)), at] - top
    scores -= top[:, None]
    return chosen - np.log(np.exp(scores, out=scores).sum(axis=1))


def _softmax_miss(scores: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, float]:
    """Predicted minus true probabilities, and the loss."""
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    scores /= scores.sum(axis=1, keepdims=True)
    rows = np.arange(len(at))
    loss = -float(np.log(np.maximum(scores[rows, at], 1e-30)).sum())
    scores[rows, at] -= 1
    return scores, loss


def train(model: RecurrentModel, blocks: Iterable[np.ndarray], passes: int, lanes: int, window: int = 24, rate: float = 0.01) -> int:
    """Fit in place by Adam to every token of ``blocks`` (ids of whole texts, each ending in END); returns their number.

    A block is cut into ``lanes`` equal parts that are read side by side. The
    last part is filled up from the start of the block.
    """
    mean, square = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    tokens = n = 0
    for block in blocks:
        tokens += len(block)
        length = -(-len(block) // lanes)
        targets = np.resize(block, lanes * length)
        inputs = np.append(END, targets[:-1]).reshape(lanes, length).T
        targets = targets.reshape(lanes, length).T
        for _ in range(passes):
            state = np.zeros((lanes, model.state.shape[0]), model.state.dtype)
            for t in range(0, length, window):
                _, grads, state = model.gradients(inputs[t : t + window], targets[t : t + window], state)
                n += 1
                pace = rate * np.sqrt(1 - 0.999**n) / (1 - 0.9**n)
                for w, g, m, s in zip(model.weights, grads, mean, square, strict=True):
                    g /= lanes * window
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= pace * m / (np.sqrt(s) + 1e-8)
    return tokens
