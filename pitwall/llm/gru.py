"""A small gated recurrent language model in numpy.

The output softmax is factored: a class first, then a word of that class.
Head words are dealt to classes by frequency, few to those of frequent words; all
rarer words are one more class, in which each word has its share of the corpus counts.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable
from math import isqrt

import numpy as np

HIDDEN = 24
WINDOW = 32
# Below 1, classes are larger and fewer, since each also costs a few calls.
CLASS_SHARE = 0.75
# Rows that the output layer works on at once, and weights that are updated at once, so that they stay in a core's cache.
BLOCK_ROWS = 256
BLOCK_WEIGHTS = 1 << 14
# Texts that are learnt from side by side, and that are scored so.
BATCH = 384
SCORED_TOGETHER = 1024
# A softmax takes its inputs from this far around 0, so that their exponentials and the sums of those stay finite.
REACH = 40


def exponentials(seen: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a softmax divides, and by what; ``weight`` has a row for each of its outputs."""
    x = seen @ weight.T
    x.clip(-REACH, REACH, out=x)
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[1], x.dtype)


def with_bias(states: np.ndarray) -> np.ndarray:
    """``states`` with a column of ones, which meets the bias in the last column of a softmax's weights."""
    seen = np.ones((len(states), states.shape[1] + 1), states.dtype)
    seen[:, :-1] = states
    return seen


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that sorts ``keys``, and each distinct key with the places where it starts and ends there."""
    # Small numbers are sorted faster.
    order = np.argsort(keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable")
    ends = np.cumsum(np.bincount(keys))
    starts = np.append(0, ends[:-1])
    return order, [(c, *ends) for c, *ends in zip(range(len(ends)), starts.tolist(), ends.tolist()) if ends[0] < ends[1]]


def blocks(first: int, end: int) -> list[slice]:
    return [slice(at, min(end, at + BLOCK_ROWS)) for at in range(first, end, BLOCK_ROWS)]


def descend(weights: np.ndarray, g: np.ndarray, mean: np.ndarray, square: np.ndarray, scale: float, pace: float, root: float) -> None:
    """One step of Adam, in place.  ``g`` is to be multiplied by ``scale``; ``root`` corrects the young ``square``."""
    rows = [a.reshape(-1) for a in (weights, g, mean, square)]
    for at in range(0, g.size, BLOCK_WEIGHTS):
        w, g, m, s = (a[at:at + BLOCK_WEIGHTS] for a in rows)
        m *= 0.9
        m += g * (0.1 * scale)
        g *= g
        g *= 0.01 * scale * scale
        s *= 0.99
        s += g
        np.sqrt(s, out=g)
        g += 1e-6 * root
        np.divide(m, g, out=g)
        g *= pace * root
        w -= g


class GruModel:
    """Word ids run from 0; the last id, ``rare``, stands for every word beyond the head."""

    def __init__(self, counts: np.ndarray, hidden: int = HIDDEN, seed: int = 0):
        """``counts`` are the corpus counts of the head words, then of all rare ones together."""
        rng = np.random.default_rng(seed)
        self.rare, self.hidden = len(counts) - 1, hidden
        share = (counts + 0.01) / (counts + 0.01).sum()
        # Each word of a text costs as much as there are classes, and words in its own one.  Both
        # together are least if a class has as many words as one over the root of a word's share.
        self.class_of = np.append(np.cumsum(CLASS_SHARE * np.sqrt(share[:-1])).astype(np.int64), 0)
        self.classes = int(self.class_of.max()) + 1 + (self.rare > 0)
        self.class_of[-1] = self.classes - 1
        self.starts = np.searchsorted(self.class_of, np.arange(self.classes + 1))
        scale = 1 / np.sqrt(hidden)
        draw = lambda *shape: rng.uniform(-scale, scale, shape).astype(np.float32)
        # Start from the corpus frequencies: classes, and words within them.  A softmax's last column is its bias.
        weight = np.bincount(self.class_of, share, self.classes)
        output = lambda logs: np.column_stack([draw(len(logs), hidden) * 0.1, logs]).astype(np.float32)
        self.p = {"word": draw(len(counts), 3 * hidden), "state": draw(hidden, 3 * hidden), "bias": np.zeros(3 * hidden, np.float32),
                  "class": output(np.log(weight)), "out": output(np.log(share / weight[self.class_of])[:-1])}

    def gate_weights(self) -> np.ndarray:
        """The weights from state to state, apart for the three gates."""
        return np.ascontiguousarray(self.p["state"].reshape(self.hidden, 3, self.hidden).swapaxes(0, 1))

    def run(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States before and after each step for input ``words`` (steps, texts).

        Also returns the three gates of each step, and what the second one let through or not.
        """
        n, p, weights = self.hidden, self.p, self.gate_weights()
        gates = np.empty((3, *words.shape, n), p["word"].dtype)
        states, recalled = np.empty((len(words) + 1, *state.shape), gates.dtype), np.empty_like(gates[0])
        states[0] = state
        # The first two gates are sigmoids: half of 1 + tanh(x / 2).
        weights[:2] *= 0.5
        for t in range(len(words)):
            given, both, new, after = p["word"][words[t]], gates[:2, t], gates[2, t], states[t + 1]
            given += p["bias"]
            given[:, :2 * n] *= 0.5
            gates[:, t] = given.reshape(-1, 3, n).swapaxes(0, 1)
            inner = states[t] @ weights
            both += inner[:2]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            recalled[t] = inner[2]
            inner[2] *= both[1]
            new += inner[2]
            np.tanh(new, out=new)
            np.subtract(states[t], new, out=after)
            after *= both[0]
            after += new
        return states, gates, recalled

    def log_probs(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target; of the rare class alone for rare words."""
        cls = self.class_of[targets]
        order, groups = groups_of(cls)
        cls, place = cls[order], (targets - self.starts[cls])[order]
        seen, found = with_bias(states[order]), np.zeros(len(targets), states.dtype)

        def add(part: slice, at: np.ndarray, weight: np.ndarray) -> None:
            x, total = exponentials(seen[part], weight)
            found[part] += np.log(x[np.arange(len(x)), at[part]]) - np.log(total)

        for part in blocks(0, len(seen)):
            add(part, cls, self.p["class"])
        for c, first, end in groups:
            for part in blocks(first, end) if c < self.classes - 1 else ():
                add(part, place, self.p["out"][self.starts[c]:self.starts[c + 1]])
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, texts: list[np.ndarray], window: int = 64) -> np.ndarray:
        """Log probability of each whole text, read from its first word on."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        out = np.zeros(len(texts))
        for at in range(0, len(order), SCORED_TOGETHER):
            part = order[at:at + SCORED_TOGETHER]
            out[part] = self.score_together([texts[i] for i in part], window)
        return out

    def score_together(self, texts: list[np.ndarray], window: int) -> np.ndarray:
        """Log probability of texts given longest first.

        All advance together, a window at a time; their states go on from window
        to window, and texts that end drop out.
        """
        total, sizes = np.zeros(len(texts)), np.array([len(text) for text in texts])
        state, last = np.zeros((len(texts), self.hidden), np.float32), np.full(len(texts), self.rare, np.int64)
        for start in range(0, int(sizes[0]), window):
            active = int(np.count_nonzero(sizes > start))
            words = np.full((min(window, int(sizes[0]) - start), active), -1, np.int64)
            for column, text in enumerate(texts[:active]):
                part = text[start:start + window]
                words[:len(part), column] = part
            inputs = np.vstack([last[None, :active], np.maximum(words[:-1], 0)])
            states, *_ = self.run(inputs, state[:active])
            step, column = np.nonzero(words >= 0)
            found = self.log_probs(states[1:][step, column], words[step, column])
            total[:active] += np.bincount(column, found, minlength=active)
            state, last = states[-1], np.maximum(words[-1], 0)
        return total

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients over one window, backwards from its end; targets below 0 don't count."""
        n, p = self.hidden, self.p
        states, gates, recalled = self.run(inputs, state)
        grads = {k: np.zeros_like(p[k]) for k in ("class", "out")}
        counted = np.flatnonzero(targets >= 0)
        words = targets.ravel()[counted]
        order, groups = groups_of(self.class_of[words])
        counted, words = counted[order], words[order]
        cls = self.class_of[words]
        place, seen = words - self.starts[cls], with_bias(states[1:].reshape(-1, n)[counted])
        share, back, loss = 1 / max(1, len(words)), np.zeros_like(seen), 0.0

        def learn(part: slice, at: np.ndarray, weight: np.ndarray, grad: np.ndarray) -> None:
            # Gradients of a softmax over ``part``: of its weights and of the states.
            nonlocal loss
            mine = seen[part]
            error, total = exponentials(mine, weight)
            cells = np.arange(0, error.size, error.shape[1])
            cells += at[part]
            hit = error.take(cells)
            loss += float((np.log(total) - np.log(hit)).sum())
            error.reshape(-1)[cells] = hit - total
            scale = (share / total)[:, None]
            grad += error.T @ (mine * scale)
            more = error @ weight
            more *= scale
            back[part] += more

        for part in blocks(0, len(words)):
            learn(part, cls, p["class"], grads["class"])
        for c, first, end in groups:
            of_class = slice(self.starts[c], self.starts[c + 1])
            for part in blocks(first, end) if c < self.classes - 1 else ():
                learn(part, place, p["out"][of_class], grads["out"][of_class])
        outer = np.zeros_like(states[1:])
        outer.reshape(-1, n)[counted] = back[:, :-1]
        # Gradients of what each gate is given, of the states before, and of the weights between states.
        given, through, after, weights = np.empty_like(gates), np.empty_like(gates[:, 0]), np.zeros_like(states[0]), self.gate_weights()
        between, weights = np.zeros_like(weights), weights.swapaxes(1, 2)
        for t in range(len(inputs) - 1, -1, -1):
            (z, r, new), d = gates[:, t], outer[t] + after
            d_new = d * (1 - z)
            given[0, t] = d_new * z * (states[t] - new)
            d_new *= 1 - new * new
            given[1, t] = d_new * recalled[t] * r * (1 - r)
            given[2, t] = d_new
            through[:2] = given[:2, t]
            np.multiply(d_new, r, out=through[2])
            between += states[t].T @ through
            after = d * z + (through @ weights).sum(axis=0)
        grads["state"] = np.hstack(list(between))
        # The sums of each word, all columns of a gate at once.
        cells = (inputs.reshape(-1, 1) * n + np.arange(n)).ravel()
        grads["word"] = np.hstack([np.bincount(cells, g.ravel(), len(p["word"]) * n).reshape(-1, n) for g in given]).astype(given.dtype)
        grads["bias"] = grads["word"].sum(axis=0)
        return grads, states[-1], loss

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, row: np.ndarray) -> GruModel:
        ends = np.cumsum([v.size for v in self.p.values()])
        self.p = {k: part.reshape(v.shape).astype(np.float32)
                  for (k, v), part in zip(self.p.items(), np.split(row, ends[:-1]))}
        return self

    def fit(self, groups: Iterable[list[np.ndarray]], least_steps: int = 0, batch: int = BATCH, rate: float = 0.01, seed: int = 0) -> int:
        """Learn from every text of every group; returns the number of words read.

        Truncated backpropagation through time: gradients stop at a window's
        start, states don't.  The last group is read again until ``least_steps``
        windows were learnt from.
        """
        rng, step, read, local = np.random.default_rng(seed), 0, 0, copy.copy(self)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        used, number = np.zeros(self.rare + 1, bool), np.zeros(self.rare + 1, np.int64)

        def learn(texts: list[np.ndarray]) -> None:
            nonlocal step
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            batches = [order[i:i + batch] for i in range(0, len(order), batch)]
            for b in rng.permutation(len(batches)):
                rows = [texts[i] for i in batches[b]]
                sizes, last = np.array([len(r) for r in rows]), np.full(len(rows), self.rare)
                state = np.zeros((len(rows), self.hidden), np.float32)
                for at in range(0, len(rows[0]), WINDOW):
                    # Longest first, so texts that have ended drop out at the end.
                    active = int(np.count_nonzero(sizes > at))
                    words = np.full((min(WINDOW, len(rows[0]) - at), active), -1, np.int64)
                    for column, row in enumerate(rows[:active]):
                        part = row[at:at + WINDOW]
                        words[:len(part), column] = part
                    inputs = np.vstack([last[None, :active], np.maximum(words[:-1], 0)])
                    # Only the words of this window have input weights to learn.
                    used[inputs] = True
                    known = np.flatnonzero(used)
                    used[known], number[known] = False, np.arange(len(known))
                    local.p = self.p | {"word": self.p["word"][known]}
                    grads, state, _ = local.gradients(number[inputs], words, state[:active])
                    last = np.maximum(words[-1], 0)
                    step += 1
                    norm = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values()))
                    scale, pace, root = min(1.0, 1 / (norm + 1e-8)), rate / (1 - 0.9 ** step), (1 - 0.99 ** step) ** 0.5
                    for k, g in grads.items():
                        if k == "word":
                            now, mean, square = (a[known] for a in (self.p[k], first[k], second[k]))
                            descend(now, g, mean, square, scale, pace, root)
                            self.p[k][known], first[k][known], second[k][known] = now, mean, square
                        else:
                            descend(self.p[k], g, first[k], second[k], scale, pace, root)

        texts: list[np.ndarray] = []
        for texts in groups:
            read += sum(map(len, texts))
            learn(texts)
        while texts and step < least_steps:
            learn(texts)
        return read
