"""A gated recurrent network over classes of symbols, trained and applied in numpy.

The output is factored: a softmax over classes, then one over the members of the class.  So a
symbol costs the square root of the vocabulary instead of all of it.  Sequences are dealt over
lanes that advance together, and the state is carried from one window of steps to the next, so
a sequence of any length is read as a whole.  States and gates are held with lanes as the last
axis, where numpy adds and multiplies long runs at a time.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

MEMBERS = 64  # members of a full class


def _log_softmax_at(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen row per column and, for ``slopes``, the loss's gradient by the logits."""
    columns = np.arange(len(chosen))
    logits -= logits.max(axis=0)
    at = logits[chosen, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slopes:
        logits *= 1 / total
        logits[chosen, columns] -= 1
    return at - np.log(total), logits


@dataclass
class Lanes:
    """Sequences laid end to end in lanes of equal length; unused places have sequence -1."""
    symbols: np.ndarray
    sequence: np.ndarray
    carries: np.ndarray  # 0 where a sequence starts, else 1

    @classmethod
    def of(cls, sequences: list[np.ndarray], most: int) -> Lanes:
        lengths = np.array([len(s) for s in sequences])
        n = int(np.clip(lengths.sum() // max(lengths.max(initial=1), 1), 1, most))
        lanes, loads = [[] for _ in range(n)], [(0, i) for i in range(n)]
        for i in np.argsort(-lengths, kind="stable"):
            load, lane = heapq.heappop(loads)
            lanes[lane].append(i)
            heapq.heappush(loads, (load + int(lengths[i]), lane))
        steps = max(load for load, _ in loads)
        out = cls(np.zeros((steps, n), np.int32), np.full((steps, n), -1, np.int32), np.ones((steps, n), np.float32))
        for lane, members in enumerate(lanes):
            at = 0
            for i in members:
                end = at + len(sequences[i])
                out.symbols[at:end, lane], out.sequence[at:end, lane] = sequences[i], i
                out.carries[at:at + 1, lane] = 0
                at = end
        return out


@dataclass
class GatedNetwork:
    """Log probabilities of symbols, given how often each occurs.

    The last ``n_single`` symbols are classes of their own, the others fill classes of 64 in
    order.  An untrained network gives every symbol its share of the counts, so training only
    has to learn what the text before changes.  A symbol without occurrences is never expected.
    """
    counts: np.ndarray
    n_single: int
    hidden: int = 32
    rate: float = 0.1
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng, h, n = np.random.default_rng(1), self.hidden, len(self.counts)
        members = n - self.n_single
        full, symbol = -(-members // MEMBERS), np.arange(n)
        # Of the narrowest type, which numpy sorts fastest.
        self.of_class = np.where(symbol < members, symbol // MEMBERS, full + symbol - members).astype(
            np.min_scalar_type(n))
        shares = lambda n: np.log(np.maximum(n, 1e-300)).astype(np.float32)
        inner = shares(np.zeros(full * MEMBERS))
        inner[:members] = shares(self.counts[:members])
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = self.weights or {
            "read": normal(n, 3 * h), "turn": normal(h, 3 * h), "classes": normal(h, full + self.n_single),
            "class_bias": shares(np.bincount(self.of_class, self.counts)),
            "members": normal(full, h, MEMBERS), "member_bias": inner.reshape(full, MEMBERS)}
        self.squares: dict[str, np.ndarray] = {}

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, row: np.ndarray) -> None:
        """Take over weights that ``flat`` gave."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {name: part.reshape(w.shape) for (name, w), part in
                        zip(self.weights.items(), np.split(row, ends[:-1]))}

    def _read(self, lanes: Lanes, window: slice, state: np.ndarray, keep: list | None = None):
        """States before each step of a window, and the one after it; ``keep`` takes the gates,
        the new states and what was recalled for them."""
        h, turn = self.hidden, self.weights["turn"].T.copy()
        gates = self.weights["read"][lanes.symbols[window]].transpose(0, 2, 1).copy()
        # A gate is (1 + tanh(x / 2)) / 2.
        turn[:2 * h] *= 0.5
        gates[:, :2 * h] *= 0.5
        before, state = np.empty((len(gates), h, len(state)), np.float32), state.T
        turned = np.empty(gates.shape if keep is not None else (1, *gates.shape[1:]), np.float32)
        for step, carries in enumerate(lanes.carries[window]):
            state = np.multiply(state, carries, out=before[step])
            recalled = np.matmul(turn, state, out=turned[step % len(turned)])
            both, new = gates[step, :2 * h], gates[step, 2 * h:]
            both += recalled[:2 * h]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            new += both[h:] * recalled[2 * h:]
            np.tanh(new, out=new)
            state = state - new
            state *= both[:h]
            state += new
        if keep is not None:
            keep += [gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:], turned[:, 2 * h:]]
        return before.transpose(0, 2, 1), state.T

    def _outputs(self, states: np.ndarray, symbols: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Log probability of each symbol after its state; ``slopes`` takes the gradients of the loss."""
        w, order = self.weights, np.argsort(self.of_class[symbols], kind="stable")
        states, symbols = states[order], symbols[order]
        classes = self.of_class[symbols]
        found, p = _log_softmax_at(w["classes"].T @ states.T + w["class_bias"][:, None], classes, slopes is not None)
        if slopes is not None:
            back = p.T @ w["classes"].T
            slopes |= {"classes": (p @ states).T, "class_bias": p.sum(axis=1),
                       "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
        ends = np.searchsorted(classes, np.arange(len(w["members"]) + 1)).tolist()
        for c, (start, end) in enumerate(zip(ends, ends[1:])):
            if start == end:
                continue
            near, member = states[start:end], symbols[start:end] - c * MEMBERS
            inner, p = _log_softmax_at(w["members"][c].T @ near.T + w["member_bias"][c][:, None], member, slopes is not None)
            found[start:end] += inner
            if slopes is not None:
                slopes["members"][c], slopes["member_bias"][c] = (p @ near).T, p.sum(axis=1)
                back[start:end] += p.T @ w["members"][c].T
        placed = np.empty_like(found)
        placed[order] = found
        if slopes is not None:
            slopes["states"] = np.empty_like(back)
            slopes["states"][order] = back
        return placed

    def log_probabilities(self, sequences: list[np.ndarray], lanes: int = 256, places: int = 16_384) -> np.ndarray:
        """Natural log of the probability of each whole sequence, in windows of ``places`` symbols."""
        total = np.zeros(len(sequences))
        dealt = Lanes.of(sequences, lanes)
        window = max(1, places // dealt.symbols.shape[1])
        state = np.zeros((dealt.symbols.shape[1], self.hidden), np.float32)
        for start in range(0, len(dealt.symbols), window):
            part = slice(start, start + window)
            before, state = self._read(dealt, part, state)
            used = dealt.sequence[part] >= 0
            found = self._outputs(before[used], dealt.symbols[part][used])
            total += np.bincount(dealt.sequence[part][used], found, len(sequences))
        return total

    def fit(self, sequences: list[np.ndarray], lanes: int = 48, window: int = 24) -> None:
        """One pass of truncated backpropagation: errors flow back within a window, states go on."""
        dealt = Lanes.of(sequences, lanes)
        state = np.zeros((dealt.symbols.shape[1], self.hidden), np.float32)
        for start in range(0, len(dealt.symbols), window):
            slopes, state = self.slopes(dealt, slice(start, start + window), state)
            self._learn(slopes)

    def slopes(self, dealt: Lanes, part: slice, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the loss of one window, and the state after it."""
        h, turn, kept, slopes = self.hidden, self.weights["turn"], [], {}
        before, state = self._read(dealt, part, state, kept)
        used = dealt.sequence[part] >= 0
        self._outputs(before[used], dealt.symbols[part][used], slopes)
        out = np.zeros((*used.shape, h), np.float32)
        out[used] = slopes.pop("states")
        out = np.ascontiguousarray(out.transpose(0, 2, 1))
        back, before = np.zeros(state.T.shape, np.float32), before.transpose(0, 2, 1)
        # Errors of the new state, of both gates and of what was recalled, for the lanes of one step at
        # a time, which stay in the processor's cache.
        errors, spare = np.empty((len(before), 4 * h, len(state)), np.float32), np.empty_like(back)
        slopes["turn"] = np.zeros_like(turn)
        for step in range(len(before) - 1, -1, -1):
            held, reset, new, recalled = (k[step] for k in kept)
            of_new, of_held, of_reset, of_recalled = errors[step].reshape(4, h, -1)
            kept_back = back * held
            np.subtract(before[step], new, out=of_held)
            np.subtract(1, held, out=spare)
            of_held *= kept_back
            of_held *= spare
            spare *= back
            np.multiply(new, new, out=of_new)
            np.subtract(1, of_new, out=of_new)
            of_new *= spare
            np.multiply(of_new, reset, out=of_recalled)
            np.subtract(1, reset, out=of_reset)
            of_reset *= of_recalled
            of_reset *= recalled
            slopes["turn"] += before[step] @ errors[step, h:].T
            back = turn @ errors[step, h:]
            back += kept_back
            back += out[step]
            back *= dealt.carries[part][step]
        symbols = dealt.symbols[part].ravel().astype(self.of_class.dtype)
        order = np.argsort(symbols, kind="stable")
        rows, starts = np.unique(symbols[order], return_index=True)
        sums = np.add.reduceat(errors[:, :3 * h].transpose(0, 2, 1).reshape(-1, 3 * h)[order], starts)
        slopes["read"] = rows, np.roll(sums, -h, axis=1)
        return slopes, state

    def _learn(self, slopes: dict) -> None:
        """A step against each gradient, shorter where many were large before."""
        for name, slope in slopes.items():
            rows, slope = slope if isinstance(slope, tuple) else (slice(None), slope)
            squares = self.squares.setdefault(name, np.zeros_like(self.weights[name]))
            squares[rows] += slope * slope
            self.weights[name][rows] -= self.rate * slope / (np.sqrt(squares[rows]) + 1e-6)
