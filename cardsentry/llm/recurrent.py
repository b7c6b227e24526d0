"""A gated recurrent language model in numpy with a class-factored softmax.

Symbols are the most frequent words and, for all others, a class by their last letters. A word's probability is that
of its class given the text so far, times that of the word within its class: a second small softmax for frequent
words, the share of the word's count for the others, which the caller adds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
#: Frequent words: so many classes of so many words. Other words fall into ``ENDINGS`` classes.
GROUPS, GROUP = 16, 64
FREQUENT, ENDINGS = GROUPS * GROUP, 48
CLASSES, SYMBOLS = GROUPS + ENDINGS, FREQUENT + ENDINGS
#: Texts that are read side by side, and steps after which gradients are cut.
LANES, SCORED_LANES, STEPS = 256, 1024, 24
RATE, CLIP = 0.004, 1.0
#: The symbol that ends a text, and that the next one starts from.
END = 0


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts (each ends with ``END``) one after another in lanes of similar length.

    Returns the symbols and the texts' numbers, both (steps, lanes), with -1 where a lane is over; long lanes come first.
    """
    sizes = [len(t) for t in texts]
    n = max(1, min(most, len(texts), 2 * sum(sizes) // max(sizes)))  # else a long text would make all lanes long
    free = [(0, lane) for lane in range(n)]
    content: list[list[int]] = [[] for _ in range(n)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = heapq.heappop(free)
        content[lane].append(i)
        heapq.heappush(free, (length + len(texts[i]), lane))
    free.sort(reverse=True)
    depth, content = free[0][0], [content[lane] for _, lane in free]
    symbols, owner = np.full((depth, n), -1, np.int16), np.full((depth, n), -1, np.int32)
    for lane, numbers in enumerate(content):
        if numbers:
            joined = np.concatenate([texts[i] for i in numbers])
            symbols[:len(joined), lane] = joined
            owner[:len(joined), lane] = np.repeat(numbers, [len(texts[i]) for i in numbers])
    return symbols, owner


class Network:
    """The weights in one flat array, so that networks can be averaged and shipped as they are."""

    SHAPES = {"input_gate": (SYMBOLS, HIDDEN), "input": (SYMBOLS, HIDDEN), "gate": (HIDDEN, HIDDEN), "state": (HIDDEN, HIDDEN),
              "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "words": (GROUPS, HIDDEN, GROUP), "word_bias": (GROUPS, GROUP)}
    SIZE = sum(int(np.prod(s)) for s in SHAPES.values())

    def __init__(self, flat: np.ndarray):
        self.flat = np.ascontiguousarray(flat, np.float32)
        self.part = self._views(self.flat)

    @classmethod
    def _views(cls, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in cls.SHAPES.items():
            n = int(np.prod(shape))
            views[name] = flat[at:at + n].reshape(shape)
            at += n
        return views

    @classmethod
    def from_shares(cls, words: np.ndarray, endings: np.ndarray) -> "Network":
        """Start from word frequencies: ``words`` has the share of each frequent word, ``endings`` of each other class."""
        draw = np.random.default_rng(1)
        net = cls(draw.normal(0, 0.08, cls.SIZE))
        shares = words.reshape(GROUPS, GROUP)
        total = shares.sum(1)
        net.part["class_bias"][:] = np.log(np.maximum(np.concatenate([total, endings]), 1e-30))
        net.part["word_bias"][:] = np.log(np.maximum(shares / np.maximum(total, 1e-30)[:, None], 1e-30))
        net.part["classes"][:] *= 0.1
        net.part["words"][:] *= 0.1
        return net

    def _read(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run over symbols ``x`` (steps, lanes) from state ``h``; a text's end resets the state.

        One gate both fades the state and lets the new value in. Returns, by step, the states before and after it, the
        gate and the new value.
        """
        w = self.part
        gate, new = -w["input_gate"][x], w["input"][x]
        before, after = np.empty_like(gate), np.empty_like(gate)
        ends = (x == END).any(1)
        for t in range(len(x)):
            before[t] = h
            if ends[t]:
                before[t][x[t] == END] = 0
            h, f, n = before[t], gate[t], new[t]
            f -= h @ w["gate"]
            np.exp(f, out=f)
            f += 1
            np.reciprocal(f, out=f)
            n += (f * h) @ w["state"]
            np.tanh(n, out=n)
            np.subtract(n, h, out=after[t])
            after[t] *= f
            after[t] += h
            h = after[t]
        return before, after, gate, new

    def _predict(self, h: np.ndarray, y: np.ndarray, grad: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probabilities of symbols ``y`` after states ``h``; with ``grad``, also the gradient for ``h``."""
        w = self.part
        order = np.argsort(y, kind="stable")
        h, y = h[order], y[order]
        kind = np.where(y < FREQUENT, y // GROUP, y - FREQUENT + GROUPS)
        found, back = softmax(h, w["classes"], w["class_bias"], kind, grad and (grad["classes"], grad["class_bias"]))
        edges = np.searchsorted(kind, np.arange(GROUPS + 1)).tolist()
        for g in range(GROUPS):
            a, b = edges[g:g + 2]
            if a < b:
                inner, d = softmax(h[a:b], w["words"][g], w["word_bias"][g], y[a:b] - g * GROUP,
                                   grad and (grad["words"][g], grad["word_bias"][g]))
                found[a:b] += inner
                if grad:
                    back[a:b] += d
        out = np.empty_like(found)
        out[order] = found
        if grad:
            ordered, back = back, np.empty_like(back)
            back[order] = ordered
        return out, back

    @staticmethod
    def _windows(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Symbols to read and to predict, ``STEPS`` at a time and without the lanes that are over."""
        before = np.vstack([np.full((1, symbols.shape[1]), END, symbols.dtype), symbols[:-1]])
        before[before < 0] = END
        for t in range(0, len(symbols), STEPS):
            lanes = np.count_nonzero(symbols[t] >= 0)
            yield t, before[t:t + STEPS, :lanes], symbols[t:t + STEPS, :lanes]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log probability of each whole text; the state goes on from window to window."""
        if not texts:
            return np.zeros(0)
        symbols, owner = lanes(texts, SCORED_LANES)
        h, total = np.zeros((symbols.shape[1], HIDDEN), np.float32), np.zeros(len(texts))
        for t, x, y in self._windows(symbols):
            _, after, _, _ = self._read(x, h[:x.shape[1]])
            h, use = after[-1], y >= 0
            found, _ = self._predict(after[use], y[use])
            total += np.bincount(owner[t:t + STEPS, :x.shape[1]][use], found, len(texts))
        return total

    def train(self, texts: list[np.ndarray], memory: dict) -> None:
        """One pass of truncated backpropagation with Adam; ``memory`` keeps the optimiser's averages between calls."""
        if not texts:
            return
        few = sum(map(len, texts)) // (100 * STEPS)  # short input takes narrower windows, for a hundred steps at least
        symbols, _ = lanes(texts, max(8, min(LANES, few)))
        h, w = np.zeros((symbols.shape[1], HIDDEN), np.float32), self.part
        first = memory.setdefault("first", np.zeros(self.SIZE, np.float32))
        second = memory.setdefault("second", np.zeros(self.SIZE, np.float32))
        flat = np.empty(self.SIZE, np.float32)
        grad = self._views(flat)
        for _, x, y in self._windows(symbols):
            flat[:] = 0
            before, after, gate, new = self._read(x, h[:x.shape[1]])
            h, use = after[-1], y >= 0
            back = np.zeros_like(after)
            back[use] = self._predict(after[use], y[use], grad)[1]
            d_gate, d_new, flow = np.empty_like(after), np.empty_like(after), np.zeros_like(h)
            slope, rise = gate * (1 - new * new), (new - before) * gate * (1 - gate)
            fade, faded = 1 - gate, before * gate * (1 - gate)
            for t in range(len(x) - 1, -1, -1):
                flow += back[t]
                np.multiply(flow, slope[t], out=d_new[t])
                through = d_new[t] @ w["state"].T
                np.multiply(flow, rise[t], out=d_gate[t])
                d_gate[t] += through * faded[t]
                flow *= fade[t]
                flow += through * gate[t]
                flow += d_gate[t] @ w["gate"].T
                flow[x[t] == END] = 0
            d_gate, d_new, before = (v.reshape(-1, HIDDEN) for v in (d_gate, d_new, before))
            grad["gate"] += before.T @ d_gate
            grad["state"] += (gate.reshape(-1, HIDDEN) * before).T @ d_new
            order = np.argsort(x, axis=None, kind="stable")
            seen, starts = np.unique(x.ravel()[order], return_index=True)
            grad["input_gate"][seen] = np.add.reduceat(d_gate[order], starts)
            grad["input"][seen] = np.add.reduceat(d_new[order], starts)
            flat /= max(1, int(use.sum()))
            flat *= min(1.0, CLIP / (float(np.sqrt(flat @ flat)) + 1e-12))
            memory["steps"] = k = memory.get("steps", 0) + 1
            first += 0.1 * (flat - first)
            second += 0.01 * (flat * flat - second)
            self.flat -= RATE * (first / (1 - 0.9 ** k)) / (np.sqrt(second / (1 - 0.99 ** k)) + 1e-8)


def softmax(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, y: np.ndarray,
            grad: tuple | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probabilities of ``y`` and, with ``grad`` (for weights and bias), the gradient for ``h``."""
    x = h @ weights
    x += bias
    row = np.arange(len(y))
    found = x[row, y]
    np.minimum(x, 80, out=x)
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], np.float32)
    found = np.minimum(found, 80) - np.log(total)
    if not grad:
        return found, None
    x /= total[:, None]
    x[row, y] -= 1
    grad[0][...] += h.T @ x
    grad[1][...] += x.sum(0)
    return found, x @ weights.T
