"""A gated recurrent language model in numpy with a class-factored softmax.

Words are numbers: the first CLASSES * CLASS_WORDS are listed words, CLASS_WORDS to a class;
the rest stand for classes of unlisted words by their ending. A word's probability is that of
its class given the words before, times, for a listed word, its share within the class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CLASSES = 32
CLASS_WORDS = 32
LISTED = CLASSES * CLASS_WORDS
ENDINGS = 64
HIDDEN = 32
WINDOW = 1 << 13  # tokens scored at once
LANES = 1024  # documents read side by side
BLOCK = 256  # rows multiplied at once: they stay in a core's cache, where small products are fastest


@dataclass
class Network:
    """``read``: what each word adds to the two gates and the new state; ``keep``: what the state
    adds; ``group`` and ``word``: the output weights of classes and of words in their classes,
    biases last."""

    read: np.ndarray
    keep: np.ndarray
    group: np.ndarray
    word: np.ndarray

    @classmethod
    def shapes(cls) -> list[tuple[int, ...]]:
        return [(3, LISTED + ENDINGS, HIDDEN), (3, HIDDEN, HIDDEN), (HIDDEN + 1, CLASSES + ENDINGS), (CLASSES, HIDDEN + 1, CLASS_WORDS)]

    @classmethod
    def unpack(cls, values: np.ndarray) -> Network:
        cuts = np.cumsum([int(np.prod(shape)) for shape in cls.shapes()])[:-1]
        return cls(*(part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(values, cuts), cls.shapes())))

    def parts(self) -> list[np.ndarray]:
        return [self.read, self.keep, self.group, self.word]

    def pack(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])


def new_network(counts: np.ndarray, seed: int = 7) -> Network:
    """A network that gives every word its share of ``counts`` whatever comes before."""
    rng = np.random.default_rng(seed)
    read, keep = (rng.normal(0, 0.1, (n, 3, HIDDEN)).swapaxes(0, 1).astype(np.float32, order="C") for n in (LISTED + ENDINGS, HIDDEN))
    group, word = (rng.normal(0, 0.1, shape).astype(np.float32) for shape in Network.shapes()[2:])
    counts = counts / max(1, counts.sum()) + 1e-9
    listed = counts[:LISTED].reshape(CLASSES, CLASS_WORDS)
    group[:-1], word[:, :-1] = 0, 0
    group[-1] = np.log(np.concatenate([listed.sum(axis=1), counts[LISTED:]]))
    word[:, -1] = np.log(listed / listed.sum(axis=1, keepdims=True))
    return Network(read, keep, group, word)


def _gates(net: Network, state: np.ndarray, words: np.ndarray):
    """The gates that keep and reset the state, what it adds to the new one past the reset gate,
    and the new one."""
    own, kept = net.read.take(words, axis=1), state @ net.keep
    both, fresh, past = own[:2], own[2], kept[2]
    both += kept[:2]
    both *= 0.5
    np.tanh(both, out=both)
    both *= 0.5
    both += 0.5
    past *= both[1]
    fresh += past
    return both[0], both[1], past, np.tanh(fresh, out=fresh)


def _advance(stay: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> np.ndarray:
    after = state - fresh
    after *= stay
    after += fresh
    return after


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of the chosen place of each row, and the inverse of each row's sum of
    exponentials, which replace ``logits`` (values stay far below the limit)."""
    picked = logits[np.arange(len(chosen)), chosen]
    if logits.size and logits.max() > 80:
        np.minimum(logits, 80, out=logits)
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    return picked - np.log(total), 1 / total


def _misses(grown: np.ndarray, inverse: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The loss's gradients of the logits: each share, less one at the chosen place."""
    grown *= inverse[:, None]
    grown[np.arange(len(chosen)), chosen] -= 1
    return grown


def _sorted(words: np.ndarray) -> np.ndarray:
    """The order of word numbers; they fit 16 bits, which sort fastest."""
    return np.argsort(words.astype(np.int16), kind="stable")


def _blocks(cuts: np.ndarray) -> list[tuple[int, slice]]:
    """Each class, whose rows end where the next one's start, with its rows in blocks."""
    return [(i, slice(at, min(at + BLOCK, b))) for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) for at in range(a, b, BLOCK)]


def _output(net: Network, states: np.ndarray, words: np.ndarray, grads: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """The natural log-probability of each word given the state before it; with ``grads``, also
    adds the loss's gradients there and returns those of the states."""
    groups = np.where(words < LISTED, words // CLASS_WORDS, words - LISTED + CLASSES)
    biased = np.ones((len(states), HIDDEN + 1), states.dtype)
    biased[:, :-1] = states
    found, back = np.empty(len(states), states.dtype), np.empty_like(states) if grads else None
    back_group = np.ascontiguousarray(net.group[:-1].T)
    for at in range(0, len(states), BLOCK):
        own = slice(at, at + BLOCK)
        logits = biased[own] @ net.group
        found[own], inverse = _softmax(logits, groups[own])
        if grads:
            misses = _misses(logits, inverse, groups[own])
            np.matmul(misses, back_group, out=back[own])
            grads.group += biased[own].T @ misses
    # Listed words in the order of their classes, so that a class is one slice.
    order = _sorted(words)
    cuts = np.searchsorted(words[order], np.arange(0, LISTED + 1, CLASS_WORDS))
    order = order[:cuts[-1]]
    classes = _blocks(cuts)
    held, places = biased.take(order, axis=0), words[order] % CLASS_WORDS
    logits = np.empty((len(order), CLASS_WORDS), held.dtype)
    for i, own in classes:
        np.matmul(held[own], net.word[i], out=logits[own])
    logs, inverse = _softmax(logits, places)
    found[order] += logs
    if grads:
        misses, added = _misses(logits, inverse, places), np.empty((len(order), HIDDEN), held.dtype)
        for i, own in classes:
            np.matmul(misses[own], net.word[i, :-1].T, out=added[own])
            grads.word[i] += held[own].T @ misses[own]
        back[order] += added
    return found, back


def score_documents(net: Network, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The natural log-probability of each whole document: ``words`` holds them one after another,
    the state starts anew with each document and is carried from window to window."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(sizes))
    for first in range(0, len(order), LANES):
        docs = order[first:first + LANES]
        longest, at = int(sizes[docs[0]]), 0
        state = np.zeros((len(docs), HIDDEN), np.float32)
        while at < longest:
            states, seen, lanes, ready = [], [], [], 0
            while at < longest and ready < WINDOW:
                n = int(np.searchsorted(-sizes[docs], -at))
                state = state[:n]
                now = words[offsets[docs[:n]] + at]
                states.append(state)
                seen.append(now)
                lanes.append(docs[:n])
                stay, _, _, fresh = _gates(net, state, now)
                state = _advance(stay, fresh, state)
                ready, at = ready + n, at + 1
            found, _ = _output(net, np.concatenate(states), np.concatenate(seen))
            out += np.bincount(np.concatenate(lanes), found, len(out))
    return out


def _add_by_word(sums: np.ndarray, rows: np.ndarray, words: np.ndarray) -> None:
    """Add each row to its word's sum: words next to each other share one product with their marks."""
    order = _sorted(words)
    rows, words = rows.take(order, axis=1), words[order]
    marks = np.zeros((len(words), CLASS_WORDS), rows.dtype)
    marks[np.arange(len(words)), words % CLASS_WORDS] = 1
    cuts = np.searchsorted(words, np.arange(0, sums.shape[1] + 1, CLASS_WORDS))
    for i, own in _blocks(cuts):
        sums[:, i * CLASS_WORDS:(i + 1) * CLASS_WORDS] += marks[own].T @ rows[:, own]


def _gradients(net: Network, state: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, Network, float]:
    """Gradients over one window (steps x lanes), as far back as the window reaches."""
    grads = Network(*(np.zeros_like(part) for part in net.parts()))
    before, gates = np.empty((*words.shape, HIDDEN), state.dtype), []
    cut = starts.any(axis=1)
    for t, now in enumerate(words):
        before[t] = state
        if cut[t]:
            before[t, starts[t]] = 0
        gates.append(_gates(net, before[t], now))
        state = _advance(gates[t][0], gates[t][3], before[t])
    flat = words.ravel()
    found, back = _output(net, before.reshape(-1, HIDDEN), flat, grads)
    back = back.reshape(before.shape)
    through = np.empty((3, *before.shape), state.dtype)
    flow, back_through = np.zeros_like(state), np.ascontiguousarray(net.keep.swapaxes(1, 2))
    for t in range(len(words) - 1, -1, -1):
        stay, reset, past, fresh = gates[t]
        to_stay, to_reset, to_fresh = own = through[:, t]
        moved = flow * stay
        new = flow - moved
        np.subtract(before[t], fresh, out=to_stay)
        to_stay *= stay
        to_stay *= new
        fresh *= fresh
        fresh *= new
        new -= fresh
        np.multiply(new, reset, out=to_fresh)
        np.subtract(1, reset, out=to_reset)
        to_reset *= past
        to_reset *= new
        grads.keep += before[t].T @ own
        flow = moved
        flow += back[t]
        for part in own @ back_through:
            flow += part
        if cut[t]:
            flow[starts[t]] = 0
        to_fresh[:] = new  # words reach the new state past the reset gate
    _add_by_word(grads.read, through.reshape(3, -1, HIDDEN), flat)
    return state, grads, -float(found.sum())


class Trainer:
    """Truncated backpropagation with Adam steps over texts that come batch by batch."""

    def __init__(self, net: Network, lanes: int = 256, steps: int = 16, rate: float = 0.02):
        self.net, self.lanes, self.steps, self.rate = net, lanes, steps, rate
        self.means = [np.zeros_like(part) for part in net.parts()]
        self.squares = [np.zeros_like(part) for part in net.parts()]
        self.updates = self.tokens = 0

    def learn(self, words: np.ndarray, offsets: np.ndarray) -> None:
        """Read documents that follow each other in ``words``, cut into lanes of equal length;
        short input makes fewer lanes, so that it still gives some 30 steps."""
        starts = np.zeros(len(words), bool)
        starts[offsets[:-1]] = True
        lanes = max(1, min(self.lanes, len(words) // (30 * self.steps)))
        length = len(words) // lanes
        words, starts = (x[:lanes * length].reshape(lanes, length).T for x in (words, starts))
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, self.steps):
            state, grads, _ = _gradients(self.net, state, words[at:at + self.steps], starts[at:at + self.steps])
            self._update(grads, words[at:at + self.steps].size)

    def _update(self, grads: Network, tokens: int) -> None:
        self.updates += 1
        self.tokens += tokens
        step = self.rate * math.sqrt(1 - 0.999 ** self.updates) / (1 - 0.9 ** self.updates)
        for values in zip(self.net.parts(), grads.parts(), self.means, self.squares):
            flat = [x.reshape(-1) for x in values]
            for at in range(0, len(flat[0]), 1 << 14):  # few enough to stay in a core's cache
                part, grad, mean, square = (x[at:at + (1 << 14)] for x in flat)
                grad /= tokens
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                root = np.sqrt(square)
                root += 1e-8
                part -= step * np.divide(mean, root, out=root)
