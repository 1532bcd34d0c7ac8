"""A small gated recurrent network over word numbers, in numpy.

Words are numbered by falling frequency. The output is factored: a softmax over the most
frequent words and over classes of the others, then yes-or-no choices that halve the class's
range of numbers until one word is left. So a word costs the logarithm of the vocabulary,
and a training step changes only what its words touch. The number after the last word's
stands for every rarer word and is a class of its own; it is also the input before a
text's first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 24
#: Steps that errors are carried back; the state itself runs on through the text.
WINDOW = 32
#: Texts that are scored side by side.
TOGETHER = 1024
#: Words whose states are known before their chances are computed, many at a time even when few texts are left.
WAITING = 1 << 15
#: The first ``2**DIRECT`` words are outputs by themselves; each later doubling of the numbers has two classes.
DIRECT = 5
#: Rows of the softmax at a time, so that they stay in the processor's cache.
ROWS = 2048
#: Largest weight from the state to a class, which keeps its exponential finite.
LIMIT = np.float32(2.5)
#: Runs of up to so many rows are summed side by side.
SHORT = 4
#: Rows of single words are seen now and then, so they take larger steps.
WORD_RATE = 4

#: A class's first halvings, whose choices so many words share that all of them are computed at once.
SHARED = 6


def _shared_choices() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The way to each part of a range halved ``SHARED`` times.

    Returns the middles on the way, the sides taken there (1 above, -1 below), and the side for every middle, 0 off the way.
    """
    part, level = np.arange(1 << SHARED)[:, None], np.arange(SHARED)
    middle, side = (part >> level | 1) << level, (part >> level & 1) * np.float32(2) - 1
    sides = np.zeros((len(part), len(part)), np.float32)
    np.put_along_axis(sides, middle, side, 1)
    return middle, side, sides


MIDDLE, SIDE, SIDES = _shared_choices()

Weights = dict[str, np.ndarray]
HALF, ONE = np.float32(0.5), np.float32(1)


def classes(words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's class, and how many bits of its number tell it from the others there. Both ascend."""
    number = np.arange(words)
    octave = np.frexp(np.maximum(number, 1))[1].astype(np.int64) - 1
    bits = np.where(octave >= DIRECT, octave - 1, 0)
    first = number >> bits << bits
    return np.cumsum(np.diff(first, prepend=0) > 0), bits


def start_weights(counts: np.ndarray, rare: float, seed: int = 0) -> Weights:
    """Weights that give each word its share of ``counts`` and rarer ones ``rare``, whatever came before."""
    rng = np.random.default_rng(seed)
    room = 1 << len(counts).bit_length()
    share = np.append(np.bincount(classes(len(counts))[0], counts), rare)
    out = {
        "input": rng.normal(0, 0.3, (len(counts) + 1, HIDDEN)),
        "gates": rng.normal(0, HIDDEN**-0.5, (3 * HIDDEN, HIDDEN)),
        "gates_base": np.zeros((3 * HIDDEN, 1)),
        "state": rng.normal(0, 0.2, (3 * HIDDEN, HIDDEN)),
        # The last column of these two is added whatever the state is.
        "class": np.zeros((len(share), HIDDEN + 1)),
        "halves": np.zeros((room, HIDDEN + 1)),
    }
    out["gates_base"][:HIDDEN] -= 1.5  # a slow update keeps what kind of text this is
    out["class"][:, HIDDEN] = np.log(share / share.sum())
    upto = np.zeros(room + 1)
    upto[1 : len(counts) + 1] = np.cumsum(counts)
    upto[len(counts) + 1 :] = upto[len(counts)]
    for half in 1 << np.arange(room.bit_length() - 1):
        middle = np.arange(half, room, 2 * half)
        lower, upper = upto[middle] - upto[middle - half], upto[middle + half] - upto[middle]
        out["halves"][middle, HIDDEN] = np.log((upper + 1e-3) / (lower + 1e-3))
    return {k: v.astype(np.float32) for k, v in out.items()}


def _classes_of(w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`classes`, with the number of rarer words."""
    kind, bits = classes(len(w["input"]) - 1)
    return np.append(kind, len(w["class"]) - 1), np.append(bits, 0)


def _order(word: np.ndarray, numbers: int) -> np.ndarray:
    return np.argsort(word.astype(np.uint16) if numbers <= 1 << 16 else word, kind="stable")


def _step(w: Weights, gates: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next state (a column per text) and what the new value kept; ``gates`` has the input's part and is filled."""
    kept = w["state"] @ state
    both, new = gates[: 2 * HIDDEN], gates[2 * HIDDEN :]
    both += kept[: 2 * HIDDEN]
    both *= HALF
    np.tanh(both, out=both)
    both *= HALF
    both += HALF
    new += both[HIDDEN:] * kept[2 * HIDDEN :]
    np.tanh(new, out=new)
    after = new - state
    after *= both[:HIDDEN]
    after += state
    return after, kept[2 * HIDDEN :]


def _halvings(word: np.ndarray, bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The choices that lead to sorted words: per bit their positions, the middle of the range and whether they lie above.

    No two ranges have the same middle, so its number names the choice.
    """
    for bit in range(int(bits[word[-1]]) if len(word) else 0):
        at = slice(int(np.searchsorted(word, np.searchsorted(bits, bit, "right"))), None)
        part = word[at] >> bit
        yield at, (part | 1) << bit, part & 1


def _first_halvings(word: np.ndarray, kinds: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The first ``SHARED`` halvings of each class that sorted words are in: their positions, all its middles and the part that each word leads to."""
    kind, bits = kinds
    of_word = kind[word]
    begin = np.flatnonzero(np.diff(of_word, prepend=-1))
    for at, end in zip(begin.tolist(), np.append(begin[1:], len(word)).tolist(), strict=True):
        size = int(bits[word[at]])
        if size:
            low, first = max(size - SHARED, 0), int(word[at]) >> size << size
            yield slice(at, end), slice(first, first + (1 << size), 1 << low), (word[at:end] - first) >> low


def log_chances(w: Weights, kinds: tuple[np.ndarray, np.ndarray], states: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability after its state (a row, ending in 1); words are sorted."""
    (kind, bits), out, every = kinds, np.empty(len(word), np.float32), np.ones(len(w["class"]), np.float32)
    for first in range(0, len(word), ROWS):
        at = slice(first, first + ROWS)
        odds = states[at] @ w["class"].T
        np.exp(odds, out=odds)
        out[at] = np.log(odds[np.arange(len(odds)), kind[word[at]]] / (odds @ every))
    known = int(np.searchsorted(word, len(bits) - 1))
    for at, middles, part in _first_halvings(word[:known], kinds):
        odds = states[at] @ w["halves"][middles].T
        levels = odds.shape[1].bit_length() - 1
        x = odds.ravel().take(MIDDLE[:, :levels].take(part, axis=0) + np.arange(0, odds.size, odds.shape[1])[:, None])
        x *= -SIDE[:, :levels].take(part, axis=0)
        np.exp(np.minimum(x, np.float32(80), out=x), out=x)
        out[at] -= np.log1p(x, out=x) @ np.ones(levels, np.float32)
    for at, middle, upper in _halvings(word[:known], np.maximum(bits[:-1] - SHARED, 0)):
        x = np.einsum("ij,ij->i", states[:known][at], w["halves"].take(middle, axis=0))
        out[:known][at] -= np.log1p(np.exp(np.minimum(np.where(upper, -x, x), np.float32(80))))
    return out


def score_texts(w: Weights, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-likelihood of every whole text; text i has ``words[bounds[i]:bounds[i + 1]]``."""
    sizes, out, kinds = np.diff(bounds), np.zeros(len(bounds) - 1), _classes_of(w)
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), TOGETHER):
        texts = order[at : at + TOGETHER]
        size, first = sizes[texts], bounds[texts]
        shorter = -size
        state = np.zeros((HIDDEN, len(texts)), np.float32)
        before = np.full(len(texts), len(w["input"]) - 1)
        states, targets, owners, waiting = [], [], [], 0
        for t in range(int(size[0])):
            alive = int(np.searchsorted(shorter, -t))
            gates = w["gates"] @ w["input"].take(before[:alive], axis=0).T
            gates += w["gates_base"]
            state = _step(w, gates, state[:, :alive])[0]
            before = words[first[:alive] + t]
            states.append(state)
            targets.append(before)
            owners.append(texts[:alive])
            waiting += alive
            if waiting < WAITING and t + 1 < size[0]:
                continue
            target = np.concatenate(targets)
            by_word = _order(target, len(w["input"]))
            rows = np.ones((len(target), HIDDEN + 1), np.float32)
            rows[:, :HIDDEN] = np.concatenate(states, axis=1).T
            chances = log_chances(w, kinds, rows.take(by_word, axis=0), target[by_word])
            out += np.bincount(np.concatenate(owners)[by_word], chances, len(out))
            states, targets, owners, waiting = [], [], [], 0
    return out


def _sum_runs(g: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs of rows that begin at ``first``. Most runs are short, and a call per run would cost more than its rows."""
    size = np.diff(first, append=len(g))
    out = g.take(first, axis=0)
    for row in range(1, SHORT):
        more = np.flatnonzero((size > row) & (size <= SHORT))
        out[more] += g.take(first[more] + row, axis=0)
    long = np.flatnonzero(size > SHORT)
    if len(long):
        begins = np.cumsum(size[long]) - size[long]
        out[long] = np.add.reduceat(g.compress(np.repeat(size > SHORT, size), axis=0), begins, axis=0)
    return out


class _Steps:
    """Weights that follow their gradients, each by a step that fits the size of its gradients so far."""

    def __init__(self, w: Weights, rate: float):
        self.w, self.rate, self.count = {k: v.copy() for k, v in w.items()}, rate, 0
        self.mean = {k: np.zeros_like(w[k]) for k in ("gates", "gates_base", "state", "class")}
        self.square = {k: np.zeros_like(v) if k in self.mean else np.zeros(len(v), np.float32) for k, v in w.items()}

    def begin(self) -> None:
        self.count += 1
        self.unbiased = np.float32(1 / (1 - 0.99**self.count))

    def follow(self, name: str, g: np.ndarray) -> None:
        """Adam, for weights that every word touches."""
        m, s = self.mean[name], self.square[name]
        m += np.float32(0.1) * (g - m)
        s += np.float32(0.01) * (g * g - s)
        self.w[name] -= np.float32(self.rate / (1 - 0.9**self.count)) * m / (np.sqrt(s * self.unbiased) + np.float32(1e-6))

    def follow_rows(self, name: str, g: np.ndarray, key: np.ndarray) -> None:
        """The same for the rows ``key`` (sorted, repeated), with one step size per row and no momentum."""
        first = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        g, rows = _sum_runs(g, first), key[first]
        s = self.square[name][rows] * np.float32(0.99) + np.einsum("ij,ij->i", g, g) * np.float32(0.01 / g.shape[1])
        self.square[name][rows] = s
        g *= (np.float32(WORD_RATE * self.rate) / (np.sqrt(s * self.unbiased) + np.float32(1e-6)))[:, None]
        self.w[name][rows] = self.w[name].take(rows, axis=0) - g

    def follow_some(self, name: str, g: np.ndarray, rows: slice) -> None:
        """The same for a range of rows, of which those without a gradient stay as they are."""
        size, s = np.einsum("ij,ij->i", g, g), self.square[name][rows]
        s += (size > 0) * (size * np.float32(0.01 / g.shape[1]) - s * np.float32(0.01))
        g *= (np.float32(WORD_RATE * self.rate) / (np.sqrt(s * self.unbiased) + np.float32(1e-6)))[:, None]
        self.w[name][rows] -= g


def _learn_words(steps: _Steps, kinds: tuple[np.ndarray, np.ndarray], states: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Fit the output to sorted words after their states; returns the mean loss's gradient for the states."""
    w, (kind, bits), count = steps.w, kinds, np.float32(len(word))
    back, of_class, every = np.empty_like(states), np.zeros_like(w["class"]), np.ones(len(w["class"]), np.float32)
    for first in range(0, len(word), ROWS):
        at = slice(first, first + ROWS)
        odds = states[at] @ w["class"].T
        np.exp(odds, out=odds)
        total = odds @ every
        odds[np.arange(len(odds)), kind[word[at]]] -= total
        odds *= (1 / (total * count))[:, None]
        of_class += odds.T @ states[at]
        np.matmul(odds, w["class"], out=back[at])
    steps.follow("class", of_class)
    np.clip(w["class"][:, :HIDDEN], -LIMIT, LIMIT, out=w["class"][:, :HIDDEN])
    known = int(np.searchsorted(word, len(bits) - 1))
    for at, middles, part in _first_halvings(word[:known], kinds):
        rows = w["halves"][middles]
        side = SIDES[: len(rows), : len(rows)].take(part, axis=0)
        wrong = states[at] @ (rows * HALF).T
        np.tanh(wrong, out=wrong)
        wrong *= side
        wrong -= ONE
        wrong *= side
        back[at] += wrong @ (rows * (HALF / count))
        steps.follow_some("halves", (wrong.T @ states[at]) * (HALF / count), middles)
    later = list(_halvings(word[:known], np.maximum(bits[:-1] - SHARED, 0)))
    if later:
        middle, upper = (np.concatenate([x[i] for x in later]) for i in (1, 2))
        rows, part = w["halves"].take(middle, axis=0), np.concatenate([states[:known][at] for at, _, _ in later])
        chance = np.tanh(np.einsum("ij,ij->i", part, rows) * HALF) * HALF + HALF
        wrong = ((chance - upper.astype(np.float32)) / count)[:, None]
        rows *= wrong
        part *= wrong
        end = 0
        for at, some, _ in later:
            back[:known][at] += rows[end : end + len(some)]
            end += len(some)
        steps.follow_rows("halves", part, middle)
    return back


def _learn_window(steps: _Steps, kinds: tuple, before: np.ndarray, word: np.ndarray, state: np.ndarray) -> np.ndarray:
    """One training step over (times, texts); words of -1 pad short texts. Returns the state after it."""
    w, (times, texts) = steps.w, word.shape
    steps.begin()
    seen, target = before.ravel(), word.ravel()
    given = w["input"].take(seen, axis=0)
    gates = np.empty((times, 3 * HIDDEN, texts), np.float32)
    states, kept = np.empty((times + 1, HIDDEN, texts), np.float32), np.empty((times, HIDDEN, texts), np.float32)
    states[0] = state
    for t in range(times):
        np.matmul(w["gates"], given[t * texts : (t + 1) * texts].T, out=gates[t])
        gates[t] += w["gates_base"]
        states[t + 1], kept[t] = _step(w, gates[t], states[t])
    order = _order(target, len(w["input"]))
    order = order[target[order] >= 0]
    rows = np.ones((times, texts, HIDDEN + 1), np.float32)
    rows[:, :, :HIDDEN] = states[1:].transpose(0, 2, 1)
    back = np.zeros((times * texts, HIDDEN + 1), np.float32)
    back[order] = _learn_words(steps, kinds, rows.reshape(-1, HIDDEN + 1).take(order, axis=0), target[order])
    back = back.reshape(times, texts, -1)
    later, of_input = np.zeros((HIDDEN, texts), np.float32), np.empty_like(given)
    of_state, of_gates, of_base = (np.zeros_like(w[k]) for k in ("state", "gates", "gates_base"))
    x, every = np.empty((3 * HIDDEN, texts), np.float32), np.ones((texts, 1), np.float32)
    of_update, of_reset, of_new = x[:HIDDEN], x[HIDDEN : 2 * HIDDEN], x[2 * HIDDEN :]
    for t in range(times - 1, -1, -1):
        update, reset, new = gates[t, :HIDDEN], gates[t, HIDDEN : 2 * HIDDEN], gates[t, 2 * HIDDEN :]
        later += back[t, :, :HIDDEN].T
        moved = later * update
        later -= moved
        np.subtract(new, states[t], out=of_update)
        of_update *= moved
        of_update *= ONE - update
        np.multiply(new, new, out=of_new)
        np.subtract(ONE, of_new, out=of_new)
        of_new *= moved
        np.multiply(of_new, kept[t], out=of_reset)
        of_reset *= reset
        of_reset *= ONE - reset
        now = slice(t * texts, (t + 1) * texts)
        np.matmul(x.T, w["gates"], out=of_input[now])
        of_gates += x @ given[now]
        of_base += x @ every
        of_new *= reset
        of_state += x @ states[t].T
        later += w["state"].T @ x
    steps.follow("gates", of_gates)
    steps.follow("gates_base", of_base)
    steps.follow("state", of_state)
    order = _order(seen, len(w["input"]))
    steps.follow_rows("input", of_input.take(order, axis=0), seen[order])
    return states[times]


def train(w: Weights, texts: np.ndarray, rate: float = 0.01, seed: int = 0) -> Weights:
    """One pass over rows of word numbers (-1 pads), by truncated backpropagation.

    A step changes only the words that occur in its window. Steps take more texts together
    when there are many.
    """
    together = min(512, max(32, len(texts) // 48))
    steps, kinds = _Steps(w, rate), _classes_of(w)
    order, rarer = np.random.default_rng(seed).permutation(len(texts)), len(w["input"]) - 1
    for at in range(0, len(order), together):
        some = texts[order[at : at + together]]
        sizes = (some >= 0).sum(1)
        longest = np.argsort(-sizes, kind="stable")
        word = np.ascontiguousarray(some[longest].T)
        before = np.vstack([np.full((1, word.shape[1]), rarer, word.dtype), np.where(word < 0, rarer, word)[:-1]])
        state = np.zeros((HIDDEN, word.shape[1]), np.float32)
        for begin in range(0, len(word), WINDOW):
            going = int((sizes > begin).sum())  # texts that ended before take no part
            if not going:
                break
            part = slice(begin, begin + WINDOW), slice(going)
            state = _learn_window(steps, kinds, before[part], word[part], state[:, :going])
    return steps.w
