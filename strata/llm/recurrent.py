"""A small recurrent text classifier in NumPy: training, and scoring of many windows at once.

Each word enters as the sum of what its own vector and the vectors of its character trigrams
contribute to the gates. A forward and a backward gated recurrent unit read a window, attention
pools their states, and a logistic unit gives the window's logit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .repeats import ragged
from .spans import slices, span_hashes, word_spans

WINDOW, STRIDE = 48, 40
HIDDEN, WORD_SIZE, CHAR_SIZE, CHAR_ROWS = 8, 8, 8, 4096
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Only ASCII letters, digits and characters beyond ASCII make up a word.
_BREAKS = ~((_BYTES > 127) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)))

Weights = dict[str, np.ndarray]


class Words(NamedTuple):
    """The words of some texts: distinct hashes, their trigrams, and each word's distinct one."""

    hashes: np.ndarray
    trigrams: np.ndarray     # rows of the character table, word after word
    trigram_at: np.ndarray   # where each distinct word's trigrams begin, and the end
    code: np.ndarray
    first: np.ndarray        # each text's first word, and the end


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _BREAKS)
    hashes = np.concatenate([np.zeros(0, np.uint64), *(
        span_hashes(data[offsets[i]:offsets[j]], starts[first[i]:first[j]] - offsets[i], ends[first[i]:first[j]] - offsets[i])
        for i, j in slices(offsets))])
    hashes, seen, code = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = starts[seen], (ends - starts)[seen]
    place = ragged(starts, lengths)
    begin, end = np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)
    padded = np.r_[data, np.uint8(0)].astype(np.int64)
    before, after = np.where(place > begin, padded[place - 1], 0), np.where(place + 1 < end, padded[place + 1], 0)
    rows = ((before * 257 + padded[place]) * 257 + after) * 40503 >> 4
    return Words(hashes, rows % CHAR_ROWS, np.r_[0, np.cumsum(lengths)], code.ravel(), first)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of overlapping windows that cover every word; an empty text has one."""
    n = np.diff(first)
    count = np.maximum(1, -(-(n - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(n)), count)
    return text, first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))


def start_weights(known: np.ndarray, hints: np.ndarray, seed: int) -> Weights:
    """Small random weights; each known word starts with its hint as its first feature."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(shape[0])).astype(np.float32)
    vectors = (0.05 * rng.standard_normal((len(known) + 1, WORD_SIZE))).astype(np.float32)
    vectors[-1] = 0  # all words that training did not know
    vectors[:-1, 0] = hints
    w = {"word": vectors, "char": 0.05 * rng.standard_normal((CHAR_ROWS, CHAR_SIZE)).astype(np.float32),
         "attend": draw(2 * HIDDEN, HIDDEN), "focus": draw(HIDDEN), "out": draw(2 * HIDDEN),
         "bias": np.zeros(1, np.float32)}
    for way in ("f", "b"):
        w |= {"in_" + way: 3 * draw(WORD_SIZE + CHAR_SIZE, 3 * HIDDEN), "re_" + way: 3 * draw(HIDDEN, 3 * HIDDEN),
              "bi_" + way: np.zeros(3 * HIDDEN, np.float32)}
    return w


def word_vectors(w: Weights, known: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(inputs, row in the word table) of each distinct word."""
    row = np.searchsorted(known, words.hashes)
    row[row == len(known)] = 0
    row = np.where(known[row] == words.hashes, row, len(known)) if len(known) else np.zeros(len(words.hashes), int)
    x = np.empty((len(row), WORD_SIZE + CHAR_SIZE), np.float32)
    x[:, :WORD_SIZE] = w["word"][row]
    if len(row):
        x[:, WORD_SIZE:] = np.add.reduceat(w["char"][words.trigrams], words.trigram_at[:-1])
        x[:, WORD_SIZE:] /= np.diff(words.trigram_at)[:, None]
    return x, row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(gates: np.ndarray, code: np.ndarray, mask: np.ndarray, again: np.ndarray, backward: bool, keep: bool):
    """One direction over windows: states by step, and what the gradient needs."""
    steps, many = code.shape
    h = np.zeros((many, HIDDEN), np.float32)
    states, saved = np.empty((steps, many, HIDDEN), np.float32), [None] * steps
    for t in range(steps - 1, -1, -1) if backward else range(steps):
        x, inner = gates[code[t]], h @ again
        zr = _sigmoid(x[:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * inner[:, 2 * HIDDEN:])
        z = 1 - mask[t] * (1 - z)  # beyond the text's end the state stays
        if keep:
            saved[t] = (h, z, r, n, inner[:, 2 * HIDDEN:])
        h = n + z * (h - n)
        states[t] = h
    return states, saved


def _pool(w: Weights, states: np.ndarray, mask: np.ndarray):
    lit = np.tanh(states @ w["attend"])
    focus = np.where(mask[..., 0] > 0, lit @ w["focus"], -30)
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return lit, share, pooled, pooled @ w["out"] + w["bias"][0]


def _lay_out(words: Words, text: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct word, mask) by step and window; beyond the text's end the mask is 0."""
    place = begin + np.arange(WINDOW)[:, None]
    mask = place < words.first[text + 1]
    code = np.append(words.code, 0)[np.where(mask, place, 0)]
    return code, mask[..., None].astype(np.float32)


def _only(words: Words, used: np.ndarray) -> Words:
    """The distinct words ``used``, without places in texts."""
    lengths = np.diff(words.trigram_at)[used]
    return Words(words.hashes[used], words.trigrams[ragged(words.trigram_at[used], lengths)],
                 np.r_[0, np.cumsum(lengths)], used, used)


def window_logits(w: Weights, known: np.ndarray, words: Words, text: np.ndarray, begin: np.ndarray,
                  batch: int = 4096) -> np.ndarray:
    x, _ = word_vectors(w, known, words)
    if not len(x):
        x = np.zeros((1, WORD_SIZE + CHAR_SIZE), np.float32)
    gates = {way: x @ w["in_" + way] + w["bi_" + way] for way in "fb"}
    out = np.empty(len(text), np.float32)
    for at in range(0, len(text), batch):
        code, mask = _lay_out(words, text[at:at + batch], begin[at:at + batch])
        states = np.concatenate([_read(gates[way], code, mask, w["re_" + way], way == "b", False)[0]
                                 for way in "fb"], axis=2)
        out[at:at + batch] = _pool(w, states, mask)[3]
    return out


def gradient(w: Weights, known: np.ndarray, words: Words, text: np.ndarray, begin: np.ndarray,
             labels: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss of some windows, and its gradient for every weight."""
    code, mask = _lay_out(words, text, begin)
    used, code = np.unique(code, return_inverse=True)
    code, words = code.reshape(mask.shape[:2]), _only(words, used)
    x, row = word_vectors(w, known, words)
    passes = {way: _read(x @ w["in_" + way] + w["bi_" + way], code, mask, w["re_" + way], way == "b", True)
              for way in "fb"}
    states = np.concatenate([passes[way][0] for way in "fb"], axis=2)
    lit, share, pooled, logit = _pool(w, states, mask)
    p = _sigmoid(logit)
    loss = -np.mean(np.log(np.where(labels > 0.5, p, 1 - p) + 1e-7))

    g: Weights = {}
    d = ((p - labels) / len(labels)).astype(np.float32)
    g["bias"], g["out"] = d.sum(keepdims=True), pooled.T @ d
    d_pooled = np.outer(d, w["out"])
    d_share = np.einsum("bh,tbh->tb", d_pooled, states)
    d_focus = share * (d_share - (share * d_share).sum(axis=0))
    g["focus"] = np.einsum("tb,tbk->k", d_focus, lit)
    d_lit = d_focus[..., None] * w["focus"] * (1 - lit * lit)
    g["attend"] = np.einsum("tbh,tbk->hk", states, d_lit)
    d_states = share[..., None] * d_pooled + d_lit @ w["attend"].T

    d_x = np.zeros_like(x)
    for i, way in enumerate("fb"):
        again, saved = w["re_" + way], passes[way][1]
        d_gates, d_again = np.zeros((len(x), 3 * HIDDEN), np.float32), np.zeros_like(again)
        d_h = np.zeros((len(labels), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "b" else range(WINDOW - 1, -1, -1):
            h, z, r, n, inner = saved[t]
            d_h = d_h + d_states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
            open_z = 1 - (1 - z) / np.maximum(mask[t], 1e-9) * mask[t]
            d_n = d_h * (1 - z) * (1 - n * n)
            d_z = d_h * (h - n) * mask[t] * open_z * (1 - open_z)
            d_r = d_n * inner * r * (1 - r)
            d_in = np.concatenate([d_z, d_r, d_n], axis=1)
            d_inner = np.concatenate([d_z, d_r, d_n * r], axis=1)
            np.add.at(d_gates, code[t], d_in)
            d_again += h.T @ d_inner
            d_h = d_h * z + d_inner @ again.T
        g["re_" + way], g["bi_" + way], g["in_" + way] = d_again, d_gates.sum(axis=0), x.T @ d_gates
        d_x += d_gates @ w["in_" + way].T

    g["word"], g["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
    np.add.at(g["word"], row, d_x[:, :WORD_SIZE])
    g["word"][-1] = 0
    lengths = np.diff(words.trigram_at)
    np.add.at(g["char"], words.trigrams, np.repeat(d_x[:, WORD_SIZE:] / lengths[:, None], lengths, axis=0))
    return float(loss), g


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 11) -> tuple[Weights, np.ndarray]:
    """(weights, hashes of the known words) from labelled texts.

    A label holds for a whole text, which is positive if any of its windows is. Every epoch
    therefore learns from each text's highest-scoring window under the weights so far.
    """
    words = read_words(data, offsets)
    doc = np.repeat(np.arange(len(labels)), np.diff(words.first))
    pairs = np.unique(doc * np.int64(len(words.hashes) + 1) + words.code)
    doc, code = np.divmod(pairs, len(words.hashes) + 1)
    seen = [np.bincount(code, weights=labels[doc] == v, minlength=len(words.hashes)) for v in (0, 1)]
    common = seen[0] + seen[1] >= 3
    known = words.hashes[common]
    odds = [np.log((s[common] + 0.5) / ((labels == v).sum() + 1)) for v, s in enumerate(seen)]
    hints = np.clip((odds[1] - odds[0]) / 2, -2, 2).astype(np.float32)

    w = start_weights(known, hints, seed)
    first_moment, second_moment = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    text, begin = windows(words.first)
    hint_of = np.zeros(len(common))
    hint_of[common] = hints
    total = np.r_[0, np.cumsum(np.maximum(hint_of[words.code], 0) ** 2)]
    score = total[np.minimum(begin + WINDOW, words.first[text + 1])] - total[begin]
    rng, step = np.random.default_rng(seed), 0
    epochs = max(4, -(-steps * batch // len(labels)))
    for epoch in range(epochs):
        order = np.lexsort([score, text])
        best = order[np.r_[np.flatnonzero(np.diff(text[order])), len(order) - 1]]  # one window for each text
        mixed = rng.permutation(len(best))
        pace = rate * (1 - epoch / epochs)
        for at in range(0, len(mixed), batch):
            chosen = best[mixed[at:at + batch]]
            _, g = gradient(w, known, words, text[chosen], begin[chosen], labels[text[chosen]].astype(np.float32))
            step += 1
            for k in w:
                first_moment[k] += 0.1 * (g[k] - first_moment[k])
                second_moment[k] += 0.001 * (g[k] * g[k] - second_moment[k])
                w[k] -= (pace * first_moment[k] / (1 - 0.9 ** step)
                         / (np.sqrt(second_moment[k] / (1 - 0.999 ** step)) + 1e-6)).astype(np.float32)
        score = window_logits(w, known, words, text, begin)
    return w, known


def text_logits(w: Weights, known: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest window logit of each text."""
    words = read_words(data, offsets)
    text, begin = windows(words.first)
    logits = window_logits(w, known, words, text, begin)
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(offsets) - 1)))
