"""Shingles weighted by TF-IDF, their consistent weighted samples, and weighted Jaccard similarity.

A consistent weighted sample picks one shingle of a text so that two texts pick the same one,
with the same quantised weight, with a probability equal to their weighted Jaccard similarity
(the sum of minima over the sum of maxima of the weights).
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from .spans import mix, span_hashes, word_spans

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 15, 4
# Document frequencies are kept for hashed shingles, which bounds their table.
FREQUENCY_ROWS = 1 << 18
OUTLINE_BITS = (512, 2048)  # for a text's shingles and for their weights
WEIGHT_UNIT = 4.0
_DRAWS = 1 << 14
_SALT = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """The distinct shingles of each text, text after text, with their counts."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def read_shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> Shingles:
    """Runs of ``size`` words; a shorter text is one shingle, a text without words has none."""
    starts, ends, first = word_spans(data, offsets)
    words, n = span_hashes(data, starts, ends), np.diff(first)
    many = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), many)
    begin = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    hashes = span_hashes(words, begin, np.minimum(begin + size, first[text + 1]))
    ends = np.cumsum(many)
    for start, end in zip(ends - many, ends):
        hashes[start:end].sort()
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]) if len(text) else text
    return Shingles(text[new], hashes[new], np.diff(np.r_[new, len(text)]))


def frequency_row(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % FREQUENCY_ROWS


def rarity(frequencies: np.ndarray, texts: int) -> np.ndarray:
    """The smoothed inverse document frequency of each row of the table."""
    return (1 + np.log((texts + 1) / (frequencies + 1))).astype(np.float32)


@lru_cache(maxsize=1)
def _draws(samples: int) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(20)
    r, c = (rng.gamma(2, 1, (_DRAWS, samples)).astype(np.float32) for _ in range(2))
    return r, 1 / r, np.log(c), rng.random((_DRAWS, samples), dtype=np.float32)


def weighted_samples(shingles: Shingles, idf: np.ndarray, texts: int, samples: int = BANDS * BAND_ROWS,
                     step: int = 4096) -> np.ndarray:
    """One row of 64-bit samples for each text; equal samples mean equal picks."""
    r, inverse, log_c, shift = _draws(samples)
    out = np.full((texts, samples), ~np.uint64(0))
    log_weight = np.log(shingles.counts * idf[frequency_row(shingles.hashes)]).astype(np.float32)
    for at in range(0, len(log_weight), step):
        text, hashes = shingles.text[at:at + step], shingles.hashes[at:at + step]
        row = (hashes & np.uint64(_DRAWS - 1)).astype(np.int64)
        level = np.floor(log_weight[at:at + step, None] * inverse[row] + shift[row])
        rank = (log_c[row] - r[row] * (level - shift[row] + 1)).view(np.int32)
        rank = np.where(rank < 0, ~rank, rank | np.int32(-2 ** 31)).view(np.uint32)  # orders like the floats
        packed = rank.astype(np.uint64) << np.uint64(32) | (hashes >> np.uint64(15) & np.uint64(0xFFFFFFFF))[:, None]
        begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        out[text[begin]] = np.minimum(out[text[begin]], np.minimum.reduceat(packed, begin))
    return out


def plain_samples(shingles: Shingles, texts: int, samples: int = BANDS * BAND_ROWS, step: int = 4096) -> np.ndarray:
    """Like ``weighted_samples``, but two texts agree as often as their sets of shingles do."""
    salt = mix(np.arange(1, 2 * samples + 1, dtype=np.uint64) * _SALT)
    out = np.full((texts, samples), ~np.uint64(0))
    for at in range(0, len(shingles.text), step):
        text, hashes = shingles.text[at:at + step], shingles.hashes[at:at + step]
        scrambled = (hashes[:, None] ^ salt[:samples]) * (salt[samples:] | np.uint64(1))
        begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        out[text[begin]] = np.minimum(out[text[begin]], np.minimum.reduceat(scrambled, begin))
    return out


def band_keys(samples: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit key for each text and band."""
    parts = samples.reshape(len(samples), bands, -1)
    key = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64) * _SALT), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, i]) * _SALT
    return key


def sketches(samples: np.ndarray) -> np.ndarray:
    """One bit of each of up to 64 samples; equal samples give equal bits, others do half the time."""
    bits = mix(samples.copy()) & np.uint64(1)
    return (bits << np.arange(samples.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def outlines(shingles: Shingles, idf: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(bits, amounts) of each text, once for its set of shingles and once for their weights.

    Each bit is the parity of what falls on it, so two texts differ in about as many bits as they
    differ in shingles, or in units of weight, until the bits fill up.
    """
    units = np.floor(shingles.counts * idf[frequency_row(shingles.hashes)] / WEIGHT_UNIT
                     + (shingles.hashes & np.uint64(1023)).astype(float) / 1024).astype(np.int64)
    amounts = np.stack([np.bincount(shingles.text, minlength=texts),
                        np.bincount(shingles.text, units, minlength=texts)], axis=1).astype(np.float32)
    many = np.repeat(np.arange(len(units)), units)
    nth = np.arange(len(many)) - np.repeat(np.cumsum(units) - units, units)
    bits = []
    for size, text, places in zip(OUTLINE_BITS, (shingles.text, shingles.text[many]), (
            shingles.hashes, mix(shingles.hashes[many] + (nth + 1).astype(np.uint64) * _SALT))):
        place = text * size + (places % np.uint64(size)).astype(np.int64)
        odd = np.bincount(place, minlength=texts * size) & 1
        bits.append(np.packbits(odd.astype(bool).reshape(texts, size), axis=1))
    return np.concatenate(bits, axis=1), amounts


def may_be_alike(left: np.ndarray, right: np.ndarray, amounts: np.ndarray, least: float) -> np.ndarray:
    """Whether texts with these outlines can have a plain or weighted similarity of ``least``.

    ``amounts`` are the sums over both texts. A pair that is alike fails both tests with a
    probability below one in a million.
    """
    size = np.array(OUTLINE_BITS)
    differ = np.stack([part.sum(axis=1, dtype=np.int64) for part in np.split(
        np.bitwise_count(left ^ right), [OUTLINE_BITS[0] // 64], axis=1)], axis=1)
    most = amounts * ((1 - least) / (1 + least))
    most[:, 1] += 2.5 * np.sqrt(most[:, 1]) + 1  # weights are rounded to units
    expected = size / 2 * (1 - np.exp(-2 / size * most))
    spread = np.minimum(most * np.sqrt(2 / size), np.sqrt(size) / 2)
    return (differ <= np.minimum(most, expected + 5 * spread + 1)).any(axis=1)


def similarities(left: Shingles, right: Shingles, idf: np.ndarray, pairs: int, plain: bool = False) -> np.ndarray:
    """The weighted Jaccard similarity of each of up to 65,536 pairs of texts (0 when neither has words).

    With ``plain``, the similarity of their sets of shingles where that is higher.
    """
    text = np.r_[left.text, right.text]
    hashes = np.r_[left.hashes, right.hashes]
    order = np.argsort(text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    counts = np.r_[left.counts, right.counts][order]
    text, hashes = text[order], hashes[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])) if len(text) else text
    weight = idf[frequency_row(hashes)].astype(np.float64)
    shared = np.bincount(text[both], np.minimum(counts[both], counts[both + 1]) * weight[both], minlength=pairs)
    weighted = shared / np.maximum(np.bincount(text, counts * weight, minlength=pairs) - shared, 1e-300)
    if not plain:
        return weighted
    common = np.bincount(text[both], minlength=pairs)
    return np.maximum(weighted, common / np.maximum(np.bincount(text, minlength=pairs) - common, 1))
