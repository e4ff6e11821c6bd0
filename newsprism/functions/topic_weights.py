"""Variational inference of topics for many short texts at once, on arrays.

A text's topic weights (``gamma``) are the fixed point of
``gamma = prior + usage(gamma) * sum over words (count * word / (usage(gamma) . word))``,
where ``usage`` is the exponential of the digamma function. The factor that all topics of
a text share cancels out and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are settled once a round changes their weights by no more than this on average.
TOLERANCE = 1e-3

#: Words (padding included) that are worked on together; bounds memory for long texts.
WORDS_AT_ONCE = 1 << 16

#: Rounds that extrapolate. Later ones don't, since plain rounds are sure to converge.
EXTRAPOLATED_ROUNDS = 50


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """``exp(digamma(x))`` for positive ``x``, to about six digits."""
    pair, shifted = x * (x + 3), x + 3.5
    series = shifted + 1 / (24 * shifted) - 37 / (5760 * shifted * shifted * shifted)
    return series * np.exp(-(2 * x + 3) * (2 * pair + 2) / (pair * (pair + 2)))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the digamma function for positive ``x``."""
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5)


def _update(weights: np.ndarray, words: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    usage = exp_digamma(weights)
    share = counts / np.einsum("lkn,kn->ln", words, usage)
    return prior + usage * np.einsum("lkn,ln->kn", words, share)


def settle(words: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights (topic, text) of texts given as ``words`` (place, topic, text) and ``counts`` (place, text).

    Two plain updates show where a text's weights are heading; the next round starts
    further along that way, which saves most rounds of texts between two topics.
    """
    prior = prior[:, None]
    weights = np.ones((words.shape[1], words.shape[2]))
    settled = weights.copy()
    at = np.arange(words.shape[2])
    moving = np.ones(len(at), bool)
    rounds = 0
    while moving.any():
        if moving.mean() < 0.8:
            at, weights, words, counts = at[moving], weights[:, moving], words[:, :, moving], counts[:, moving]
            moving = moving[moving]
        first = _update(weights, words, counts, prior)
        second = _update(first, words, counts, prior)
        settled[:, at[moving]] = second[:, moving]
        moving &= np.abs(second - first).mean(axis=0) > TOLERANCE
        rounds += 1
        if rounds <= EXTRAPOLATED_ROUNDS:
            step = first - weights
            bend = second - first - step
            reach = np.clip(np.sqrt((step**2).sum(axis=0) / ((bend**2).sum(axis=0) + 1e-30)), 1, 50)
            weights = np.maximum(weights + 2 * reach * step + reach**2 * bend, prior)
        else:
            weights = second
    return settled


def infer(ids: np.ndarray, counts: np.ndarray, ends: np.ndarray, topics: np.ndarray,
          prior: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Settle texts whose word ``ids`` and ``counts`` lie one after another, up to ``ends``.

    ``topics`` has a row per topic and a column per word. Yields groups of texts of similar
    length as ``(texts, weights, ids, words, counts)``; shorter texts are padded with
    words of count zero. Texts without words are in no group.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    widths = np.where(lengths > 0, 1 << np.ceil(np.log2(np.maximum(lengths, 4))).astype(int), 0)
    for width in np.unique(widths[widths > 0]):
        texts = np.flatnonzero(widths == width)
        for some in np.array_split(texts, -(-len(texts) * width // WORDS_AT_ONCE)):
            if not len(some):
                continue
            place = np.arange(width)[:, None]
            real = place < lengths[some]
            source = np.where(real, starts[some] + place, 0)
            found, times = ids[source], np.where(real, counts[source], 0.0)
            words = np.ascontiguousarray(topics[:, found].transpose(1, 0, 2))
            yield some, settle(words, times, prior), found, words, times
