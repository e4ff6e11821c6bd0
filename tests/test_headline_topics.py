"""Topic weights of headlines against plain iteration, and topics that don't depend on partitions."""

from __future__ import annotations

import random

import numpy as np

from newsprism.functions import topic_weights
from newsprism.operators.headline_topics import headline_topics
from newsprism.sources.tables import lexicon


def test_texts_settle_where_plain_iteration_ends_in_fewer_updates(monkeypatch):
    rng = np.random.default_rng(3)
    topics, prior = rng.gamma(1.0, 1.0, (4, 30)), np.full(4, 0.25)
    texts = [rng.integers(0, 30, n) for n in (1, 3, 0, 8, 9, 40, 5, 2)]
    update, updates = topic_weights._update, []
    monkeypatch.setattr(topic_weights, "_update", lambda w, *rest: updates.append(w.shape[1]) or update(w, *rest))
    got = {}
    for at, weights, *_ in topic_weights.infer(np.concatenate(texts), np.ones(sum(map(len, texts))),
                                               np.cumsum([len(t) for t in texts]), topics, prior):
        got.update(zip(at.tolist(), weights.T))
    assert sorted(got) == [i for i, t in enumerate(texts) if len(t)]
    plain = 0
    for i, weights in got.items():
        words, counts = topics[:, texts[i]].T[:, :, None], np.ones((len(texts[i]), 1))
        want, change, settled = np.ones((4, 1)), 1.0, False
        while change > 1e-9:
            new = update(want, words, counts, prior[:, None])
            change, want = np.abs(new - want).mean(), new
            plain += not settled
            settled = settled or change <= topic_weights.TOLERANCE
        assert np.allclose(weights, want[:, 0], atol=0.05), (i, weights, want[:, 0])
    assert sum(updates) < plain


def test_topics_do_not_depend_on_partitions(spark, sf001):
    # Headlines made up for the test; every word has its own count, so the vocabulary's order is fixed.
    tokens = [f"word{i}" for i in range(16) for _ in range(20 + i)]
    random.Random(5).shuffle(tokens)
    titles = [(" ".join(tokens[i:i + 4]), "api", f"u{i}") for i in range(0, len(tokens), 4)]
    events = spark.createDataFrame(titles, "title string, channel string, url string")
    words = lexicon(spark, sf001)
    one, many = (sorted(map(tuple, headline_topics(events.repartition(n), words, k=3).drop("top_terms").collect()))
                 for n in (8, 13))
    assert one == many
    assert sum(row[2] for row in one) == len(titles)
