"""Latent topics of headlines: a topic model over headline words, topics ranked by volume.

Headlines are turned into word-count vectors with Spark ML's ``CountVectorizer`` (the
same trend words as the word counts). The topics start as those of Spark ML's ``LDA`` and
are fitted with its online variational method on all headlines in every step; tasks work
on many headlines at once. Each article is assigned its most likely topic. Topics are then
ranked by the articles assigned to them and described by their heaviest words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.text import title_words
from newsprism.functions.topic_weights import exp_digamma, infer, trigamma

TOPICS = 8
TERMS_PER_TOPIC = 8


@dataclass
class TopicModel:
    """``weights`` has a row per topic and a column per word; ``prior`` is what a headline's
    topic weights are before its words are read."""

    weights: np.ndarray
    prior: np.ndarray
    share_read: float = 0.0

    def getSubsamplingRate(self) -> float:
        """The share of all headlines that the last step read."""
        return self.share_read

    def word_usage(self) -> np.ndarray:
        """How strongly each topic speaks for each word."""
        return exp_digamma(self.weights) / exp_digamma(self.weights.sum(axis=1, keepdims=True))

    def heaviest_words(self, n: int) -> list[list[int]]:
        """The ``n`` heaviest words of each topic, heaviest first."""
        return np.argsort(-self.weights, axis=1, kind="stable")[:, :n].tolist()


def fit_headline_topics(events: DataFrame, lexicon: Lexicon, k: int = TOPICS, seed: int = 42,
                        max_iter: int = 8):
    """Fit the vocabulary and the topic model; returns ``(vectorizer, model, documents)``.

    The returned documents are cached; release them with ``unpersist`` when done.
    """
    # Splitting titles and fitting are CPU-bound, so few large partitions are spread over the cores.
    titles = events.select("title", "channel", "url")
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    if titles.rdd.getNumPartitions() < parallelism:
        titles = titles.repartition(parallelism)
    words = F.coalesce(title_words("title", lexicon.stopwords), F.array().cast("array<string>"))
    docs = titles.select(words.alias("words"), "channel", "url").filter(F.size("words") > 0).persist()
    try:
        n_words = docs.select(F.explode("words").alias("word")).distinct().count()
        vectorizer = CountVectorizer(inputCol="words", outputCol="features", minDF=2.0,
                                     vocabSize=max(1, n_words)).fit(docs)
        # Every step goes over the documents again; keep the sparse vectors.
        vectors = vectorizer.transform(docs).persist()
        headlines = vectors.count()
    finally:
        docs.unpersist()
    lda = LDA(k=k, maxIter=0, optimizer="online", seed=seed, featuresCol="features").fit(vectors)
    model = TopicModel(lda.topicsMatrix().toArray().T.copy(), np.full(k, 1.0 / k))
    for step in range(1, max_iter + 1):
        rate = (lda.getLearningOffset() + step) ** -lda.getLearningDecay()
        model = _improved(model, vectors, headlines, rate)
    return vectorizer, model, vectors


def _improved(model: TopicModel, vectors: DataFrame, headlines: int, rate: float) -> TopicModel:
    """The model moved by ``rate`` towards what all headlines say under it."""
    usage = model.word_usage()
    shared = vectors.sparkSession.sparkContext.broadcast((usage, model.prior))
    k, n_words = usage.shape
    sums = [f"topic{i}" for i in range(k)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = shared.value
        found, leaning, read, with_words = np.zeros((k, n_words)), np.zeros(k), 0, 0
        for batch in batches:
            read += batch.num_rows
            for texts, weights, ids, words, counts in infer(*_arrays(batch.column("features")), topics, prior):
                theta = exp_digamma(weights)
                share = counts / np.einsum("lkn,kn->ln", words, theta)
                for i in range(k):
                    found[i] += np.bincount(ids.ravel(), (share * theta[i]).ravel(), n_words)
                leaning += (np.log(theta) - np.log(exp_digamma(weights.sum(axis=0)))).sum(axis=1)
                with_words += len(texts)
        used = np.flatnonzero(found.any(axis=0))
        # The row without a word has the headlines' mean leaning to each topic, still as a sum.
        rows = pa.table([pa.array([None, *used.tolist()], pa.int32()),
                         *(pa.array(np.append(leaning[i], found[i, used])) for i in range(k)),
                         pa.array(np.append(read, np.zeros(len(used), int))),
                         pa.array(np.append(with_words, np.zeros(len(used), int)))],
                        names=["word", *sums, "read", "with_words"])
        yield from rows.to_batches(max_chunksize=10_000)

    schema = f"word int, {', '.join(f'{name} double' for name in sums)}, read long, with_words long"
    totals = vectors.select(F.unwrap_udt("features").alias("features")).mapInArrow(counted, schema).groupBy("word").agg(
        *(F.sum(name).alias(name) for name in [*sums, "read", "with_words"])).toPandas()
    shared.destroy()
    overall = totals[totals["word"].isna()].iloc[0]
    by_word = totals[totals["word"].notna()]
    found = np.zeros((k, n_words))
    found[:, by_word["word"].to_numpy(int)] = by_word[sums].to_numpy().T
    weights = (1 - rate) * model.weights + rate * (found * usage + 1.0 / k)
    prior = model.prior
    if overall["with_words"]:
        prior = _moved_prior(prior, overall[sums].to_numpy(float) / overall["with_words"], rate)
    return TopicModel(weights, prior, overall["read"] / headlines)


def _moved_prior(prior: np.ndarray, leaning: np.ndarray, rate: float) -> np.ndarray:
    """A Newton step of the prior towards the mean leaning, if it stays positive."""
    gradient = leaning - np.log(exp_digamma(prior) / exp_digamma(prior.sum()))
    curve = -trigamma(prior)
    common = (gradient / curve).sum() / (1 / trigamma(prior.sum()) + (1 / curve).sum())
    moved = prior - rate * (gradient - common) / curve
    return moved if (moved > 0).all() else prior


def _arrays(features: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids and counts of all vectors one after another, and where each vector ends."""
    indices, values = features.field("indices"), features.field("values")
    return (indices.flatten().to_numpy(), values.flatten().to_numpy(),
            np.cumsum(indices.value_lengths().to_numpy(zero_copy_only=False)))


def assign_topics(vectors: DataFrame, model: TopicModel) -> DataFrame:
    """Each headline's most likely topic and its probability; null for a headline without
    a word that the model knows."""
    shared = vectors.sparkSession.sparkContext.broadcast((model.word_usage(), model.prior))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = shared.value
        for batch in batches:
            topic, probability = np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows)
            for texts, weights, *_ in infer(*_arrays(batch.column("features")), topics, prior):
                topic[texts] = weights.argmax(axis=0)
                probability[texts] = weights.max(axis=0) / weights.sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("channel", "url", "words")),
                 pa.array(topic, mask=topic < 0), pa.array(probability)],
                names=["channel", "url", "words", "topic", "probability"])

    kept = vectors.select("channel", "url", "words")
    schema = StructType(kept.schema.fields).add("topic", IntegerType()).add("probability", DoubleType())
    return vectors.select("channel", "url", "words", F.unwrap_udt("features").alias("features")).mapInArrow(
        assigned, schema)


def headline_topics(events: DataFrame, lexicon: Lexicon, k: int = TOPICS, seed: int = 42) -> DataFrame:
    """Topics ranked by assigned articles: ``rank, topic, articles, share, top_terms``."""
    vectorizer, model, vectors = fit_headline_topics(events, lexicon, k, seed)
    try:
        return _rank_topics(vectorizer, model, vectors).checkpoint(eager=True)
    finally:
        vectors.unpersist()


def _rank_topics(vectorizer, model: TopicModel, vectors: DataFrame) -> DataFrame:
    # One row per topic, so the names of its few terms are looked up here.
    vocabulary = vectorizer.vocabulary
    named = [(topic, [vocabulary[i] for i in words])
             for topic, words in enumerate(model.heaviest_words(TERMS_PER_TOPIC))]
    terms = vectors.sparkSession.createDataFrame(named, "topic int, top_terms array<string>")
    volume = assign_topics(vectors, model).filter(F.col("topic").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("articles"))
    total = F.sum("articles").over(Window.partitionBy())
    ranked = (terms.join(volume, "topic", "left")
              .select("topic", F.coalesce("articles", F.lit(0)).alias("articles"), "top_terms")
              .withColumn("share", F.bround(F.lit(100.0) * F.col("articles") / total, 2))
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("articles").desc(), F.col("topic")))))
    return ranked.select(F.col("rank").cast("int"), F.col("topic").cast("int"), "articles", "share",
                         "top_terms")
