"""Headline-word analyses: counts, top-k, per-group top-k, daily trend and co-occurrence.

Words come from :func:`newsprism.functions.text.title_words`. Counting is a hash
aggregate with map-side partial aggregation, so a word that bursts on one day (or one
outlet holding a large share of rows) is combined inside each task before the shuffle.
Top-k answers use ``orderBy(...).limit(k)``, which Spark plans as a distributed
``TakeOrderedAndProject``; per-group top-k uses a ranked window that Spark limits per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.text import title_words
from newsprism.functions.times import parse_instant
from newsprism.operators.articles import article_category

TOP_WORDS = 20
TRENDING_PANEL = 15
TOP_WORDS_PER_GROUP = 10
TOP_PAIRS = 50

#: Largest word set tested inside the rows of the pair search; beyond it, all words pair up.
MAX_VOCABULARY = 20_000

PAIR_SCHEMA = "rank INT, word_a STRING, word_b STRING, count BIGINT"


def exploded_words(events: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """One row per headline word occurrence, with the ``keep`` columns alongside."""
    return events.select(*keep, F.explode(title_words("title", lexicon.stopwords)).alias("word"))


def word_counts(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Occurrences of every headline word over all rows: ``word, count``."""
    return exploded_words(events, lexicon).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked_top(counts: DataFrame, k: int, count_col: str = "count",
               key_cols: tuple[str, ...] = ("word",)) -> DataFrame:
    """The ``k`` rows with the highest ``count_col``, ties by key ascending, ranked 1..k.

    The limit runs first as a distributed top-k; the rank window then sees only k rows.
    """
    order = [F.col(count_col).desc(), *[F.col(c).asc() for c in key_cols]]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_words(events: DataFrame, lexicon: Lexicon, k: int = TOP_WORDS) -> DataFrame:
    """The trending-words answer: ``rank, word, count`` for the k most frequent words."""
    return ranked_top(word_counts(events, lexicon), k).select("rank", "word", "count")


def trending_panel(events: DataFrame, lexicon: Lexicon, k: int = TRENDING_PANEL) -> DataFrame:
    """The dashboard's trending list: top words plus frequency relative to rank 1."""
    top = ranked_top(word_counts(events, lexicon), k)
    first = F.first("count").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select("rank", "word", "count",
                      (F.lit(100.0) * F.col("count") / first).alias("relative"))


def top_words_per_group(events: DataFrame, lexicon: Lexicon, group_col: str,
                        k: int = TOP_WORDS_PER_GROUP) -> DataFrame:
    """The k most frequent words of each value of ``group_col``, ranked 1..k."""
    counts = (exploded_words(events, lexicon, group_col)
              .groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(group_col).orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(group_col, "rank", "word", "count"))


def words_by_source(events: DataFrame, lexicon: Lexicon, k: int = TOP_WORDS_PER_GROUP) -> DataFrame:
    """Top words of each exact source text (null sources left out)."""
    return top_words_per_group(events.filter(F.col("source").isNotNull()), lexicon, "source", k)


def words_by_category(events: DataFrame, lexicon: Lexicon, k: int = TOP_WORDS_PER_GROUP) -> DataFrame:
    """Top words of each article category (API rows by headline, RSS rows by URL)."""
    categorised = events.withColumn("category", article_category(lexicon))
    return top_words_per_group(categorised, lexicon, "category", k)


def word_daily_trend(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Daily count of each word with its count on the previous calendar day.

    The previous day is a join of the daily counts with themselves shifted by one day,
    on ``(word, day)``; both sides are aggregates, one row per word and day.
    """
    dated = events.withColumn("day", F.to_date(parse_instant("timestamp"))).filter(F.col("day").isNotNull())
    daily = (exploded_words(dated, lexicon, "day").groupBy("word", "day")
             .agg(F.count(F.lit(1)).alias("count")))
    previous = daily.select("word", F.date_add("day", 1).alias("day"), F.col("count").alias("prev_count"))
    return (daily.join(previous, ["word", "day"], "left")
            .select("word", "day", "count",
                    F.coalesce("prev_count", F.lit(0)).cast("bigint").alias("prev_count"))
            .withColumn("change", F.col("count") - F.col("prev_count")))


def recent_top_words(events: DataFrame, lexicon: Lexicon, k: int = TOP_WORDS,
                     hours: int = 24) -> DataFrame:
    """Top words among rows fetched within ``hours`` of the latest fetch in the data.

    The latest fetch time is a scalar subquery (one aggregate row), not a join. Every
    fetch is at or before it by definition, so only the lower bound is tested.
    """
    fetched = events.withColumn("fetched_at", parse_instant("timestamp"))
    latest = fetched.select(F.max("fetched_at")).scalar()
    recent = fetched.filter(F.col("fetched_at") > latest - F.expr(f"INTERVAL {hours} HOURS"))
    return top_words(recent, lexicon, k)


def _pairs_of(sorted_words):
    """All (a, b) with a before b in a sorted array of distinct words.

    The array is bound once, as the only element of another; inside the loops it would
    otherwise be computed again for every pair.
    """
    def pairs(words):
        return F.flatten(F.transform(words, lambda a, i: F.transform(
            F.slice(words, i + 2, F.size(words)), lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))))

    return F.flatten(F.transform(F.array(sorted_words), pairs))


def word_pairs(events: DataFrame, lexicon: Lexicon, k: int = TOP_PAIRS,
               first_vocabulary: int = 2_048) -> DataFrame:
    """The k pairs of distinct words that most often share a headline, exactly.

    A pair counts once per row whose headline holds both words. Enumerating every pair
    of every headline grows with the square of headline length, so pairs are formed
    only among the ``first_vocabulary`` most frequent words. A pair's count never exceeds
    the row frequency of either word, so every pair counted more often than the first word
    left out is found; when the k-th pair found is one of them, the answer is exact.
    Otherwise the vocabulary grows eightfold and the step repeats, up to all words.
    """
    spark = events.sparkSession
    words = events.select(F.array_distinct(title_words("title", lexicon.stopwords)).alias("words"))
    frequency = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    vocabulary = first_vocabulary
    while True:
        most = frequency.orderBy(F.col("rows").desc(), F.col("word").asc()).limit(vocabulary + 1).collect() \
            if vocabulary <= MAX_VOCABULARY else []
        left_out = most[-1]["rows"] if len(most) > vocabulary else 0
        kept = F.col("words")
        if left_out:
            frequent = [row["word"] for row in most[:-1]]
            kept = F.filter("words", lambda word: word.isin(frequent))
        pairs = words.select(F.explode(_pairs_of(F.array_sort(kept))).alias("p")).select("p.*")
        found = _rank_pairs(pairs, k).collect()
        if not left_out or (len(found) == k and found[-1]["count"] > left_out):
            # The answer is at most k rows; hand it back as a DataFrame.
            return spark.createDataFrame(found, PAIR_SCHEMA)
        vocabulary *= 8


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    counts = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("count"))
    return ranked_top(counts, k, key_cols=("word_a", "word_b")).select("rank", "word_a", "word_b", "count")
