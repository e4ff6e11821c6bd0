"""New category keywords, learned from articles whose headline no keyword files yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import GENERAL, Lexicon, title_category, url_category
from newsprism.functions.text import title_words

SUGGESTIONS = 20


def lexicon_suggestions(events: DataFrame, lexicon: Lexicon, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` headline words that speak most for each news category.

    The articles are the distinct pairs of headline and URL that only the URL files under
    a category. A word is scored by the chi-squared statistic of having the word against
    being in the category, and suggested only where it is commoner than elsewhere. Ties
    go to the smaller word.
    """
    articles = (events.select("title", "url").distinct()
                .select("title", title_category("title", lexicon).alias("filed"), url_category("url", lexicon).alias("category"))
                .filter((F.col("filed") == GENERAL) & (F.col("category") != GENERAL)))
    # One row per category of the lexicon, so the unpartitioned window stays small.
    sizes = articles.groupBy("category").agg(F.count(F.lit(1)).alias("in_category")).withColumn(
        "n", F.sum("in_category").over(Window.partitionBy(F.lit(0))))
    words = (articles.select("category", F.explode(F.array_distinct(title_words("title", lexicon.stopwords))).alias("word"))
             .groupBy("word", "category").agg(F.count(F.lit(1)).alias("word_in_category"))
             .withColumn("with_word", F.sum("word_in_category").over(Window.partitionBy("word"))))

    def exact(name: str):
        return F.col(name).cast("decimal(19,0)")

    # Products of counts pass the range of a long on very large tables.
    excess = exact("word_in_category") * exact("n") - exact("with_word") * exact("in_category")
    rest = exact("with_word") * (exact("n") - exact("with_word"))
    others = exact("in_category") * (exact("n") - exact("in_category"))
    score = F.try_divide(F.col("n") * F.pow(F.col("excess").cast("double"), F.lit(2.0)),
                         rest.cast("double") * others.cast("double"))
    best = Window.partitionBy("category").orderBy(F.desc("score"), "word")
    return (words.join(F.broadcast(sizes), "category").withColumn("excess", excess).filter("excess > 0")
            .withColumn("score", score).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("category", "rank", "word", "word_in_category", "with_word", "score"))
