"""News-API responses: unnest landed poll responses into normalised articles.

A response body is parsed once into a ``VARIANT``. Unlike ``from_json``, a variant keeps
an absent key (SQL null) apart from an explicit JSON ``null`` (a variant null), which the
normalisation rules need: an absent title becomes ``''`` while a null title stays null,
and an absent source becomes ``Unknown`` while a null source rejects the article. Each
field is then read with a typed ``variant_get`` - the explicit schema of the article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.aggregates import first_per_key
from newsprism.functions.json_text import parse_strict
from newsprism.functions.lexicon import Lexicon, title_category
from newsprism.functions.times import parse_instant

#: Providers whose response shape the jobs know.
KNOWN_PROVIDERS = ("gnews", "newsapi")

ARTICLE_COLUMNS = ("response_id", "pos", "provider", "fetched_at", "title", "description", "url",
                   "link", "image", "source", "published_raw", "published_at")


def _is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (false for null, scalars, arrays)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _get(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL null when absent, a variant null when null."""
    return F.try_variant_get(v, path, "variant")


def _field(v: Column, path: str, absent: Column) -> Column:
    """Text of ``path``: ``absent`` when the key is missing, null when it holds null."""
    raw = _get(v, path)
    return (F.when(raw.isNull(), absent)
            .when(F.is_variant_null(raw), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(raw, "$", "string")))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``body_v``, the body as a variant (null when it is not JSON)."""
    return responses.withColumn("body_v", parse_strict(F.col("body")))


def article_elements(responses: DataFrame) -> DataFrame:
    """One row per element of the ``articles`` array of known-provider 200 responses
    whose body is a JSON object: ``response_id, provider, fetched_at, pos, art``."""
    ok = (parsed_responses(responses)
          .filter(F.col("provider").isin(*KNOWN_PROVIDERS) & (F.col("http_status") == 200)
                  & _is_object(F.col("body_v"))))
    return ok.select("response_id", "provider", "fetched_at",
                     F.posexplode(F.try_variant_get("body_v", "$.articles", "array<variant>"))
                     .alias("pos", "art"))


def article_checks(elements: DataFrame) -> DataFrame:
    """Article elements with ``reason``: ``bad_article``, ``bad_source`` or null (accepted)."""
    source_v = _get(F.col("art"), "$.source")
    return elements.withColumn(
        "reason",
        F.when(~_is_object(F.col("art")), F.lit("bad_article"))
        .when(source_v.isNotNull() & (F.is_variant_null(source_v) | ~_is_object(source_v)),
              F.lit("bad_source")))


def normalise_articles(elements: DataFrame) -> DataFrame:
    """Accepted article elements as normalised rows (see ``ARTICLE_COLUMNS``)."""
    return article_checks(elements).filter(F.col("reason").isNull()).select(*_article_columns())


def _article_columns() -> list[Column]:
    """The normalised columns of an article element."""
    empty = F.lit("")
    source_v = _get(F.col("art"), "$.source")
    name_v = _get(F.col("art"), "$.source.name")
    source = (F.when(source_v.isNull() | name_v.isNull(), F.lit("Unknown"))
              .when(F.is_variant_null(name_v), F.lit(None).cast("string"))
              .otherwise(F.try_variant_get(name_v, "$", "string")))
    image = F.when(F.col("provider") == "newsapi", _field(F.col("art"), "$.urlToImage", empty)) \
        .otherwise(_field(F.col("art"), "$.image", empty))
    published_raw = _field(F.col("art"), "$.publishedAt", empty)
    return [
        F.col("response_id"), F.col("pos").cast("int").alias("pos"), F.col("provider"), F.col("fetched_at"),
        _field(F.col("art"), "$.title", empty).alias("title"),
        _field(F.col("art"), "$.description", empty).alias("description"),
        _field(F.col("art"), "$.url", empty).alias("url"),
        _field(F.col("art"), "$.link", F.lit(None).cast("string")).alias("link"),
        image.alias("image"),
        source.alias("source"),
        published_raw.alias("published_raw"),
        parse_instant(published_raw).alias("published_at")]


def api_articles(responses: DataFrame) -> DataFrame:
    """Every accepted article of every usable response, repeats across polls included."""
    return normalise_articles(article_elements(responses))


def classified_articles(responses: DataFrame) -> DataFrame:
    """All responses from one parse of their bodies: a row per article element, normalised,
    and one per response without any (``pos`` null). ``reason`` tells why one is rejected.

    Reasons, checked in order: ``unknown_provider`` (any status), then ``bad_body`` (200
    with a null, non-JSON or non-object body), then per element ``bad_article`` (not an
    object) and ``bad_source`` (source holds null or a non-object).
    """
    known = F.col("provider").isin(*KNOWN_PROVIDERS)
    usable = known & (F.col("http_status") == 200)
    parsed = parsed_responses(responses).withColumn(
        "response_reason", F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_provider"))
        .when(usable & ~_is_object(F.col("body_v")), F.lit("bad_body")))
    articles = F.when(usable & F.col("response_reason").isNull(), F.try_variant_get("body_v", "$.articles", "array<variant>"))
    rows = article_checks(parsed.select("response_id", "provider", "fetched_at", "response_reason",
                                        F.posexplode_outer(articles).alias("pos", "art")))
    reason = F.coalesce("response_reason", F.when(F.col("pos").isNotNull(), F.col("reason")))
    return rows.select(*_article_columns(), reason.alias("reason"))


def accepted(classified: DataFrame) -> DataFrame:
    """The usable articles or items among classified ones."""
    return classified.filter(F.col("reason").isNull() & F.col("pos").isNotNull()).drop("reason")


def api_rejects(responses: DataFrame) -> DataFrame:
    """Rejected responses (``pos`` null) and articles with the reason; see
    :func:`classified_articles`."""
    return classified_articles(responses).filter(F.col("reason").isNotNull()).select("response_id", "pos", "reason")


def dedup_url(url: Column | str = "url", link: Column | str = "link") -> Column:
    """The key an API article is deduplicated on: url if non-empty, else link, else ''."""
    url = F.col(url) if isinstance(url, str) else url
    link = F.col(link) if isinstance(link, str) else link
    return F.coalesce(F.nullif(url, F.lit("")), link, F.lit(""))


def api_poll_articles(responses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """New articles of a run: the first per dedup URL over both providers, categorised.

    Order: ``fetched_at, response_id, pos``. Columns as the news-api topic carries them.
    """
    return first_articles(api_articles(responses), lexicon)


def first_articles(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The first of the given articles per dedup URL, see :func:`api_poll_articles`."""
    articles = articles.withColumn("dedup_url", dedup_url())
    first = first_per_key(articles, "dedup_url", ["fetched_at", "response_id", "pos"],
                          ["provider", "title", "description", "url", "image", "source",
                           "published_raw"])
    return first.select(
        "dedup_url", "response_id", "pos", "provider",
        title_category("title", lexicon).alias("category"),
        "title", "description", "url", "image", "source",
        F.col("published_raw").alias("published_at"), "fetched_at")
