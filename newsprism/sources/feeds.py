"""RSS 2.0 documents: unnest landed feed fetches into items.

Bodies are parsed with ``from_xml`` against an explicit item schema, keeping element text
as written (entities decoded, CDATA verbatim, surrounding spaces kept). A document is
usable when it is well-formed XML whose root element is ``rss``; the parser flags
malformed text as a corrupt record, and two regular expressions check the root element
and what follows it. A bad document is rejected on its own; other feeds go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.aggregates import first_per_key
from newsprism.functions.text import url_hash_key
from newsprism.functions.times import parse_rfc2822

#: Elements of an item that are read. Each may be repeated; the first one counts.
ITEM_FIELDS = ("title", "link", "url", "description", "pubDate")
DOCUMENT_SCHEMA = (f"channel ARRAY<STRUCT<item: ARRAY<STRUCT<{', '.join(f'{f}: ARRAY<STRING>' for f in ITEM_FIELDS)}>>>>, "
                   "_corrupt_record STRING")

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                "ignoreSurroundingSpaces": "false"}

# Processing instructions and comments may stand before and after the root element.
_MISC = r"<\?[\s\S]*?\?>|<!--[\s\S]*?-->"
# A doctype may declare entities between brackets, in quotes that hold any character.
_DOCTYPE = r"""<!DOCTYPE[^>\[]*+(?:\[(?:[^\]"'<]++|<!--[\s\S]*?-->|<|"[^"]*+"|'[^']*+')*+\]\s*)?>"""
_ENTITY = r"""<!ENTITY\s+([\w.:-]+)\s+["']((?<=")[^"]*|(?<=')[^']*)["']"""
_ROOT_PATTERN = rf"^\x{{FEFF}}?\s*(?:(?:{_MISC}|{_DOCTYPE})\s*)*<([A-Za-z_][\w.:-]*)"
_RSS_END_PATTERN = rf"(?:</rss\s*>|<rss(?:\s[^<>]*)?/>)(?:\s*(?:{_MISC}))*\s*\z"
# A second element behind the root.
_SECOND_PATTERN = rf"</rss\s*>(?:\s*(?:{_MISC}))*\s*<[A-Za-z_]"


def read_feed_files(spark: SparkSession, path: str, feed_name: str | None = None) -> DataFrame:
    """RSS documents stored one per file, in the shape of the landed-document table.

    ``feed_name`` labels every document; without it the file's parent folder name is the
    feed name. ``fetched_at`` and ``landed_at`` are the file's modification time.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_modification_time").alias("modified")))
    folder = F.url_decode(F.element_at(F.split("file", "/"), -2))
    return files.select(
        F.xxhash64("file").alias("document_id"),
        (F.lit(feed_name) if feed_name else folder).alias("feed_name"),
        F.col("file").alias("feed_url"),
        F.col("modified").alias("fetched_at"), F.col("modified").alias("landed_at"),
        F.col("value").alias("body"))


#: Rounds in which entities that refer to others are resolved, and the longest value that
#: is: a few short declarations could otherwise stand for text without bound.
_ENTITY_ROUNDS, _LONGEST_ENTITY = 4, 10_000


def _without_marked_text(body: Column) -> Column:
    """The text with a letter for every CDATA section and without comments, so that tags
    written in them are not taken for markup."""
    bare = F.regexp_replace(F.regexp_replace(body, r"<!--[\s\S]*?-->|(<!\[CDATA\[)[\s\S]*?\]\]>", "$1"), r"<!\[CDATA\[", "x")
    return F.when(body.contains("<!"), bare).otherwise(body)


def _replaced(text: Column, entities: Column) -> Column:
    return F.aggregate(entities, text, lambda t, e: F.replace(t, F.concat(F.lit("&"), e["name"], F.lit(";")), e["value"]))


def _resolved(body: Column) -> Column:
    """The text with the entities that its doctype declares replaced by their values.

    The parser knows only the five entities of XML. In CDATA sections nothing is replaced.
    Values that refer to themselves or grow too long stay unresolved, which makes the
    document malformed.
    """
    doctype = F.regexp_extract(body, _DOCTYPE, 0)
    declared = F.arrays_zip(F.regexp_extract_all(doctype, F.lit(_ENTITY), F.lit(1)).alias("name"),
                            F.regexp_extract_all(doctype, F.lit(_ENTITY), F.lit(2)).alias("value"))

    def resolve(entities: Column, _: Column) -> Column:
        return F.transform(entities, lambda e: F.struct(e["name"].alias("name"), F.when(
            e["value"].contains("&") & (F.length(e["value"]) <= _LONGEST_ENTITY),
            _replaced(e["value"], entities)).otherwise(e["value"]).alias("value")))

    known = F.aggregate(F.sequence(F.lit(1), F.lit(_ENTITY_ROUNDS)), declared, resolve)
    parts = F.split(body, r"(?=<!\[CDATA\[)|(?<=\]\]>)")
    replaced = F.transform(F.array(known), lambda entities: F.array_join(F.transform(
        parts, lambda part: F.when(part.startswith("<![CDATA["), part).otherwise(_replaced(part, entities))), ""))
    return F.when(body.contains("<!ENTITY"), F.get(replaced, 0)).otherwise(body)


def classified_documents(documents: DataFrame) -> DataFrame:
    """Documents with ``reason`` (null when usable) and ``items``, those of all channels.

    Reasons: ``null_body``, ``malformed`` (not well-formed XML), ``not_rss`` (another
    root element). Rejected documents have null items.
    """
    parsed = documents.withColumn("doc", F.from_xml(_resolved(F.col("body")), DOCUMENT_SCHEMA, _XML_OPTIONS))
    root = F.regexp_extract("body", _ROOT_PATTERN, 1)
    markup = _without_marked_text(F.col("body"))
    corrupt = F.col("doc._corrupt_record").isNotNull() | (root == "")
    is_rss = root == "rss"
    items = F.flatten(F.filter(F.transform("doc.channel", lambda c: c["item"]), lambda i: i.isNotNull()))
    first_texts = F.transform(items, lambda i: F.struct(*[F.get(i[f], 0).alias(f) for f in ITEM_FIELDS]))
    return parsed.withColumn(
        "reason",
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(corrupt | (is_rss & (~markup.rlike(_RSS_END_PATTERN) | markup.rlike(_SECOND_PATTERN))), F.lit("malformed"))
        .when(~is_rss, F.lit("not_rss"))).withColumn("items", F.when(F.col("reason").isNull(), first_texts)).drop("doc")


def _items(documents: DataFrame) -> DataFrame:
    return classified_documents(documents).select("document_id", "feed_name", "fetched_at",
                                                  F.posexplode("items").alias("pos", "item"))


def _item_columns() -> list[Column]:
    """The columns of an exploded item."""
    return [F.col("document_id"), F.col("pos").cast("int").alias("pos"), F.col("feed_name"), F.col("fetched_at"),
            F.col("item.title").alias("title"), F.col("item.link").alias("link"), F.col("item.url").alias("url"),
            F.col("item.description").alias("summary"), F.col("item.pubDate").alias("published_raw"),
            parse_rfc2822(F.col("item.pubDate")).alias("published_at")]


def rss_items(documents: DataFrame) -> DataFrame:
    """One row per item of every usable document, repeats across fetches included.

    ``published_at`` is the RFC 2822 ``pubDate`` as a UTC instant (null when invalid,
    empty or absent); ``published_raw`` keeps the text.
    """
    return _items(documents).select(*_item_columns())


def item_link(link: Column | str = "link", url: Column | str = "url") -> Column:
    """An item's link: the link text if non-empty, else its url element (null if neither)."""
    link = F.col(link) if isinstance(link, str) else link
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.nullif(link, F.lit("")), F.nullif(url, F.lit("")))


def classified_items(documents: DataFrame) -> DataFrame:
    """All documents from one parse: a row per item, and one per document without any
    (``pos`` null), with the ``reason`` for which one is rejected: that of the document, or
    ``no_link``."""
    rows = classified_documents(documents).select("document_id", "feed_name", "fetched_at", "reason",
                                                  F.posexplode_outer("items").alias("pos", "item"))
    no_link = F.col("pos").isNotNull() & item_link("item.link", "item.url").isNull()
    return rows.select(*_item_columns(), F.coalesce("reason", F.when(no_link, F.lit("no_link"))).alias("reason"))


def feed_rejects(documents: DataFrame) -> DataFrame:
    """Rejected documents (``pos`` null) and items without a link (``no_link``)."""
    return classified_items(documents).filter(F.col("reason").isNotNull()).select("document_id", "pos", "reason")


def rss_poll_items(documents: DataFrame) -> DataFrame:
    """New items of a run: the first item per link across all feeds, as feed events.

    Order: ``fetched_at, document_id, pos``. Absent title and summary read as ``''``; an
    empty or absent ``pubDate`` reads as the fetch time, an invalid one as null. ``key``
    is the link's 32-bit hash, the news-rss partition key.
    """
    return first_items(rss_items(documents))


def first_items(items: DataFrame) -> DataFrame:
    """The first of the given items per link, see :func:`rss_poll_items`."""
    items = items.withColumn("link", item_link()).filter(F.col("link").isNotNull())
    first = first_per_key(items, "link", ["fetched_at", "document_id", "pos"],
                          ["feed_name", "title", "summary", "published_raw", "published_at"])
    no_date = F.col("published_raw").isNull() | (F.col("published_raw") == "")
    return first.select(
        "link", "document_id", "pos", F.col("feed_name").alias("source"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("summary", F.lit("")).alias("summary"),
        "published_raw",
        F.when(no_date, F.col("fetched_at")).otherwise(F.col("published_at")).alias("published_at"),
        "fetched_at",
        url_hash_key("link").alias("key"))
