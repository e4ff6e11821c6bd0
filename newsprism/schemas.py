"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: landed JSON lines and topic values are read with these types, so a
stray field or a malformed file can never change the shape of a job's output.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire fields of an article event, in the order the producers write them.
API_EVENT_FIELDS = ("title", "description", "url", "image", "source", "published_at",
                    "timestamp", "api_source", "consumer_timestamp")
RSS_EVENT_FIELDS = ("title", "url", "summary", "source", "published_at", "timestamp",
                    "rss_source", "consumer_timestamp")

#: The eleven text fields an event may carry, over both channels.
WIRE_FIELDS = ("title", "description", "summary", "url", "image", "source", "published_at",
               "timestamp", "api_source", "rss_source", "consumer_timestamp")

#: Landed events: the channel (from the landing folder) plus every wire field as text.
LANDED_EVENT = T.StructType(
    [T.StructField("channel", T.StringType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in WIRE_FIELDS])

#: Landed JSON lines inside a channel folder: the channel comes from the folder name.
LANDED_LINE = T.StructType([T.StructField(name, T.StringType(), True) for name in WIRE_FIELDS])

API_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("provider", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), True),
])

FEED_DOCUMENT = T.StructType([
    T.StructField("document_id", T.LongType(), False),
    T.StructField("feed_name", T.StringType(), False),
    T.StructField("feed_url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

#: A record as a stream source of the ingest topics delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

LEXICON = T.StructType([
    T.StructField("word_list", T.StringType(), False),
    T.StructField("priority", T.IntegerType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("keyword", T.StringType(), False),
])

#: The typed, categorised article table the analyses share.
ARTICLE = T.StructType([
    T.StructField("channel", T.StringType(), False),
    T.StructField("provider", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("summary", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("image", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("published_raw", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("category", T.StringType(), True),
])

#: Tables by name, for readers that want the declared schema rather than the file's.
TABLES = {
    "landed_events": LANDED_EVENT,
    "api_responses": API_RESPONSE,
    "api_followups": API_RESPONSE,
    "feed_documents": FEED_DOCUMENT,
    "topic_records": TOPIC_RECORD,
    "lexicon": LEXICON,
}
