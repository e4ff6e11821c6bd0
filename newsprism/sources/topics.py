"""Ingest-topic records: decode, reject, encode and audit.

Records arrive as ``(topic, partition, offset, timestamp, key, value)`` with binary key
and value, the shape a Kafka source delivers. Decoding checks UTF-8 validity first, then
parses the value once into a variant, which tells an absent field from a JSON null.
Encoding writes the producers' wire shape: one JSON object per event with exactly the
channel's fields, nulls written as ``null`` and non-ASCII text unescaped.

The connector itself is a thin call (:func:`write_to_kafka`, :func:`read_kafka_stream`);
everything else works on any DataFrame of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.json_text import object_fields, parse_strict
from newsprism.functions.lexicon import Lexicon, title_category
from newsprism.functions.text import url_hash_key
from newsprism.schemas import API_EVENT_FIELDS, RSS_EVENT_FIELDS, WIRE_FIELDS

API_TOPIC = "news-api"
RSS_TOPIC = "news-rss"


def channel_of(topic: Column | str = "topic") -> Column:
    """``api`` for news-api, ``rss`` for news-rss, null for any other topic."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.when(topic == API_TOPIC, F.lit("api")).when(topic == RSS_TOPIC, F.lit("rss"))


def key_text(key: Column | str = "key") -> Column:
    """A binary key as UTF-8 text; a null key stays null."""
    key = F.col(key) if isinstance(key, str) else key
    return key.cast("string")


def classified_records(records: DataFrame) -> DataFrame:
    """Ingest-topic records with ``channel``, ``event`` (the value as a variant) and
    ``reason`` (null when decodable): ``null_value``, ``not_json`` (invalid UTF-8 or not
    JSON, truncated included) or ``not_object``. Records of other topics are dropped."""
    routed = records.withColumn("channel", channel_of()).filter(F.col("channel").isNotNull())
    valid_utf8 = F.is_valid_utf8("value")
    parsed = routed.withColumn(
        "event", F.when(valid_utf8, parse_strict(F.col("value").cast("string"))))
    is_object = F.coalesce(F.schema_of_variant("event").startswith("OBJECT"), F.lit(False))
    return parsed.withColumn(
        "reason",
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("event").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object")))


def with_wire_fields(decodable: DataFrame) -> DataFrame:
    """Decodable records with ``fields``, the wire fields of their value as texts: null when
    absent or JSON null, JSON text when not a string.

    They come from a generator of one row, which reads the value once; a plain struct
    would be taken apart and read again for each field.
    """
    fields = object_fields(F.col("value").cast("string"), F.col("event"), WIRE_FIELDS)
    return decodable.select("*", F.explode(F.array(fields)).alias("fields"))


def has_field(event: Column, name: str) -> Column:
    """True when the event object holds the key, even with a null value."""
    return F.try_variant_get(event, f"$.{name}", "variant").isNotNull()


def topic_decode(records: DataFrame) -> DataFrame:
    """Decodable records of the two ingest topics as typed event rows."""
    ok = classified_records(records).filter(F.col("reason").isNull())
    return with_wire_fields(ok).select("topic", "partition", "offset", F.col("timestamp").alias("record_time"),
                                       "channel", key_text().alias("key_text"), "fields.*")


def topic_rejects(records: DataFrame) -> DataFrame:
    """Records of the two ingest topics whose value cannot be decoded, with the reason."""
    return (classified_records(records).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason"))


def event_json(fields: tuple[str, ...]) -> Column:
    """The wire JSON of an event with exactly ``fields``, nulls kept as ``null``."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def topic_encode(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Landed events back as keyed topic records, as the producers send them.

    news-api: key is the headline category; news-rss: key is the URL's 32-bit hash
    (null for a null URL). The value holds exactly the channel's fields.
    """
    api = F.col("channel") == "api"
    return events.select(
        F.when(api, F.lit(API_TOPIC)).otherwise(F.lit(RSS_TOPIC)).alias("topic"),
        F.when(api, title_category("title", lexicon)).otherwise(url_hash_key("url")).alias("key"),
        F.when(api, event_json(API_EVENT_FIELDS)).otherwise(event_json(RSS_EVENT_FIELDS)).alias("value"))


def topic_key_audit(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decodable records whose key differs from the key their event implies."""
    decoded = topic_decode(records)
    expected = (F.when(F.col("topic") == API_TOPIC, title_category("title", lexicon))
                .otherwise(url_hash_key("url")))
    return (decoded.withColumn("expected_key", expected)
            .filter(~F.col("key_text").eqNullSafe(F.col("expected_key")))
            .select("topic", "partition", "offset", "key_text", "expected_key"))


def write_topic_files(records: DataFrame, folder: str) -> None:
    """Append ``topic, key, value`` rows as JSON lines under ``{folder}/topic=<name>``.

    A file form of the topic sink, for replays into a landing area and for runs without
    a broker.
    """
    records.write.mode("append").partitionBy("topic").json(folder)


def read_topic_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("key STRING, value STRING, topic STRING").json(folder).select("topic", "key", "value")


def write_to_kafka(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send ``topic, key, value`` rows to Kafka with acknowledgement from all replicas.

    Needs the Spark Kafka connector on the classpath.
    """
    writer = (records.select("topic", F.col("key").cast("binary").alias("key"),
                             F.col("value").cast("binary").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.acks", "all"))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str,
                      topics: tuple[str, ...] = (API_TOPIC, RSS_TOPIC), **options: str) -> DataFrame:
    """The two ingest topics as a stream of records, from the earliest offset.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
