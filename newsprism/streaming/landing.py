"""From the ingest topics to the landing zone, and the live snapshot of latest events.

``topic_to_landing`` is two streaming queries over the same records, each with its own
checkpoint and Spark's exactly-once file sink: decodable records append JSON lines
partitioned by channel, undecodable ones append to a rejects table. A failed write fails
the micro-batch, which is replayed from the checkpointed offsets; empty micro-batches
write no files.

``live_snapshot`` keeps, per channel, the 50 most recently arrived events. Each
micro-batch unions the previous snapshot with the new rows, cuts to 50 per channel and
writes a new version; a reader always takes the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.functions.times import iso_text
from newsprism.operators.cards import SNAPSHOT_SIZE, latest_per_channel
from newsprism.schemas import LANDED_LINE, WIRE_FIELDS
from newsprism.sources.topics import classified_records, has_field, with_wire_fields
from newsprism.streaming.runner import drain, drop_old_versions, latest_version, start

LANDING_COLUMNS = ("topic", "partition", "offset", "channel", *WIRE_FIELDS)


def landing_rows(records: DataFrame) -> DataFrame:
    """Decodable records as landing rows, stamped with the consume time.

    ``consumer_timestamp`` is kept whenever the event carries the key (even as null);
    otherwise it is the time the job read the record, as UTC ISO text.
    """
    ok = classified_records(records).filter(F.col("reason").isNull())
    consumed = (F.when(has_field(F.col("event"), "consumer_timestamp"), F.col("fields.consumer_timestamp"))
                .otherwise(iso_text(F.current_timestamp())))
    return with_wire_fields(ok).select(
        "topic", "partition", "offset", "channel",
        *[f"fields.{f}" for f in WIRE_FIELDS if f != "consumer_timestamp"], consumed.alias("consumer_timestamp"))


def landing_rejects(records: DataFrame) -> DataFrame:
    return (classified_records(records).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason"))


def topic_to_landing(spark: SparkSession, records: DataFrame, landing: str, rejects: str,
                     checkpoints: str, once: bool = True, interval: str = "5 minutes",
                     fmt: str = "json", compression: str | None = None):
    """Start (and, when ``once``, drain) the landing and rejects queries.

    The landing area is JSON lines by default; ``fmt="parquet"`` lands columnar files,
    and ``compression`` (``gzip``, ``zstd``, ...) compresses either.
    """
    options = {"compression": compression} if compression else None
    queries = [
        start(landing_rows(records), f"{checkpoints}/landing", sink=fmt, path=landing,
              partition_by=["channel"], once=once, interval=interval, options=options),
        start(landing_rejects(records), f"{checkpoints}/rejects", sink="parquet", path=rejects,
              once=once, interval=interval),
    ]
    if once:
        for q in queries:
            drain(q)
    return queries


def read_landing_rows(spark: SparkSession, landing: str, fmt: str = "json") -> DataFrame:
    """Landed rows with their topic coordinates, every field as text."""
    schema = ("topic STRING, partition INT, offset BIGINT, "
              + ", ".join(f"{f} STRING" for f in WIRE_FIELDS))
    return spark.read.schema(schema + ", channel STRING").format(fmt).load(landing).select(*LANDING_COLUMNS)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed events of both channel folders, every field as text.

    Either channel folder may be missing or empty; a missing landing area reads as an
    empty table.
    """
    schema = T.StructType([*LANDED_LINE.fields, T.StructField("channel", T.StringType())])
    try:
        df = spark.read.schema(schema).json(landing)
    except Exception as err:  # a landing area that does not exist yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select("channel", *WIRE_FIELDS)


def union_events(*frames: DataFrame) -> DataFrame:
    """Union event frames of either channel by column name.

    The two channels carry different field sets (API events have ``description`` and
    ``image``, RSS events ``summary``); missing columns become null and the result has
    the landed-event columns in their usual order.
    """
    if not frames:
        raise ValueError("no event frames to union")
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    for name in ("channel", *WIRE_FIELDS):
        if name not in merged.columns:
            merged = merged.withColumn(name, F.lit(None).cast("string"))
    return merged.select("channel", *WIRE_FIELDS)


def snapshot_json(latest: DataFrame) -> DataFrame:
    """One row per channel: its snapshot as a JSON array, newest first (at most 50 rows)."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", *WIRE_FIELDS)))
    events = F.transform(ordered, lambda e: e.dropFields("rank"))
    return latest.groupBy("channel").agg(
        F.to_json(events, {"ignoreNullFields": "false"}).alias("value"))


def write_snapshot(latest: DataFrame, folder: str) -> None:
    """Write each channel's snapshot as one JSON-array document under ``channel=<c>``."""
    snapshot_json(latest).coalesce(1).write.mode("overwrite").partitionBy("channel").text(folder)


def live_snapshot(spark: SparkSession, events: DataFrame, work: str, n: int = SNAPSHOT_SIZE,
                  once: bool = True):
    """Maintain per-channel snapshots of the ``n`` newest events from a landing stream.

    Versions live at ``{work}/versions/batch=<id>``; the ranked rows of each version are
    kept beside it as Parquet so the next micro-batch can extend them. Of the versions that
    this run wrote, the last few stay.
    """
    written: list[int] = []

    def refresh(batch: DataFrame, batch_id: int) -> None:
        previous = _previous_rows(spark, f"{work}/rows", batch_id)
        merged = batch.select("channel", *WIRE_FIELDS)
        if previous is not None:
            merged = previous.unionByName(merged)
        latest = latest_per_channel(merged, n).persist()
        latest.write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id:012d}")
        write_snapshot(latest, f"{work}/versions/batch={batch_id:012d}")
        latest.unpersist()
        written.append(batch_id)
        drop_old_versions(spark, written, [f"{work}/rows", f"{work}/versions"])

    query = start(events, f"{work}/checkpoint", foreach_batch=refresh, once=once)
    if once:
        drain(query)
    return query


def _previous_rows(spark: SparkSession, folder: str, batch_id: int):
    """Ranked rows of the version before ``batch_id``.

    Micro-batch ids are consecutive, so the previous version is read directly; only when
    it is missing (a batch that wrote nothing) are the versions listed.
    """
    if batch_id == 0:
        return None
    missing = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
    try:
        return spark.read.parquet(f"{folder}/batch={batch_id - 1:012d}").select("channel", *WIRE_FIELDS)
    except Exception as err:
        if not any(m in str(err) for m in missing):
            raise
    try:
        versions = spark.read.parquet(folder).select("batch").distinct()
        older = versions.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    except Exception as err:
        if not any(m in str(err) for m in missing):
            raise
        return None
    if older is None:
        return None
    return spark.read.parquet(f"{folder}/batch={int(older):012d}").select("channel", *WIRE_FIELDS)


def latest_snapshot_rows(spark: SparkSession, work: str) -> DataFrame:
    """Ranked rows of the newest snapshot version."""
    return latest_version(spark, f"{work}/rows")
