"""A landing area that forgets old days without ever showing half of one.

The area is what its newest manifest lists: deliveries, each with its channels and days.
Expiring days first publishes a manifest without them, so from then on no reader sees
them; only then are files deleted. A run that stops in between leaves files that nothing
lists. This class deletes only what it landed itself. Files of earlier runs that are no
longer listed are named by ``unlisted`` for whoever administers the storage to delete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.times import parse_instant
from newsprism.plans.runs import RunLedger
from newsprism.schemas import TABLES

RETENTION_DAYS = 7
MANIFEST = "delivery string, channel string, landing_day date, rows long"


class LandingArea:
    """The landing area under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ledger = spark, RunLedger(spark, root)
        self.data = f"{self.ledger.root}/data"
        #: Deliveries landed by this object; only their files may it delete.
        self._landed: set[str] = set()

    def manifest(self) -> DataFrame:
        """Rows per delivery, channel and landing day of what the area holds now."""
        versions = list(self.ledger.finished("manifest").values())
        return self.spark.read.schema(MANIFEST).parquet(versions[-1]) if versions else self.spark.createDataFrame([], MANIFEST)

    def _publish(self, entries: DataFrame) -> None:
        self.ledger.step("manifest", max(self.ledger.finished("manifest"), default=0) + 1, lambda: entries.coalesce(1))

    def _stored(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES["landed_events"])
        return self.spark.read.schema(f"{columns}, delivery string, landing_day date").option("basePath", self.data).parquet(self.data)

    def land(self, events: DataFrame) -> None:
        """Append events, compressed, by channel and UTC day of consumption."""
        delivery = uuid.uuid4().hex
        self._landed.add(delivery)
        day = F.to_date(parse_instant("consumer_timestamp"))
        (events.withColumn("landing_day", day).hint("rebalance", "channel", "landing_day")
         .write.partitionBy("channel", "landing_day").parquet(f"{self.data}/delivery={delivery}", compression="zstd"))
        landed = self._stored().where(F.col("delivery") == delivery).groupBy("delivery", "channel", "landing_day").agg(F.count("*").alias("rows"))
        self._publish(self.manifest().union(landed))

    def read(self) -> DataFrame:
        """The landed events; a row landed several times is there as often."""
        stored, listed = self._stored(), self.manifest()
        same = [stored[c].eqNullSafe(listed[c]) for c in ("delivery", "channel", "landing_day")]
        return stored.join(listed, same, "left_semi").select(*TABLES["landed_events"].fieldNames())

    def expire(self, today: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
        """Drop the days more than ``days`` before ``today``: ``channel, landing_day, rows,
        expired``, as they were before. Rows without a landing day stay. Doing it again
        for the same date changes nothing."""
        old = F.coalesce(F.col("landing_day") < F.lit(today - dt.timedelta(days=days)), F.lit(False))
        before = self.manifest()
        if not before.where(old).isEmpty():
            self._publish(before.where(~old))
            # Channels and days of this object's own deliveries: a few folders each.
            for row in before.where(old & F.col("delivery").isin(*self._landed)).toLocalIterator():
                self._delete(f"delivery={row.delivery}/channel={row.channel}/landing_day={row.landing_day}")
        return before.groupBy("channel", "landing_day").agg(F.sum("rows").alias("rows")).withColumn("expired", old)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.data}/{folder}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def unlisted(self) -> DataFrame:
        """Folders that hold files which no reader sees: expired days of earlier runs, and
        deliveries that broke off. ``delivery, channel, landing_day``."""
        stored, listed = self._stored().select("delivery", "channel", "landing_day").distinct(), self.manifest()
        return stored.join(listed, [stored[c].eqNullSafe(listed[c]) for c in stored.columns], "left_anti")
