"""The trend report kept up to date from newly landed news alone.

Every increment (a UTC day of landing) is reduced to counts that add up, kept in a table
with one partition an increment. Bringing the report up to date reads the new rows and the
stored counts, never older landed rows, and running an increment again replaces its own
counts with the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.partials import partial_counts, report_lists, running_totals


def store_counts(events: DataFrame, lexicon: Lexicon, table_dir: str) -> None:
    """Store the counts of the increments that ``events`` hold whole."""
    landed = events.withColumn("landing_day", F.to_date(parse_instant("consumer_timestamp")))
    (partial_counts(landed, lexicon, parse_instant("timestamp"), "landing_day").hint("rebalance", "landing_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(table_dir))


def report_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report as it stood after every stored increment, rows without a landing day
    first: new and total rows, top words, source shares and hourly volume."""
    stored = spark.read.schema("kind string, name string, n long, landing_day date").parquet(table_dir)
    # One row per increment: their number, not that of the news, grows in this window.
    days = stored.select("landing_day").distinct().withColumn("at", F.row_number().over(Window.orderBy("landing_day")))
    known = days.withColumnRenamed("landing_day", "day")
    partials = stored.join(known, F.col("landing_day").eqNullSafe(F.col("day"))).drop("day")
    totals = running_totals(partials)
    rows = partials.where("kind = 'rows'").select("at", "landing_day", F.col("n").alias("new_rows"))
    sums = totals.where("kind = 'rows'").select("at", F.col("n").alias("total_rows"))
    lists = report_lists(totals, "at")
    filled = [F.coalesce(c, F.array().cast(lists.schema[c].dataType)).alias(c) for c in lists.columns if c != "at"]
    return rows.join(sums, "at").join(lists, "at", "left").select("landing_day", "new_rows", "total_rows", *filled)
