"""Running streaming queries and publishing their results as versioned tables.

A live aggregate is kept in Spark's checkpointed state store. After each micro-batch,
``foreachBatch`` writes the whole current result (plus any derived view, such as a
ranked top 20) to ``{output}/batch=<id>``. A replayed batch overwrites its own folder with
the same content, so the output is idempotent, and a reader takes the newest complete
version, so it never sees a partial one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsprism.schemas import TABLES


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` in ``base_dir``.

    A table stored as a folder ``{name}.parquet/`` is streamed file by file: part files
    landing in it later are picked up by later micro-batches. A table stored as a single
    file is read from its parent folder with a name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    remote = "://" in path and not path.startswith("file:")
    if remote or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


#: State store for seen-key sets and running counts that can reach millions of keys:
#: RocksDB keeps them off the JVM heap, and changelog checkpointing uploads only changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store when the session still has Spark's default provider."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)


def start(df: DataFrame, checkpoint: str, *, output_mode: str = "append",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          sink: str | None = None, path: str | None = None, partition_by: list[str] | None = None,
          once: bool = True, interval: str = "5 minutes",
          options: dict[str, str] | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint.

    ``once`` drains what is available and stops (``availableNow``); otherwise the query
    runs a micro-batch every ``interval``.
    """
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink or "parquet")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    return writer.start(path) if path else writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a run-once query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: Versions of an output that stay when newer ones are published.
KEPT_VERSIONS = 3


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def drop_old_versions(spark: SparkSession, written: list[int], folders: list[str]) -> None:
    """Delete all but the last few of the versions ``written`` by this run."""
    while len(written) > KEPT_VERSIONS:
        old = written.pop(0)
        for folder in folders:
            files, version = _files(spark, f"{folder}/batch={old:012d}")
            files.delete(version, True)


def publish_versions(output: str, views: dict[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function writing each view of the batch result to
    ``{output}/{view}/batch=<id>``. Of the versions that it wrote, the last few stay."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, view in views.items():
                view(batch).write.mode("overwrite").parquet(f"{output}/{name}/batch={batch_id:012d}")
        finally:
            batch.unpersist()
        written.append(batch_id)
        drop_old_versions(batch.sparkSession, written, [f"{output}/{name}" for name in views])

    return write


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version written by :func:`publish_versions`.

    Spark marks a folder as complete when all its files are in place; a version without
    the mark is still being written, or its writer failed.
    """
    files, root = _files(spark, folder)
    names = sorted((s.getPath().getName() for s in files.listStatus(root)), reverse=True) if files.exists(root) else []
    for name in names:
        if name.startswith("batch=") and files.exists(_files(spark, f"{folder}/{name}/_SUCCESS")[1]):
            return spark.read.parquet(f"{folder}/{name}")
    raise FileNotFoundError(f"no complete version under {folder}")
