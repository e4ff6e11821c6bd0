"""Session settings and the shared work folder.

Jobs that write intermediate or final tables place them under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes written data with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, ANSI-safe parsing via try_ functions,
#: adaptive execution for partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


#: Session setting that names a lasting output folder of the jobs.
OUTPUT_SETTING = "newsprism.output.dir"


def build_session(master: str | None = None, app_name: str = "newsprism",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the folder set on
    the SparkContext. Raises when neither is set: jobs must not invent a machine-local
    folder on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """The output folder of ``job``: its own one under the folder that the setting
    ``newsprism.output.dir`` names, where later runs go on from earlier ones. Without the
    setting, a fresh folder for this run under the shared checkpoint folder."""
    lasting = spark.conf.get(OUTPUT_SETTING, None)
    if lasting:
        return f"{lasting.rstrip('/')}/{job}"
    return scratch_dir(spark, job, run_id)


def scratch_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for tables that only this run reads, under the shared checkpoint
    folder: a lasting output folder never holds them, so a later run never meets them."""
    return f"{checkpoint_root(spark)}/newsprism/{job}/{run_id or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the session's checkpoint folder; set one only when none is configured.

    On a cluster the folder must be configured up front and this raises when it is not.
    In local mode (one machine, where a local folder is shared by every task) a fresh
    temporary folder, or ``fallback``, is set instead.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if fallback is None:
            if not spark.sparkContext.master.startswith("local"):
                raise
            fallback = tempfile.mkdtemp(prefix="newsprism-checkpoint-")
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure a checkpoint folder exists.

    Time text without a zone is UTC and hours and dates are UTC hours and dates, so every
    job runs with a UTC session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object with a repeated key is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ensure_checkpoint_dir(spark)
    return spark
