"""A ledger of runs: which steps of a job are finished, so that a stopped run goes on.

Every step of a numbered run writes a folder of its own. Spark marks a folder once all its
files are in place; that mark is the ledger's entry, so an entry never stands for a result
that is not there. A step that broke off leaves a folder without the mark. It is never
read, and the next attempt writes beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class RunLedger:
    """The runs of the job whose lasting folder is ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def finished(self, step: str) -> dict[int, str]:
        """Run number to output folder of every run that finished ``step``, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{step}/run=*/*/_SUCCESS")
        marks = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        found: dict[int, str] = {}
        for folder in sorted(mark.getPath().getParent().toString() for mark in marks):
            found.setdefault(int(folder.split("/run=")[-1].split("/")[0]), folder)
        return dict(sorted(found.items()))

    def step(self, name: str, run: int, rows: Callable[[], DataFrame], **options: str) -> str:
        """The output folder of a step; ``rows`` are computed only if it is not finished.

        ``options`` are those of the writer, with ``format`` and ``partitionBy`` among them.
        """
        done = self.finished(name).get(run)
        if done is None:
            done = f"{self.root}/{name}/run={run:09d}/{uuid.uuid4().hex}"
            rows().write.save(done, **{"format": "parquet"} | options)
        return done
