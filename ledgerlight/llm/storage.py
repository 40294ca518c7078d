"""Intermediate tables of a job, kept under the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.session import checkpoint_root

# Texts that travel to a Python worker at once: long documents then still fit its memory.
TEXTS_PER_BATCH = 1000


def limit_batches(spark: SparkSession) -> None:
    """Send at most ``TEXTS_PER_BATCH`` rows to a Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


class Workspace:
    """Tables that one job writes and reads again, in a folder of its own.

    Writing a table cuts its lineage: a lost executor costs only the tasks since
    the write. ``drop`` removes a table of this workspace once nothing reads it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/ledgerlight-llm/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name not in self._made:
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._made.discard(name)
