"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import functools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import configured_checkpoint_root, scratch_folder

# Settings of every step: shuffle files go early, and Python workers get rows in batches of little memory.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="corpus-scratch-")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new table under ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder; a cluster
    must name a shared one.
    """
    if configured_checkpoint_root(spark) is None:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(_local_root())
    return scratch_folder(spark, purpose)


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet and read it back: computed once, safe from lost executors."""
    folder = new_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


class StepTables:
    """Intermediate tables that are removed once later steps have read them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, str] = {}

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Like ``written``; the shuffle files behind the table go as soon as it stands."""
        conf = self._spark.conf
        before = {key: conf.get(key, None) for key in STEP_SETTINGS}
        try:
            for key, value in STEP_SETTINGS.items():
                conf.set(key, value)
            self._folders[name] = folder = new_folder(self._spark, name)
            frame.write.option("compression", "zstd").parquet(folder)
        finally:
            for key, value in before.items():
                conf.unset(key) if value is None else conf.set(key, value)
        return self._spark.read.schema(frame.schema).parquet(folder)

    def remove(self, *names: str) -> None:
        """Remove the tables of these names, or all that are left."""
        context = self._spark.sparkContext
        for name in names or list(self._folders):
            path = context._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
