"""Scratch storage in the cluster's shared checkpoint folder.

Data written there survives executor loss. The library never cleans it up.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    If unset, local mode falls back to a temporary folder. The setting is required on a cluster,
    where executors cannot access the driver's local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hoopline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike ``checkpoint()``, a table supports column pruning and has accurate size statistics. A
    checkpoint inherits its plan's size estimate, which iterative joins inflate until planning stalls.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "step"))
