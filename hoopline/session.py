"""SparkSession setup with recommended settings. None of the settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from hoopline.sources.scratch import is_local_mode

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages can be several hundred KB, so the default batch of 4,096 rows could cause an OOM.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile methods above this size; smaller ones are faster for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of each column operation is slow for 50-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # On local disk, the default checkpoint file manager spawns subprocesses for each file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("hoopline")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local_mode(spark):
        current_conf = spark.conf.getAll
        for name, value in _local_settings(
            spark.sparkContext.defaultParallelism
        ).items():
            spark.conf.set(name, current_conf.get(name, value))
    return spark
