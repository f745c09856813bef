"""Default Spark session settings. They affect only performance and logging, never job results."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Redact the secret keys used for privacy noise from query plans and event logs.
    "spark.sql.redaction.string.regex": "secret-key:[0-9a-f]+",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, so executors can skip the class lookup when compiling each stage.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(
    name: str = "wardlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The cluster sets master, memory and shuffle partitions."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_local_settings(cores: int, memory: str = "6g") -> dict[str, str]:
    """Return extra settings for local mode, where cluster defaults create unnecessary tasks and files."""
    java_options = [
        f"-Xms{memory}",
        "-XX:+UseParallelGC",
        "-XX:MetaspaceSize=512m",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file it creates.
        java_options.append("-Djdk.lang.Process.launchMechanism=VFORK")
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": " ".join(java_options),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
