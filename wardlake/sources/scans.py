"""Helpers for inspecting file scans before execution and tuning their partition counts."""

from pyspark.sql import DataFrame

_TASK_BYTES = 128 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20
_OPEN_COST_BYTES = 64 * 2**10


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``uri`` of each input file, and the file count. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray(uris).toSeq()
    return DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    ).toDF("uri"), len(uris)


def estimate_scan_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def coalesce_small_files(df: DataFrame, num_files: int) -> DataFrame:
    """Coalesce a scan of many small files based on their actual size.

    Spark assumes an open cost of 4 MB per file. That creates one task per 32 small files, and each task would then
    write its own tiny output files.
    """
    num_partitions = (
        estimate_scan_bytes(df) + num_files * _OPEN_COST_BYTES
    ) // _TASK_BYTES
    return df.coalesce(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan too small to split, to parallelize expensive parsing. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_scan_bytes(df) < parallelism * _MIN_SPLIT_BYTES // 2
        else df
    )
