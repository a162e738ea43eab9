"""Size-based tuning helpers that use Spark's plan statistics without triggering a job."""

from pyspark.sql import DataFrame, SparkSession

# Expected ratio of in-memory size to Parquet size for an HTML column.
_COMPRESSION_RATIO = 16

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes of text per Arrow batch. A Python worker needs several times this much memory to process it.
BATCH_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_known_size(df: DataFrame) -> bool:
    """Return whether a size estimate is available. Some sources, such as Kafka, report none."""
    return estimated_bytes(df) < df.sparkSession._jconf.defaultSizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, allowing for highly compressed files."""
    return estimated_bytes(df) * _COMPRESSION_RATIO <= broadcast_limit(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to produce one split per core.

    Use before expensive per-row work. Large inputs are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if estimated_bytes(df) >= cores * spark._jconf.filesOpenCostInBytes():
        return df
    return df.repartition(cores)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``; a batch's last row may exceed it.

    Spark reads this session setting at execution time, which may be long after this call, so it is
    left set. An existing session value is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df
