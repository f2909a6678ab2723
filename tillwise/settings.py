"""Size limits read from the Spark config. They may affect the query plan, but never the result."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.tillwise.hotKeyRows", 100_000)

# Rows per task for high-cardinality aggregations (about as many groups as rows).
TASK_ROWS = IntSetting("spark.tillwise.taskRows", 500_000)

# Broadcast threshold for a table's measured size. Larger tables are shuffled or joined in blocks.
BLOCK_BYTES = IntSetting("spark.tillwise.blockBytes", 64 * 1024 * 1024)

# Memory limit for the SVD basis (about 14 kB per product). Catalogs that exceed it are rejected.
BASIS_BYTES = IntSetting("spark.tillwise.basisBytes", 4 * 1024**3)

# Maximum input bytes per streaming micro-batch.
BATCH_BYTES = IntSetting("spark.tillwise.batchBytes", 64 * 1024**3)

# Number of customer buckets in a new store. Bucketing lets a small load read only a subset.
STORE_BUCKETS = IntSetting("spark.tillwise.storeBuckets", 16)
