"""Performance settings read from the Spark session config. None of them affects exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Keys with more input or output rows than this are split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.tallymill.hotKeyRows", 50_000)

# Target number of rows per task for stages that hold their rows in memory.
TASK_ROWS = Setting("spark.tallymill.taskRows", 500_000)

# Maximum size of vector or matrix data to broadcast.
BROADCAST_BYTES = Setting("spark.tallymill.broadcastBytes", 32 << 20)

# Maximum size of vector data that a task holds at once from either side of a search.
BLOCK_BYTES = Setting("spark.tallymill.blockBytes", 32 << 20)
