"""Library-specific Spark settings. Pass them with ``--conf`` or set them on the session."""

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    """A session config key and its default value."""

    key: str
    default: Value

    def of(self, spark: SparkSession) -> Value:
        """Return the session's value for this setting, or the default if it is unset."""
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# Minimum row count at which a key is treated as hot and distributed across tasks.
HOT_KEY_ROWS = Setting("spark.noticemill.hotKeyRows", 50_000)

# Maximum measured size at which a table is broadcast.
BROADCAST_BYTES = Setting("spark.noticemill.broadcastBytes", 32 * 1024**2)

# Hot key detection is skipped for input files below this size. Spark would not split them either.
SMALL_INPUT_BYTES = Setting("spark.noticemill.smallInputBytes", 4 * 1024**2)

# Target number of rows for each task to group or sort, where tasks are sized by row count.
TASK_ROWS = Setting("spark.noticemill.taskRows", 1_000_000)

# Maximum bytes of new files read per streaming micro-batch.
STREAM_BATCH_BYTES = Setting("spark.noticemill.streamBatchBytes", 256 * 1024**3)

# The catalog database in which tables are registered under their plain names.
CATALOG_DATABASE = Setting("spark.noticemill.catalogDatabase", "")
