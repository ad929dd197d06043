"""Performance settings read from the Spark session configuration. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.orderlake.broadcastBytes", 64 * 1024 * 1024)

# Minimum rows per slice when a group is split across tasks.
MIN_SLICE_ROWS = Setting("spark.orderlake.minSliceRows", 2000)

# Minimum partition size for a table snapshot. Smaller tables are not partitioned.
PART_BYTES = Setting("spark.orderlake.partBytes", 128 * 1024 * 1024)

# Maximum input bytes per task for jobs whose rows are much larger in memory than on disk.
TASK_BYTES = Setting("spark.orderlake.taskBytes", 8 * 1024 * 1024)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
