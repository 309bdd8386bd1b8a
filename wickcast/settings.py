"""Job defaults and sizing limits configurable through the Spark session."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

# Seconds per candle, by interval name.
Steps = Mapping[str, int]
STANDARD_STEPS: Steps = {
    "1s": 1,
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "1h": 3_600,
    "4h": 14_400,
    "1d": 86_400,
}
DAY = 86_400

# The feature job reads two years so that every indicator is warmed up for the retained year.
HISTORY_DAYS = 730
RETENTION_DAYS = 365

# The forecasting task: from the last 16 candles, predict the direction 16 candles ahead. Moves
# within the threshold have no direction.
INTERVAL = "15m"
WINDOW = 16
HORIZON = 16
THRESHOLD = 0.0015
NUM_FOLDS = 5
SEED = 42
CLASS_NAMES = ("DOWN", "UP")
BASELINE = "Random Walk"


class ConfigLimit(NamedTuple):
    """A positive integer limit that can be overridden in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be positive, not {value}")
        return value


# Rows per window partition within a series.
SEGMENT_ROWS = ConfigLimit("spark.wickcast.segmentRows", 65_536)
# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = ConfigLimit("spark.wickcast.broadcastRows", 1_000_000)
# Samples aggregated per task within a series. Does not affect the trained models.
TASK_SAMPLES = ConfigLimit("spark.wickcast.taskSamples", 100_000)
# Days per period of a new keyed table. Its files are sorted by period, then by series.
TABLE_PERIOD_DAYS = ConfigLimit("spark.wickcast.table.periodDays", 30)
# Approximate maximum rows per keyed table file. Updating one row rewrites its whole file.
TABLE_FILE_ROWS = ConfigLimit("spark.wickcast.table.fileRows", 500_000)
# Number of state partitions for the score monitor, fixed at first start. Allow one per ten
# million scores expected over its lifetime.
MONITOR_PARTITIONS = ConfigLimit("spark.wickcast.monitor.statePartitions", 16)
