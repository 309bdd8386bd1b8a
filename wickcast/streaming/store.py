"""A feature store updated from a stream of change batches."""

from pyspark.sql import DataFrame, SparkSession

from wickcast.operators.cleaning import get_latest_changes
from wickcast.schema import CHANGE_SCHEMA, EXPORT_COLUMNS, KEY_COLUMNS
from wickcast.sources.keyed_table import KeyedTable
from wickcast.streaming.job import StreamJob


class LiveStore(StreamJob):
    """Upserts each change unless the store already has a newer version for its key."""

    schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.store = KeyedTable(spark, f"{location}/store", version=["change_id"])

    def load(self, df: DataFrame) -> None:
        """Load the initial rows. Their ``change_id`` is NULL, so any change takes precedence."""
        self.store.upsert(
            df.selectExpr(*KEY_COLUMNS, "bigint(NULL) AS change_id", *EXPORT_COLUMNS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(get_latest_changes(batch))

    def read(self) -> DataFrame:
        return self.store.read()
