"""I/O for landed pages, keyed Parquet tables, CSV files and relational databases."""

from typing import Protocol

from pyspark.sql import DataFrame


class Store(Protocol):
    """Feature store interface, implemented by ``KeyedTable`` and ``DatabaseStore``."""

    @property
    def name(self) -> str:
        """The source identifier recorded in saved models. Never contains credentials."""

    def read(self) -> DataFrame: ...

    def upsert(self, batch: DataFrame) -> None: ...
