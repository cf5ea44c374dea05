"""A Parquet export of the campaign database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mailclock.sources.schemas import check_schema


class Export:
    """A source that reads each table from ``<folder>/<name>.parquet``, either a file or a directory.

    On first read, a table's schema is validated and its files are listed. Later reads reuse that
    listing, so a job sees a consistent snapshot of each table.

    ``paths`` overrides the location of individual tables. Pointing ``activity`` at an
    :class:`~mailclock.sources.event_store.EventStore` enables partition pruning for lookback windows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._folder = folder
        self._paths = dict(paths or {})
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``SchemaError`` if a column is missing or has the wrong type."""
        if name not in self._opened:
            df = self.spark.read.parquet(
                self._paths.get(name, f"{self._folder}/{name}.parquet")
            )
            check_schema(df, name)
            self._opened[name] = df
        return self._opened[name]
