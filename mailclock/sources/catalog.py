"""Read the campaign tables from tables or views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mailclock.sources.schemas import check_schema


class Catalog:
    """A source that looks up tables by name in the Spark catalog.

    Args:
        prefix: prepended to each table name, such as a database (``"crm."``) or a tenant (``"north_"``).
        tables: full-name overrides for tables that do not follow that pattern.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str = "",
        tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._prefix = prefix
        self._tables = dict(tables or {})

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``SchemaError`` if a column is missing or has the wrong type."""
        df = self.spark.table(self._tables.get(name, self._prefix + name))
        check_schema(df, name)
        return df
