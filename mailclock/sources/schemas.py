"""Table schemas and schema validation for the campaign database."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COUNTS = "stored_counts"
CLASSIFICATION = "stored_classification"
TRIGGERS = "stored_triggers"

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "activity": _table(
        id=_BIGINT,
        userid=_BIGINT,
        listid=_BIGINT,
        campaignid=_BIGINT,
        probeid=_INT,
        dt=_TIME,
    ),
    "campaigns": _table(
        id=_BIGINT, run_dt=_TIME, listid=_BIGINT, kind=_TEXT, title=_TEXT
    ),
    "campaign_starts": _table(campaignid=_BIGINT, start_date=_TIME),
    "crm_customers": _table(id=_BIGINT, country_id=_INT),
    "locales": _table(userid=_BIGINT, myscountryid=_INT, myslocaleid=_INT),
    "mail_lists": _table(id=_BIGINT, tablename=_TEXT, country_id=_INT),
    "mail_users": _table(
        id=_BIGINT, listid=_BIGINT, flow_state=_INT, segment1_count=_BIGINT
    ),
    "optins": _table(userid=_BIGINT, mysoptinprefid=_INT),
    "taxonomy": _table(userid=_BIGINT, mails_viewed=_BIGINT),
    COUNTS: _table(
        id=_BIGINT,
        userid=_BIGINT,
        created_dt=_TIME,
        modified_dt=_TIME,
        count_opens=_BIGINT,
        for_weekday=_INT,
        for_hourofday=_INT,
        listid=_BIGINT,
    ),
    CLASSIFICATION: _table(
        id=_BIGINT,
        userid=_BIGINT,
        created_dt=_TIME,
        modified_dt=_TIME,
        preferred_weekday=_TEXT,
        preferred_hour=_TEXT,
        from_dt=_TIME,
        to_dt=_TIME,
        listid=_BIGINT,
        perfect_hour=_TEXT,
        myslocaleid=_INT,
        has_default=_INT,
    ),
    TRIGGERS: _table(
        campaignid=_BIGINT,
        start_dt=_TIME,
        enabled=_INT,
        reqconfirm=_INT,
        state=_INT,
        xml=_TEXT,
    ),
}


class Source(Protocol):
    """Interface for reading tables by name from an export, a database or published results."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the table called ``name``."""


class SchemaError(ValueError):
    """Raised when a column is missing or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaError` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match the table's schema, filling missing columns with null."""
    input_columns = {name.lower() for name in df.columns}
    return df.select(
        *[
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in SCHEMAS[table]
        ]
    )
