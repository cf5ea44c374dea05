"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailclock.sources.schemas import SCHEMAS

NOW = datetime(2024, 1, 31)
SEND, OPEN, CLICK = 0, -1, 4

Record = Mapping[str, object] | Sequence[object]

_ids = count(1)
parse_datetime = datetime.fromisoformat


def make_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named schema from dicts or tuples in column order. Missing values are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, schema)


def table(spark: SparkSession, name: str, records: Iterable[Record] = ()) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_export(export_dir: Path, **tables: Iterable[Record]) -> str:
    """Write a Parquet export and return its path. Unspecified tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def make_event(
    userid: int | None,
    probeid: int | None,
    dt: str | datetime | None,
    **overrides: object,
) -> dict:
    """Build an activity row with a unique ID, defaulting to list 1 and campaign 1."""
    event_time = parse_datetime(dt) if isinstance(dt, str) else dt
    return {
        "id": next(_ids),
        "userid": userid,
        "listid": 1,
        "campaignid": 1,
        "probeid": probeid,
        "dt": event_time,
        **overrides,
    }


def cell(
    userid: int | None,
    weekday: int | None,
    hour: int | None,
    opens: int | None,
    **overrides: object,
) -> dict:
    """Build a counts table row with a unique ID, defaulting to list 1."""
    slot = {"for_weekday": weekday, "for_hourofday": hour}
    return {
        "id": next(_ids),
        "userid": userid,
        "listid": 1,
        "count_opens": opens,
        **slot,
        **overrides,
    }


def make_payload(**parameters: object) -> str:
    """Build a well-formed XML trigger payload."""
    elements = (
        f'<PARAM NAME="{name.upper()}"><![CDATA[{value}]]></PARAM>'
        for name, value in parameters.items()
    )
    return f"<NONAME><PARAMS>{''.join(elements)}</PARAMS></NONAME>"


def trigger(
    campaignid: int | None, start: str | None, xml: str | None, **overrides: object
) -> dict:
    """Build a trigger queue row that is active by default."""
    flags = {"enabled": 1, "reqconfirm": 0, "state": 0}
    return {
        "campaignid": campaignid,
        "start_dt": start and parse_datetime(start),
        "xml": xml,
        **flags,
        **overrides,
    }


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def create_duckdb_connection(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def to_row_multiset(result: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    values = zip(*(column.to_pylist() for column in result.columns))
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in values
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def track_computed_rows(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows Spark computes."""
    row_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_count


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
