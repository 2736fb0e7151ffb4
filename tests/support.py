"""Helpers for building test tables and comparing actual and expected results."""

import datetime as dt
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.sources.tables import SCHEMAS


def day(text: str | None) -> dt.date | None:
    """Parse YYYY-MM-DD as a date, or YYYY-MM as the first day of that month."""
    return text and dt.date.fromisoformat(f"{text}-01"[:10])


def month(offset: int) -> dt.date:
    """Return the first day of the month `offset` months after January 2021."""
    return dt.date(2021 + offset // 12, offset % 12 + 1, 1)


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


class SimulatedFailure(Exception):
    """Raised to simulate a node failure."""


def fail_on_write(
    table_name: str, after_writing: bool = False
) -> AbstractContextManager:
    """Patch upserts to the named table to raise SimulatedFailure before or after the write."""
    original_upsert = VersionedTable.upsert

    def failing_upsert(table, version, df):
        if not table.folder.path.endswith(f"/{table_name}"):
            return original_upsert(table, version, df)
        if after_writing:
            original_upsert(table, version, df)
        raise SimulatedFailure

    return mock.patch.object(VersionedTable, "upsert", failing_upsert)


def collect_column(df: DataFrame, column: str, order_by: str | Sequence[str]) -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _layout(actual) == _layout(expected)
    assert len(actual) == len(expected)
    pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [pair for pair in pairs if not all(map(_values_match, *pair))]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
