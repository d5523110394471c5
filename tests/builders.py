"""Helpers for building test input data."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rationcast.sources.schemas import INPUT_TABLES

Rows = Iterable[Mapping[str, Any]]


def month(period: str) -> date:
    """Parse a ``YYYY_MM`` period into the first day of that month."""
    return date(int(period[:4]), int(period[5:]), 1)


def record(
    record_id: int, circle: str | None, period: str | None, **values: Any
) -> dict[str, Any]:
    """Build a flood record; ``people`` sets the manually entered ``population_affected_total``."""
    people = values.pop("people", 0)
    return {
        "record_id": record_id,
        "received_at": datetime(2026, 1, 1),
        "object_id": circle,
        "district": "NORTH",
        "timeperiod": period,
        "population_affected_total": None if people is None else str(people),
        **values,
    }


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with an input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with an input table's schema; omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow so that reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return the directory path; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rewrite_table(
    data_dir: str, table_name: str, transform: Callable[[pa.Table], pa.Table]
) -> None:
    """Apply ``transform`` to a table in ``data_dir`` and overwrite it, e.g. to change its schema."""
    path = f"{data_dir}/{table_name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
