"""Helpers for building small input tables. All names, commands and ids are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from hashlib import sha256
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runcast.sources.schemas import SCHEMAS

_run_counter = count()


def run(day: int = 1, seconds: int | None = 60, **overrides: Any) -> dict:
    """Build a job run row that passes every rule by default and starts at noon on the given day of January 2024."""
    run_index = next(_run_counter)
    start = datetime(2024, 1, day, 12)
    return {
        "row_sha2": sha256(str(run_index).encode()).hexdigest(),
        "project_name": "100001",
        "user_name": "ann",
        "user_group": "analog",
        "cluster_name": "east",
        "queue_name": "shortq",
        "job_description": f"flow~{run_index}",
        "job_name": "job",
        "job_cmd": "sim -f deck",
        "job_exit_status": "DONE",
        "submit_time_gmt": start - timedelta(minutes=1),
        "start_time": start,
        "start_time_gmt": start,
        "finish_time_gmt": start + timedelta(seconds=seconds or 0),
        "job_run_time": seconds,
        "mem_req": 1024.0,
        "job_mem_usage": 512.0,
        "num_slots": 1,
        "year": 2024,
        "month": 1,
        "day": day,
        **overrides,
    }


def make_tool_usage(job_run: dict, package: str | None) -> dict:
    """Build a tool usage row for the given job run."""
    return {**job_run, "package": package, "year": 2024, "month": 1}


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the data directory. Omitted tables are empty and missing columns are null."""
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.pop(table_name, []))
    assert not tables
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_nulls_last(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
