"""Helpers for writing small test inputs and comparing results."""

import io
import json
import uuid
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from doiweave.queries.registry import get_reference_sql
from doiweave.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after Monday, 4 January 2021, 00:00 UTC."""
    return datetime(2021, 1, 4, tzinfo=timezone.utc) + timedelta(days=offset_days)


def add_rows(data_dir: Path | str, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each given table in ``data_dir``, and create any other missing tables empty.

    Rows with fewer fields than the schema are padded with nulls.
    """
    for name, ddl in SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            schema = pa.schema(
                {
                    column: _ARROW_TYPES[sql_type]
                    for column, sql_type in map(str.split, ddl.split(","))
                }
            )
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in tables.get(name, ())], schema
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def add_graph(
    data_dir: Path,
    edges: Iterable[tuple[str, str]],
    isolated_vertices: Iterable[str] = (),
) -> str:
    """Write a citation graph as a corpus in which each DOI has one resource and one identifier."""
    edges = list(edges)
    dois = list(
        enumerate(
            sorted({doi for edge in edges for doi in edge} | set(isolated_vertices))
        )
    )
    return add_rows(
        data_dir,
        id_doi_rows=[(n, f"id:{doi}", doi) for n, doi in dois],
        br_id_rows=[(n, f"br:{doi}", f"id:{doi}") for n, doi in dois],
        br_citation_rows=[
            (f"br:{citing}", None, f"br:{cited}") for citing, cited in edges
        ],
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return base_dir


def document(*nodes) -> str:
    return json.dumps({"@graph": nodes})


def build_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting arrays and structs to tuples and timestamps to timezone-aware datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine significant digits."""
    normalized_rows = (
        rows(result)
        if isinstance(result, DataFrame | pa.Table)
        else map(_normalize_value, result)
    )
    return Counter(
        tuple(float(f"{cell:.9g}") if isinstance(cell, float) else cell for cell in row)
        for row in normalized_rows
    )


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL on ``data_dir`` in an in-memory DuckDB database with disk spilling disabled."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(get_reference_sql(query_name)).to_arrow_table()
