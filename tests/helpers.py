"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from debutcast.sources.schemas import SCHEMAS
from debutcast.sql_statements import load_statements

STATEMENTS = load_statements()


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given input table; create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
            )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_unit_vectors(
    data_dir: str, table_name: str, id_column: str
) -> dict[str, np.ndarray]:
    """Return the L2-normalized embeddings of a table's products, skipping invalid embeddings."""
    product_ids = {row[id_column] for row in read_input_rows(data_dir, table_name)}
    rows = [
        row
        for row in read_input_rows(data_dir, "product_embeddings")
        if row["product_id"] in product_ids
    ]
    vectors = {
        row["product_id"]: np.array(row["embedding"] or [], float) for row in rows
    }
    return {
        product_id: vector / np.linalg.norm(vector)
        for product_id, vector in vectors.items()
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any()
    }


def make_description_rows(id_column: str, **texts: str | None) -> list[dict]:
    """Build product rows with only an ID and a description."""
    return [
        {id_column: product_id, "description": text}
        for product_id, text in texts.items()
    ]


def launch(
    item_id: str, year: int, month: int, units: Iterable[int | None], **columns
) -> list[dict]:
    """Build an item's monthly actuals for consecutive months, starting at the given month."""
    return [
        {
            "item_id": item_id,
            "month_start": date(
                year + (month - 1 + month_offset) // 12,
                (month - 1 + month_offset) % 12 + 1,
                1,
            ),
            "units_actual_month": units_sold,
            "loaded_at": datetime(2025, 1, 1),
            **columns,
        }
        for month_offset, units_sold in enumerate(units)
    ]


def make_match(query_id: str, matched_id: str, similarity: float | None) -> dict:
    """Build one ``analog_matches`` row."""
    return {
        "query_product_id": query_id,
        "matched_product_id": matched_id,
        "ai_similarity": similarity,
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_tuples(actual), sorted_tuples(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{field.type.value_type}]"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, (tuple, list)) and isinstance(theirs, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
