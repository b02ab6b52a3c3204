"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Reference SQL cannot reproduce processing times, JSON formatting, or newly published records' partitions and offsets.
NONDETERMINISTIC_COLUMNS = (
    "processed_at",
    "rejected_at",
    "value",
    "partition",
    "offset",
)


def data_folder(scale: str) -> str:
    """Return the directory of the shared input tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering each Parquet table in the folder as a view of the same name."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/**/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> None:
    """Assert that the result matches the SQL output and is not empty.

    Nondeterministic columns that the SQL omits are only required to be non-null.
    """
    actual = to_arrow(result)
    expected = run_sql(folder, statement)
    excluded_cols = [
        name
        for name in NONDETERMINISTIC_COLUMNS
        if name in actual.column_names and name not in expected.column_names
    ]
    assert not any(actual[name].null_count for name in excluded_cols)
    assert_same_rows(actual.drop_columns(excluded_cols), expected)
    assert expected.num_rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values with a tolerance."""
    actual, expected = _sort_table(to_arrow(actual)), _sort_table(to_arrow(expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:2]).to_pylist()} instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_nested(field.type):
            table = table.set_column(
                index,
                field.name,
                pa.array(map(str, table[index].to_pylist()), pa.string()),
            )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
