"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wickline.plans.definitions import load_definition
from wickline.schemas import AMOUNT_COLUMNS, CANDLE_KEY
from wickline.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
            )
        return pa.table(conn.sql(sql))


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of a query against a data directory."""
    return run_sql(load_definition(query_name), data_dir)


def run_reference_query_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run the SQL definition of a query and return the result as a pandas DataFrame."""
    return run_reference_query(query_name, data_dir).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    relative: float = 1e-9,
    absolute: float = 1e-15,
) -> None:
    """Assert that both tables have the same columns and rows, comparing floats within the given tolerances."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=relative,
                atol=absolute,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert len(mismatches) == 0, (
            f"{field.name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def load_archived_candles(data_dir: str) -> pd.DataFrame:
    """Load archived candles sorted by key, with ``n``, ``prev_closed`` and ``gain``, and amounts cast to float."""
    candles = run_reference_query_pandas("stored_series", data_dir).sort_values(
        CANDLE_KEY, ignore_index=True
    )
    candles = candles.astype(dict.fromkeys([*AMOUNT_COLUMNS, "ticks"], float))
    return candles.assign(gain=candles.ticks / 1e7, closed=candles.closed.eq(True))
