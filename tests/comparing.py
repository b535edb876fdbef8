"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tickloom.plans import all_plans
from tickloom.sources.tables import ALL_TABLES


def get_sql_by_plan():
    """Return the reference SQL keyed by plan name, omitting plans that have none."""
    sql_by_plan = {}
    for name, plan in all_plans().items():
        if importlib.util.find_spec(f"{plan.__module__}_sql"):
            sql_by_plan[name] = getattr(
                importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_plan.items() if sql}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table):
    """Convert an Arrow table or DataFrame to sorted row tuples, with timestamps in epoch microseconds."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing doubles within a floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} should be {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert len(expected) > 0, "the comparison would be empty"
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


def _sort_key(row):
    non_float_keys = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
