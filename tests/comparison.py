"""Helpers for comparing Spark results with each other and with DuckDB queries on the same study directory."""

from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "meth_calls",
    "bed_lines",
    "cpg_sites",
    "site_blacklist",
    "call_updates",
    "genome_regions",
    "sample_sheet",
)


def run_sql(study_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{study_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(study_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(study_dir, sql).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the columns, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in non_float_cols if not pa.types.is_list(actual[name].type)
    ]
    sort_cols += [name for name in actual.column_names if name not in non_float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(expected.value_lengths()), name
        actual, expected = actual.flatten(), expected.flatten()
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_floating(actual.type):
        values = [column.drop_null().to_numpy() for column in (actual, expected)]
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in Spark's sort order."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


@contextmanager
def override_session_options(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL options, restoring them on exit."""
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)
