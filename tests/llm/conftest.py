"""Shared fixtures for the test corpus and small DataFrames of synthetic documents."""

import os
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from methweave.workspace import create_literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row_key",
    "node",
    "salt",
    "start",
    "bytes",
    "spans",
    "kept",
    "score",
    "ids",
    "item_id",
    "n_rows",
)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def stated(corpus_dir: str) -> Callable[[str], pa.Table]:
    """Return a function that runs a DuckDB query on the corpus."""

    def run_query(sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_name in ("documents", "benchmark"):
                connection.read_parquet(
                    f"{corpus_dir}/{table_name}.parquet"
                ).create_view(table_name)
            return connection.sql(sql).to_arrow_table()

    return run_query


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames with extra columns whose names collide with internal ones."""

    def create_df(
        rows: Iterable[tuple], columns: str = "doc_id long, text string"
    ) -> DataFrame:
        return (
            create_literal_table(spark, rows, columns)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
            .repartition(3)
        )

    return create_df
