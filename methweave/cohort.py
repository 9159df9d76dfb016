"""Cohort data model: a long-format table of methylation calls and its sample IDs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from methweave.workspace import broadcast_if_small, create_literal_table

# Sample IDs are listed on the driver, like file names. Samples are independent, so a larger cohort can be split.
MAX_SAMPLES = 1_000_000


def list_samples(df: DataFrame) -> tuple[str, ...]:
    """Return the distinct non-null ``sample_id`` values, sorted by code point."""
    sample_rows = (
        df.select("sample_id").dropna().distinct().limit(MAX_SAMPLES + 1).collect()
    )
    if len(sample_rows) > MAX_SAMPLES:
        raise ValueError(
            f"More than {MAX_SAMPLES:,} samples: process the cohort in several parts"
        )
    return tuple(sorted(row.sample_id for row in sample_rows))


@dataclass(frozen=True)
class Cohort:
    """Per-strand calls and the sorted IDs of all samples, including samples with no usable calls."""

    calls: DataFrame
    sample_ids: tuple[str, ...]

    @classmethod
    def of(cls, calls: DataFrame) -> "Cohort":
        """Create a cohort from all samples present in ``calls``."""
        return cls(calls, list_samples(calls))

    def only(self, sample_ids: Iterable[str]) -> "Cohort":
        """Filter the cohort to the given samples. The predicate is pushed down to the scan."""
        sorted_ids = sorted(sample_ids)
        return Cohort(
            self.calls.filter(col("sample_id").isin(sorted_ids)), tuple(sorted_ids)
        )

    def roster(self) -> DataFrame:
        """Return one row per sample with its index in sorted order (``slot``) and its ``sample_id``."""
        return create_literal_table(
            self.calls.sparkSession,
            enumerate(self.sample_ids),
            "slot int, sample_id string",
        )

    def for_each_sample(self, df: DataFrame) -> DataFrame:
        """Replicate ``df`` once per sample, for results that must include samples with no data."""
        return df.withColumn(
            "sample_id", explode(lit(list(self.sample_ids)).cast("array<string>"))
        )

    def lookup(self, table: DataFrame, rows_per_sample: int = 1) -> DataFrame:
        """Add a broadcast hint to a per-sample table if the cohort size guarantees it is small enough."""
        return broadcast_if_small(table, len(self.sample_ids) * rows_per_sample)
