"""Tables derived solely from the update feed.

Each is a streaming aggregation whose changed rows are upserted into a persisted table. There is no watermark: updates
are applied no matter how late they arrive, so the state retains every call, including withdrawn ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from methweave.functions import exprs
from methweave.functions.genome import (
    NORMALIZED_CHR,
    IS_STRANDED,
    SAMPLE_SITE,
    SITE_START,
    segment_index,
)
from methweave.operators.strands import merged_site_exprs
from methweave.operators.updates import UPDATE_VERSION, get_latest_updates
from methweave.sources import schemas
from methweave.sources.store import SampleStore
from methweave.streaming import runner
from methweave.workspace import materialize

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


@dataclass(frozen=True)
class StreamingTableSpec:
    """Definition of a table that is incrementally maintained from an update stream.

    Attributes:
        changes: Transforms the updates into table rows, with ``deleted`` set to true on rows to delete.
        columns: The DDL schema of the table.
        key: The primary key columns.
        segment: The SQL expression that splits a sample's rows into independently rewritten partitions.
    """

    changes: Callable[[DataFrame], DataFrame]
    columns: str
    key: list[str]
    segment: str = segment_index()

    def open(self, spark: SparkSession, folder: str) -> SampleStore:
        """Open the current version of the table in ``folder``."""
        return SampleStore(spark, folder, self.columns, self.segment)

    def maintain(
        self, updates: DataFrame, folder: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume upserting the ``updates`` stream into the table in ``folder``."""
        store = self.open(updates.sparkSession, folder)

        def upsert_batch(changes_df: DataFrame) -> None:
            store.upsert(materialize(changes_df), self.key, "deleted")

        return runner.start(self.changes(updates), upsert_batch, folder, interval)


def stream_call_changes(updates: DataFrame) -> DataFrame:
    """Return the latest version of each call, with its chromosome name normalized."""
    return (
        get_latest_updates(updates)
        .drop("chr")
        .withColumnsRenamed({"bare_chr": "chr", "withdrawn": "deleted"})
    )


def stream_site_changes(updates: DataFrame) -> DataFrame:
    """Merge the latest plus- and minus-strand calls of each site, regardless of the delay between their arrivals."""

    def active_call_expr(strand: str) -> str:
        latest_version = f"max(IF(strand = '{strand}', version, NULL))"
        return f"IF({latest_version}.withdrawn, NULL, {latest_version})"

    call_cols = ("plus_call", "minus_call")
    coverage_exprs = [
        f"nvl2({call}, coalesce({call}.coverage, 0), NULL)" for call in call_cols
    ]
    weighted_sum_expr = " + ".join(
        f"coalesce({call}.coverage * {call}.percent_methylated, 0)"
        for call in call_cols
    )
    site_key_exprs = (
        "sample_id",
        f"{NORMALIZED_CHR} AS chr",
        f"{SITE_START} AS start_pos",
    )
    return (
        updates.filter(IS_STRANDED)
        .selectExpr(*site_key_exprs, "strand", f"{UPDATE_VERSION} AS version")
        .groupBy(SAMPLE_SITE)
        .agg(
            *exprs(
                f"{active_call_expr('+')} AS plus_call",
                f"{active_call_expr('-')} AS minus_call",
            )
        )
        .selectExpr(
            *SAMPLE_SITE, *merged_site_exprs(*coverage_exprs, weighted_sum_expr)
        )
        .selectExpr("*", "avg IS NULL AS deleted")
    )


def aggregate_hourly_rates(updates: DataFrame) -> DataFrame:
    """Count updates, withdrawals and late arrivals, and average coverage, per sample and UTC hour of ``called_at``."""
    metrics = exprs(
        "count(*) AS n_updates",
        "count_if(withdrawn) AS n_withdrawn",
        f"count_if(received_at > called_at + {LATENESS_THRESHOLD}) AS n_late",
        "avg(IF(withdrawn, NULL, coverage)) AS mean_coverage",
    )
    hourly_groups = updates.dropDuplicates(["update_id"]).groupBy(
        "sample_id", window("called_at", "1 hour")
    )
    return hourly_groups.agg(*metrics).selectExpr(
        "*", "window.start AS window_start", "false AS deleted"
    )


LATEST_CALLS = StreamingTableSpec(
    stream_call_changes,
    f"update_id bigint, {schemas.CALLS_SCHEMA}, called_at timestamp",
    key=[*SAMPLE_SITE, "strand"],
)
MERGED_SITES = StreamingTableSpec(
    stream_site_changes, schemas.MERGED_SITES_SCHEMA, key=SAMPLE_SITE
)
UPDATE_RATES = StreamingTableSpec(
    aggregate_hourly_rates,
    "sample_id string, window_start timestamp, n_updates bigint, n_withdrawn bigint, n_late bigint, "
    "mean_coverage double",
    key=["sample_id", "window_start"],
    segment="unix_seconds(window_start) div (28 * 24 * 3600)",
)
