"""Apply a change feed of re-calls (upserts) and withdrawals (deletes) to a table of calls.

A versioned table records which update wrote each row. Withdrawals are kept as tombstones so that an older,
late-arriving update cannot restore a withdrawn call. Merging is therefore idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from methweave.cohort import Cohort, list_samples
from methweave.functions.genome import NORMALIZED_CHR, sort_prefix_key, tile_index
from methweave.operators.strands import HAS_SITE_KEY
from methweave.sources.parquet import shuffle_with_delta_encoding
from methweave.sources.schemas import CALL_COLUMNS

VERSIONED_COLUMNS = [*CALL_COLUMNS, "update_id", "called_at", "withdrawn"]

# A sortable struct that orders updates by called_at, then update_id. The greatest value is the latest update.
UPDATE_VERSION = "struct(called_at, update_id, withdrawn, chr, end_pos, coverage, percent_methylated)"

# The natural key of a call. The chromosome is compared without its prefix.
_CALL_KEY = ["sample_id", "bare_chr", "start_pos", "strand"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each call, including withdrawals, with its ``bare_chr``. Supports streaming."""
    grouped = _with_bare_chr(updates).groupBy(_CALL_KEY)
    return grouped.agg(expr(f"max({UPDATE_VERSION}) AS winner")).selectExpr(
        *_CALL_KEY, "winner.*"
    )


def to_versioned_calls(calls: DataFrame) -> DataFrame:
    """Convert unversioned calls to the versioned schema, with no updates applied."""
    return calls.selectExpr(
        *CALL_COLUMNS,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS called_at",
        "false AS withdrawn",
    )


def upsert_calls(
    versioned: DataFrame, updates: DataFrame, segment: str | None = None
) -> DataFrame:
    """Upsert ``updates`` into a versioned table and deduplicate it. A call's latest update replaces all of its rows.

    ``segment`` is an optional partitioning expression. Each segment of a sample goes to one task, so it must be small.
    """
    existing = _with_bare_chr(versioned).selectExpr(
        "bare_chr", "update_id IS NOT NULL AS is_update", *VERSIONED_COLUMNS
    )
    versions = existing.unionByName(
        get_latest_updates(updates).selectExpr("*", "true AS is_update")
    )
    # Partitioning by tile co-locates neighbouring calls, so they compress much better in the shuffle and on disk.
    keyed_versions = versions.selectExpr(f"{segment or tile_index()} AS place", "*")
    partition_keys = (
        ["sample_id", "place"] if segment else ["sample_id", "bare_chr", "place"]
    )
    window_keys = (
        f"{sort_prefix_key('sample_id', 'bare_chr')}, {', '.join(_CALL_KEY)}, place"
    )
    latest_first = f"OVER (PARTITION BY {window_keys} ORDER BY version DESC NULLS LAST)"
    return (
        shuffle_with_delta_encoding(
            keyed_versions, lambda df: df.repartition(*partition_keys).distinct()
        )
        .selectExpr("*", f"IF(is_update, {UPDATE_VERSION}, NULL) AS version")
        .selectExpr(
            "*",
            f"row_number() {latest_first} = 1 OR NOT first(is_update) {latest_first} AS stands",
        )
        .filter("stands")
        .selectExpr(*VERSIONED_COLUMNS)
    )


def get_active_calls(versioned: DataFrame) -> DataFrame:
    """Return the non-withdrawn calls of a versioned table, with the ``update_id`` that wrote them, if any."""
    return versioned.filter("NOT withdrawn").selectExpr(*CALL_COLUMNS, "update_id")


def apply_call_updates(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to unversioned ``calls`` and return the deduplicated active calls."""
    return get_active_calls(
        upsert_calls(to_versioned_calls(calls.filter(HAS_SITE_KEY)), updates)
    )


def get_updated_cohort(cohort: Cohort, updates: DataFrame) -> Cohort:
    """Return a cohort of the samples referenced by ``updates``, including new ones, with the updates applied."""
    affected_cohort = cohort.only(list_samples(updates))
    return Cohort(
        apply_call_updates(affected_cohort.calls, updates), affected_cohort.sample_ids
    )


def _with_bare_chr(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{NORMALIZED_CHR} AS bare_chr")
