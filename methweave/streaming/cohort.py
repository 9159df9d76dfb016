"""Incrementally maintain a cohort's calls and derived tables from a stream of re-calls and withdrawals.

These jobs keep their state in persisted tables and do not use Spark's state store. Each job owns a directory, which it
bootstraps from the initial cohort on the first run. After that, a micro-batch reads and rewrites only the bounded-size
partitions affected by its updates, regardless of sample size or the number of earlier updates.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from methweave.cohort import Cohort
from methweave.functions.genome import NORMALIZED_CHR, SAMPLE_SITE, SITE_START
from methweave.jobs.stored import patch_interpolation, store_imputation
from methweave.operators.coverage import (
    coverage_counts,
    coverage_summary,
    measured_sites,
    passes_coverage_filter,
)
from methweave.operators.neighbours import is_short_range
from methweave.operators.strands import HAS_SITE_KEY, merge_strands
from methweave.operators.updates import (
    to_versioned_calls,
    get_active_calls,
    upsert_calls,
)
from methweave.operators.zones import Zones
from methweave.settings import DEFAULTS, Settings
from methweave.sources import schemas
from methweave.sources.filesystem import FileSystem
from methweave.sources.store import PartitionKey, SampleStore
from methweave.streaming import runner
from methweave.workspace import materialize_lookup_table

_COVERAGE_STATUS_SCHEMA = "sample_id string, n_sites bigint, mean_coverage double, cap bigint, n_observed bigint"
_COVERAGE_COUNTS_SCHEMA = (
    "sample_id string, segment bigint, total_coverage bigint, n_sites bigint"
)

# Target number of calls per partition of a sample. Ranges of 2 ** _RANGE_BITS bases are hashed across the partitions.
CALLS_PER_PART = 1_000_000
_RANGE_BITS = 20


class IncrementalCallStore:
    """Store a cohort's current calls and their coverage counts in co-partitioned tables.

    The ``initial`` cohort is read only on the first run. ``settings`` must not change between restarts.
    """

    def __init__(
        self, initial: Cohort, job_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        spark = initial.calls.sparkSession
        filesystem = FileSystem(spark, job_dir)
        if not filesystem.exists(_layout_path(job_dir)):
            max_sample_calls = (
                initial.calls.groupBy("sample_id")
                .count()
                .agg({"count": "max"})
                .first()[0]
                or 1
            )
            filesystem.write_text(
                _layout_path(job_dir), str(math.ceil(max_sample_calls / CALLS_PER_PART))
            )
        self._settings = settings
        self._site_segment = _segment(
            spark, job_dir, "chr", "start_pos" if settings.merge_strands else SITE_START
        )
        self._call_segment = _segment(spark, job_dir, NORMALIZED_CHR, SITE_START)
        self._calls = SampleStore(
            spark,
            f"{job_dir}/calls",
            schemas.VERSIONED_CALLS_SCHEMA,
            self._call_segment,
        )
        self._counts = SampleStore(
            spark, f"{job_dir}/coverage-counts", _COVERAGE_COUNTS_SCHEMA, "segment"
        )
        if self._calls.is_new:
            self._calls.load_distinct(
                to_versioned_calls(initial.calls.filter(HAS_SITE_KEY)),
                initial.sample_ids,
            )
        if self._counts.is_new:
            self._counts.replace_samples(
                self._count(self._calls.read()), initial.sample_ids
            )

    def apply(self, updates: DataFrame) -> set[str]:
        """Upsert ``updates``, recompute the affected partitions' coverage counts, and return the updated sample IDs."""
        partitions = self._calls.parts_touched_by(updates)
        merged_df = upsert_calls(
            self._calls.read_parts(partitions), updates, self._call_segment
        )
        self._calls.replace_parts(merged_df, partitions, are_gathered=True)
        self._counts.replace_parts(
            self._count(self._calls.read_parts(partitions)), partitions
        )
        return {sample_id for sample_id, _ in partitions}

    def cohort(self, sample_ids: Collection[str]) -> Cohort:
        """Return a cohort of the given samples and their active calls."""
        return Cohort(
            get_active_calls(self._calls.read(sample_ids)), tuple(sorted(sample_ids))
        )

    def around(self, positions: DataFrame) -> DataFrame:
        """Return the active calls from the partitions that contain the given sites."""
        partitions: list[PartitionKey] = list(
            map(
                tuple,
                positions.selectExpr("sample_id", self._site_segment)
                .distinct()
                .collect(),
            )
        )
        return get_active_calls(self._calls.read_parts(partitions))

    def coverage(self, sample_ids: Collection[str]) -> DataFrame:
        """Compute the coverage summary of the given samples using only their stored counts."""
        counts_df = (
            self._counts.read(sample_ids)
            .groupBy("sample_id", "total_coverage")
            .sum("n_sites")
        )
        return coverage_summary(
            counts_df.withColumnRenamed("sum(n_sites)", "n_sites"), self._settings
        )

    def _count(self, versioned_calls: DataFrame) -> DataFrame:
        sites = measured_sites(
            get_active_calls(versioned_calls), self._settings, are_distinct=True
        )
        return coverage_counts(
            sites.selectExpr("*", f"{self._site_segment} AS segment"),
            ["sample_id", "segment"],
        )


def open_coverage_status(spark: SparkSession, job_dir: str) -> SampleStore:
    """Open the store of coverage statistics last published by either job in this module."""
    return SampleStore(spark, f"{job_dir}/status", _COVERAGE_STATUS_SCHEMA, segment="0")


def open_refreshed_results(spark: SparkSession, job_dir: str) -> SampleStore:
    """Open the store of imputed sites maintained by :func:`refresh_imputation`."""
    return SampleStore(
        spark,
        f"{job_dir}/results",
        schemas.STORED_RESULT_SCHEMA,
        _segment(spark, job_dir, "chr", "start_pos"),
    )


def track_coverage(
    initial: Cohort,
    updates: DataFrame,
    job_dir: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each sample's site count, mean coverage, coverage cap and usable site count after every micro-batch."""
    call_store = IncrementalCallStore(initial, job_dir, settings)
    status_store = open_coverage_status(updates.sparkSession, job_dir)

    def publish_coverage(sample_ids: Collection[str]) -> None:
        if sample_ids:
            status_store.replace_samples(call_store.coverage(sample_ids), sample_ids)

    if status_store.is_new:
        publish_coverage(initial.sample_ids)
    return runner.start(
        updates,
        lambda batch_df: publish_coverage(call_store.apply(batch_df)),
        job_dir,
        interval,
    )


def refresh_imputation(
    initial: Cohort,
    sites: DataFrame,
    updates: DataFrame,
    job_dir: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the stored calls and imputation results after each micro-batch.

    Short-range interpolation on merged strands is recomputed only around updated sites. A sample is fully scanned only
    when its coverage cap changes, to find the sites that now pass or fail the coverage filter. With other settings an
    update can affect more distant sites, so every sample in the batch is recomputed in full.
    """
    call_store = IncrementalCallStore(initial, job_dir, settings)
    result_store = open_refreshed_results(updates.sparkSession, job_dir)
    status_store = open_coverage_status(updates.sparkSession, job_dir)
    is_incremental = (
        settings.method == "fast"
        and settings.merge_strands
        and is_short_range(settings.max_distance)
    )

    def recompute_samples(sample_ids: Collection[str]) -> None:
        store_imputation(result_store, call_store.cohort(sample_ids), sites, settings)
        status_store.replace_samples(call_store.coverage(sample_ids), sample_ids)

    def update_incrementally(sample_ids: Collection[str], batch_df: DataFrame) -> None:
        old_caps_df = status_store.read(sample_ids).selectExpr(
            "sample_id", "cap AS old_cap"
        )
        stats_df = materialize_lookup_table(
            call_store.coverage(sample_ids)
            .join(old_caps_df, "sample_id", "left")
            .fillna(0, ["old_cap"])
        )
        cap_changed_ids = [
            row.sample_id
            for row in stats_df.filter("cap != old_cap").select("sample_id").collect()
        ]
        new_filter, old_filter = (
            passes_coverage_filter("total_coverage", cap, settings)
            for cap in ("cap", "old_cap")
        )

        def merge_strands_with_caps(calls_df: DataFrame) -> DataFrame:
            return merge_strands(calls_df, are_distinct=True).join(
                stats_df, "sample_id"
            )

        reclassified_df = merge_strands_with_caps(
            call_store.cohort(cap_changed_ids).calls
        ).filter(f"{new_filter} != {old_filter}")
        updated_df = batch_df.selectExpr(
            "sample_id", f"{NORMALIZED_CHR} AS chr", f"{SITE_START} AS start_pos"
        )

        zones = Zones.around(
            updated_df.union(reclassified_df.select(SAMPLE_SITE)),
            settings.max_distance,
            by=["sample_id"],
        )
        observed_df = merge_strands_with_caps(call_store.around(zones.edges())).filter(
            new_filter
        )
        patch_interpolation(result_store, observed_df, zones, sites, settings)
        # Write the caps last so that a replayed batch still detects that they changed.
        status_store.replace_samples(stats_df, sample_ids)

    def process_batch(batch_df: DataFrame) -> None:
        if (sample_ids := call_store.apply(batch_df)) and is_incremental:
            update_incrementally(sample_ids, batch_df)
        elif sample_ids:
            recompute_samples(sample_ids)

    if status_store.is_new:
        recompute_samples(initial.sample_ids)
    return runner.start(updates, process_batch, job_dir, interval)


def _layout_path(job_dir: str) -> str:
    return f"{job_dir}/parts-per-sample.txt"


def _segment(spark: SparkSession, job_dir: str, chromosome: str, position: str) -> str:
    """Return the SQL expression that assigns a site to a partition within its sample."""
    n_partitions = int(FileSystem(spark, job_dir).read_text(_layout_path(job_dir)))
    return f"pmod(xxhash64({chromosome}, shiftright({position}, {_RANGE_BITS})), {n_partitions})"
