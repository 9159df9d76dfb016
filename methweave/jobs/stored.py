"""Store a cohort's calls and imputed sites as tables and update them incrementally."""

import logging

from pyspark.sql import DataFrame, SparkSession

from methweave.cohort import Cohort
from methweave.functions import double_literal, exprs
from methweave.functions.genome import SAMPLE_SITE, SITE, SITE_START, segment_index
from methweave.functions.methylation import INTERPOLATION_EXPR, within_max_distance
from methweave.jobs.impute import run_imputation
from methweave.operators.imputation import interpolate_observed
from methweave.operators.neighbours import link_neighbours, drop_overlap_rows
from methweave.operators.strands import deduplicate_calls
from methweave.operators.updates import to_versioned_calls, upsert_calls
from methweave.operators.zones import Zones
from methweave.settings import DEFAULTS, Settings
from methweave.sources import schemas
from methweave.sources.parquet import write_table
from methweave.sources.store import PartitionKey, SampleStore
from methweave.workspace import create_literal_table, materialize, new_scratch_path

log = logging.getLogger(__name__)

# Values that differ by no more than this many percentage points are not reported as changed.
CHANGE_THRESHOLD = 1e-6
_VALUE_CHANGED = f"coalesce(abs(new_avg - old_avg) > {double_literal(CHANGE_THRESHOLD)}, NOT new_avg <=> old_avg)"


def open_calls_store(spark: SparkSession, folder: str) -> SampleStore:
    """Open the versioned calls table in ``folder``. Both strands of a site are always in the same partition."""
    return SampleStore(
        spark, folder, schemas.VERSIONED_CALLS_SCHEMA, segment_index(SITE_START)
    )


def open_results_store(spark: SparkSession, folder: str) -> SampleStore:
    """Open the table of imputed sites in ``folder``."""
    return SampleStore(spark, folder, schemas.STORED_RESULT_SCHEMA)


def store_calls(store: SampleStore, cohort: Cohort) -> None:
    """Deduplicate and store a cohort's calls, overwriting any existing data for its samples."""
    store.replace_samples(
        to_versioned_calls(deduplicate_calls(cohort.calls)), cohort.sample_ids
    )


def apply_updates(store: SampleStore, updates: DataFrame) -> list[PartitionKey]:
    """Merge upserts and deletes into the stored calls. Only the returned partitions are read and rewritten."""
    partitions = store.parts_touched_by(updates)
    store.replace_parts(upsert_calls(store.read_parts(partitions), updates), partitions)
    return partitions


def store_imputation(
    store: SampleStore,
    cohort: Cohort,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
    run_id: int | None = None,
) -> None:
    """Impute a cohort and store it in a single commit, overwriting any existing data for its samples."""
    imputed_df, _ = run_imputation(cohort, sites, settings)
    store.replace_samples(imputed_df, cohort.sample_ids, run_id)


def resume_imputation(
    store: SampleStore,
    cohort: Cohort,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
    samples_per_commit: int = 16,
) -> list[str]:
    """Impute the samples that the store does not list as finished, and return their IDs.

    An interruption loses at most one commit's work. Partial writes are never committed, and the next run
    reprocesses those samples. Each sample is tagged with the number of the run that finished it.
    """
    finished = store.samples
    run_id = 1 + max(filter(None, finished.values()), default=0)
    pending = [
        sample_id for sample_id in cohort.sample_ids if sample_id not in finished
    ]
    log.info(
        "Run %d: %d samples finished, %d to go", run_id, len(finished), len(pending)
    )
    if len(pending) > samples_per_commit:
        # Stage the inputs once, so each commit reads only its own samples' calls and the precomputed catalogue.
        staging_dir = new_scratch_path(sites.sparkSession, "pending")
        cohort = Cohort(
            write_table(
                cohort.only(pending).calls, f"{staging_dir}/calls", "sample_id"
            ),
            tuple(pending),
        )
        sites = write_table(sites, f"{staging_dir}/sites")
    for start in range(0, len(pending), samples_per_commit):
        store_imputation(
            store,
            cohort.only(pending[start : start + samples_per_commit]),
            sites,
            settings,
            run_id,
        )
    return pending


def summarize_results(store: SampleStore) -> DataFrame:
    """Return the run number (``finished_in``), row counts and mean methylation of each finished sample."""
    results_df = store.read()
    stats_df = results_df.groupBy("sample_id").agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(is_imputed) AS n_imputed",
            "avg(avg) AS mean_avg",
        )
    )
    runs_df = create_literal_table(
        results_df.sparkSession,
        store.samples.items(),
        "sample_id string, finished_in int",
    )
    return runs_df.join(stats_df, "sample_id", "left").fillna(
        0, ["n_rows", "n_imputed"]
    )


def reimpute_samples(
    store: SampleStore, cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the stored results for a cohort's samples, and return the sites that were added, removed or changed.

    Samples are fully recomputed because one new call can shift a sample's coverage cap and so affect distant sites.
    """

    def read_snapshot(version: str) -> DataFrame:
        value_exprs = (
            f"true AS in_{version}",
            f"strand AS {version}_strand",
            f"avg AS {version}_avg",
        )
        return store.read(cohort.sample_ids).selectExpr(*SAMPLE_SITE, *value_exprs)

    old_df = read_snapshot("old")
    store_imputation(store, cohort, sites, settings)
    change_kind = f"""
        CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
             WHEN {_VALUE_CHANGED} OR NOT old_strand <=> new_strand THEN 'changed' END AS change_kind"""
    return materialize(
        old_df.join(read_snapshot("new"), SAMPLE_SITE, "full")
        .selectExpr(
            *SAMPLE_SITE, change_kind, "old_strand", "old_avg", "new_strand", "new_avg"
        )
        .filter("change_kind IS NOT NULL")
    )


def patch_interpolation(
    store: SampleStore,
    observed: DataFrame,
    zones: Zones,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute the stored interpolation in each sample's affected ``zones`` from the current ``observed`` sites."""
    recomputed_df = zones.affected(
        interpolate_observed(zones.needed(observed), sites, settings)
    )
    partitions = store.parts_touched_by(zones.edges().filter("is_affected"))
    store.replace_parts(
        zones.unaffected(store.read_parts(partitions)).unionByName(recomputed_df),
        partitions,
    )


def apply_blacklist(
    store: SampleStore, blacklist: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove newly blacklisted positions from a stored interpolation, and return the sites removed or changed.

    Coverage caps do not depend on the blacklist, so the stored results are sufficient and no calls are re-read.
    Only rows near blacklisted positions are recomputed. ``settings`` must match those used for the stored result.
    """
    if settings.method != "fast":
        raise ValueError(
            "A new blacklist changes what models learn: use reimpute_samples for a learned result"
        )
    if settings.max_distance > 0:
        zones = Zones.around(blacklist, settings.max_distance)
        changes = materialize(
            zones.affected(
                _compute_blacklist_changes(
                    zones.needed(store.read()), blacklist, settings
                )
            )
        )
    else:
        changes = materialize(
            _compute_blacklist_changes(store.read(), blacklist, settings)
        )
    store.upsert(
        changes.withColumnRenamed("new_avg", "avg"),
        SAMPLE_SITE,
        deleted="change_kind != 'changed'",
    )
    reported_changes = changes.filter(f"change_kind != 'changed' OR {_VALUE_CHANGED}")
    return reported_changes.selectExpr(
        *SAMPLE_SITE, "change_kind", "old_avg", "new_avg"
    )


def _compute_blacklist_changes(
    stored_df: DataFrame, blacklist: DataFrame, settings: Settings
) -> DataFrame:
    """Return the stored rows to delete or update to ``new_avg`` once blacklisted sites are excluded as neighbours."""
    flagged_df = stored_df.join(
        blacklist.selectExpr(*SITE, "true AS listed").distinct(), SITE, "left"
    )
    masked_df = flagged_df.selectExpr(
        "* EXCEPT (avg)", "avg AS old_avg", "IF(listed OR is_imputed, NULL, avg) AS avg"
    )
    change_kind = f"""
        CASE WHEN listed THEN 'blacklisted'
             WHEN is_imputed AND NOT {within_max_distance(settings.max_distance)} THEN 'out_of_reach'
             WHEN is_imputed AND NOT {INTERPOLATION_EXPR} <=> old_avg THEN 'changed' END AS change_kind"""
    return (
        drop_overlap_rows(link_neighbours(masked_df, settings.max_distance))
        .selectExpr("* EXCEPT (avg)", change_kind)
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            "*", f"IF(change_kind = 'changed', {INTERPOLATION_EXPR}, NULL) AS new_avg"
        )
    )
