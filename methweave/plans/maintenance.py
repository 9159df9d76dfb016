"""Incremental updates to stored calls and results. Each query first initializes its store from the study."""

from pyspark.sql import DataFrame, SparkSession

from methweave.jobs import stored
from methweave.operators.catalogue import eligible_sites
from methweave.operators.updates import get_active_calls, get_updated_cohort
from methweave.plans import sql
from methweave.plans.study import Study


def calls_upsert(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the calls, apply the upserts and deletes from the update feed, and return the active calls."""
    study = Study(spark, study_dir)
    calls_store = stored.open_calls_store(spark, study.output(output_dir, "calls"))
    stored.store_calls(calls_store, study.cohort)
    stored.apply_updates(calls_store, study.updates)
    return get_active_calls(calls_store.read())


LATEST_UPDATES_SQL = f"""
    SELECT *, {sql.BARE_CHR} AS bare_chr FROM call_updates
    QUALIFY row_number() OVER (PARTITION BY sample_id, bare_chr, start_pos, strand
                               ORDER BY called_at DESC, update_id DESC) = 1"""

CALLS_UPSERT_SQL = f"""
    WITH winners AS ({LATEST_UPDATES_SQL})
    SELECT c.* EXCLUDE (bare_chr), NULL::BIGINT AS update_id
    FROM (SELECT DISTINCT *, {sql.BARE_CHR} AS bare_chr FROM meth_calls) c
    ANTI JOIN winners w ON w.sample_id = c.sample_id AND w.bare_chr = c.bare_chr AND w.start_pos = c.start_pos
                        AND w.strand IS NOT DISTINCT FROM c.strand
    UNION ALL
    SELECT sample_id, chr, start_pos, end_pos, strand, coverage, percent_methylated, update_id
    FROM winners WHERE NOT withdrawn"""


def reimpute_updated_samples(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the default imputation, recompute only the samples in the update feed, and return the sites that differ."""
    study = Study(spark, study_dir)
    results_store = stored.open_results_store(
        spark, study.output(output_dir, "results")
    )
    stored.store_imputation(results_store, study.cohort, study.sites)
    return stored.reimpute_samples(
        results_store, get_updated_cohort(study.cohort, study.updates), study.sites
    )


REIMPUTE_UPDATED_SAMPLES_SQL = f"""
    SELECT * FROM (
        SELECT sample_id, chr, start_pos,
               CASE WHEN o.end_pos IS NULL THEN 'added' WHEN n.end_pos IS NULL THEN 'removed'
                    WHEN o.strand IS DISTINCT FROM n.strand OR abs(o.avg - n.avg) > 1e-6 THEN 'changed'
               END AS change_kind,
               o.strand AS old_strand, o.avg AS old_avg, n.strand AS new_strand, n.avg AS new_avg
        FROM ({sql.imputed()}) o
        FULL JOIN ({sql.imputed_calls(CALLS_UPSERT_SQL)}) n USING (sample_id, chr, start_pos))
    WHERE change_kind IS NOT NULL"""


def blacklist_refresh(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an imputation without a blacklist, apply the study's blacklist, and return the removed or changed sites."""
    study = Study(spark, study_dir)
    results_store = stored.open_results_store(
        spark, study.output(output_dir, "results")
    )
    stored.store_imputation(
        results_store, study.cohort, eligible_sites(study.catalogue)
    )
    return stored.apply_blacklist(results_store, study.blacklist)


BLACKLIST_REFRESH_SQL = f"""
    SELECT * FROM (
        SELECT sample_id, chr, start_pos,
               CASE WHEN listed THEN 'blacklisted' WHEN n.end_pos IS NULL THEN 'out_of_reach'
                    WHEN abs(o.avg - n.avg) > 1e-6 THEN 'changed' END AS change_kind,
               o.avg AS old_avg, n.avg AS new_avg
        FROM ({sql.imputed(sql.neighbours(sites=sql.SITES_WITHOUT_BLACKLIST))}) o
        LEFT JOIN ({sql.imputed()}) n USING (sample_id, chr, start_pos)
        LEFT JOIN (SELECT DISTINCT chr, start_pos, true AS listed FROM site_blacklist) USING (chr, start_pos))
    WHERE change_kind IS NOT NULL"""
