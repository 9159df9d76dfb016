"""Tests for stored tables and the jobs that update them."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from methweave.jobs import stored
from methweave.operators.catalogue import eligible_sites
from methweave.operators.imputation import interpolate_cohort
from methweave.operators.updates import get_active_calls, get_updated_cohort
from methweave.plans import sql
from methweave.plans.maintenance import CALLS_UPSERT_SQL
from methweave.settings import Settings
from methweave.sources.filesystem import FileSystem
from methweave.sources.store import SampleStore
from methweave.workspace import create_literal_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

STORE_SCHEMA = "sample_id string, start_pos bigint, value int"
DISTANT_POSITION = 2**30


@pytest.fixture
def store(spark, tmp_path):
    table = SampleStore(spark, str(tmp_path / "store"), STORE_SCHEMA)
    table.replace_samples(
        create_literal_table(
            spark, [("a", 1, 1), ("a", DISTANT_POSITION, 2), ("b", 1, 3)], STORE_SCHEMA
        ),
        ["a", "b", "c"],
    )
    return table


def reopen_store(spark, store):
    return SampleStore(spark, store.root, STORE_SCHEMA)


def test_upsert_rewrites_only_affected_partitions(spark, store):
    original_files = set(store.read().inputFiles())
    changes_df = create_literal_table(
        spark, [("a", 1, 9), ("a", 2, 8), ("b", 1, None), ("d", 1, None)], STORE_SCHEMA
    )
    store.upsert(changes_df, ["sample_id", "start_pos"], deleted="value IS NULL")
    assert collect_sorted_rows(reopen_store(spark, store).read()) == [
        ("a", 1, 9),
        ("a", 2, 8),
        ("a", DISTANT_POSITION, 2),
    ]
    assert len(original_files & set(store.read().inputFiles())) == 1


def test_failed_write_leaves_store_unchanged(spark, store):
    failing_df = store.read(["a"]).selectExpr(
        "sample_id", "start_pos", "IF(value = 2, raise_error('lost'), 0) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        store.replace_samples(failing_df, ["a"])
    assert collect_sorted_rows(reopen_store(spark, store).read(), "value") == [
        (1,),
        (2,),
        (3,),
    ]
    assert set(reopen_store(spark, store).samples) == {"a", "b", "c"}


def test_uncommitted_write_is_invisible_to_recursive_read(spark, store):
    staged_write = store.stage(
        create_literal_table(spark, [("d", 1, 99)], STORE_SCHEMA)
    )
    all_rows_df = spark.read.option("recursiveFileLookup", True).parquet(store.root)
    assert collect_sorted_rows(all_rows_df, "value") == [(1,), (2,), (3,)]
    assert reopen_store(spark, store).superseded_folders() == [staged_write.path]


def test_commits_do_not_rescan_source_calls_or_catalogue(
    awkward, tmp_path, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        stored,
        "store_imputation",
        lambda _, cohort, *args: input_dfs.extend([cohort.calls, args[0]]),
    )
    results = stored.open_results_store(awkward.spark, str(tmp_path))
    stored.resume_imputation(
        results, awkward.cohort, awkward.sites, samples_per_commit=4
    )
    assert len(input_dfs) == 6 and not any(
        awkward.folder in path for df in input_dfs for path in df.inputFiles()
    )


def test_writer_cleans_up_only_its_own_versions(spark, store):
    writer = reopen_store(spark, store)
    for value in range(4):
        writer.replace_samples(
            create_literal_table(spark, [("a", 1, value)], STORE_SCHEMA), ["a", "b"]
        )
    assert sorted(path.name[:2] for path in Path(store.root).glob("v*")) == [
        "v1",
        "v4",
        "v5",
    ]
    assert [Path(path).name[:2] for path in writer.superseded_folders()] == ["v1", "v4"]
    assert sorted(
        int(path.stem) for path in Path(store.root).glob("_manifests/*.json")
    ) == [1, 4, 5]
    assert collect_sorted_rows(writer.read()) == [("a", 1, 3)]


def test_apply_updates_is_order_independent_and_idempotent(awkward, tmp_path):
    calls_store = stored.open_calls_store(awkward.spark, str(tmp_path))
    stored.store_calls(calls_store, awkward.cohort)
    unaffected_files = set(calls_store.read(["flat", "imputed"]).inputFiles())
    for batch_filter in ("withdrawn", "NOT withdrawn", "true"):
        stored.apply_updates(calls_store, awkward.updates.filter(batch_filter))
    assert_same_rows(
        get_active_calls(calls_store.read()), run_sql(awkward.folder, CALLS_UPSERT_SQL)
    )
    assert set(calls_store.read(["flat", "imputed"]).inputFiles()) == unaffected_files


def test_interrupted_run_resumes_without_reprocessing_committed_samples(
    awkward, tmp_path, monkeypatch
):
    def run_imputation():
        results = stored.open_results_store(awkward.spark, str(tmp_path))
        return stored.resume_imputation(
            results, awkward.cohort, awkward.sites, samples_per_commit=5
        )

    def fail_on_second_commit(
        filesystem, path, text, original_write_text=FileSystem.write_text
    ):
        if path.endswith("2.json"):
            raise InterruptedError
        return original_write_text(filesystem, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", fail_on_second_commit)
        run_imputation()
    committed_files = set(
        stored.open_results_store(awkward.spark, str(tmp_path)).read().inputFiles()
    )
    assert run_imputation() == list(awkward.cohort.sample_ids[5:])
    assert run_imputation() == []

    results = stored.open_results_store(awkward.spark, str(tmp_path))
    assert committed_files < set(results.read().inputFiles())
    assert_same_rows(results.read(), run_sql(awkward.folder, sql.imputed()))
    summary = {
        row.sample_id: row[1:] for row in stored.summarize_results(results).collect()
    }
    assert (summary["flat"], summary["unstranded"]) == (
        (1, 0, 0, None),
        (2, 0, 0, None),
    )


def test_reimputation_overwrites_only_updated_samples(awkward, tmp_path):
    results = stored.open_results_store(awkward.spark, str(tmp_path))
    stored.store_imputation(results, awkward.cohort, awkward.sites)
    unaffected_files = set(results.read(["imputed"]).inputFiles())
    stored.reimpute_samples(
        results, get_updated_cohort(awkward.cohort, awkward.updates), awkward.sites
    )
    assert_same_rows(
        results.read(), run_sql(awkward.folder, sql.imputed_calls(CALLS_UPSERT_SQL))
    )
    assert set(results.read(["imputed"]).inputFiles()) == unaffected_files


@pytest.mark.parametrize("max_distance", [1000, 0])
def test_apply_blacklist_matches_full_recompute(awkward, tmp_path, max_distance):
    settings = Settings(max_distance=max_distance)
    results = stored.open_results_store(awkward.spark, str(tmp_path))
    stored.store_imputation(
        results, awkward.cohort, eligible_sites(awkward.catalogue), settings
    )
    stored.apply_blacklist(results, awkward.blacklist, settings)
    assert_same_rows(
        results.read(), interpolate_cohort(awkward.cohort, awkward.sites, settings)
    )


def test_learned_imputation_is_independent_of_other_samples_in_commit(
    awkward, tmp_path
):
    learned_settings = Settings(method="learned", max_models=3)
    multi_sample_store, single_sample_store = (
        stored.open_results_store(awkward.spark, str(tmp_path / name))
        for name in ("together", "alone")
    )
    stored.resume_imputation(
        multi_sample_store,
        awkward.cohort.only(["", "0042", "sparse"]),
        awkward.sites,
        learned_settings,
    )
    stored.resume_imputation(
        single_sample_store,
        awkward.cohort.only(["0042"]),
        awkward.sites,
        learned_settings,
    )
    assert_same_rows(single_sample_store.read(), multi_sample_store.read(["0042"]))
    assert (
        "sparse" in multi_sample_store.samples
        and multi_sample_store.read(["sparse"]).isEmpty()
    )
    with pytest.raises(ValueError, match="reimpute_samples"):
        stored.apply_blacklist(multi_sample_store, awkward.blacklist, learned_settings)
