"""Tests for the physical plan and scratch space properties that jobs need to run reliably on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from methweave import workspace
from methweave.cohort import list_samples
from methweave.operators import matrix
from methweave.plans import accuracy, analysis, audits, features, preparation, quality
from methweave.session import apply_defaults, make_room
from tests.comparison import assert_same_rows, override_session_options


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def find_plan_operators(plan, pattern):
    return re.findall(rf"^[ :+-]*(?:\*\(\d+\) )?({pattern}.*)$", plan, re.MULTILINE)


def assert_calls_are_merged_once(plan):
    assert (
        len(
            [
                scan
                for scan in find_plan_operators(plan, "FileScan")
                if "percent_methylated" in scan
            ]
        )
        == 1
    )
    assert (
        len(
            find_plan_operators(
                plan,
                r"Exchange hashpartitioning\(sample_id#\d+, chr#\d+, start_pos#\d+L, \d+\)",
            )
        )
        == 1
    )


def test_interpolation_scans_each_input_once_without_python_udfs(awkward):
    plan = get_final_plan(awkward.imputed)
    assert_calls_are_merged_once(plan)
    assert len(find_plan_operators(plan, "FileScan")) == 3
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.site_neighbours,
        features.leave_one_out_errors,
        audits.off_catalogue_sites,
        quality.gap_runs,
        accuracy.min_coverage_sweep,
        accuracy.block_holdout_accuracy,
        analysis.group_differences,
    ],
)
def test_no_task_processes_entire_sample_or_chromosome(awkward, query):
    with override_session_options(
        awkward.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_final_plan(query(awkward.spark, awkward.folder))
    assert_calls_are_merged_once(plan)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )
    for window_spec in re.findall(
        r"windowspecdefinition\(([^()]*start_pos#\d+L ASC)", plan
    ):
        assert "tile#" in window_spec


def test_results_survive_loss_of_shuffle_outputs_and_cached_blocks(awkward):
    dfs = [awkward.imputed.select("*"), awkward.features.training.select("*")]
    expected_tables = [df.toArrow() for df in dfs]

    sc = awkward.spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in sc._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    for df, expected in zip(dfs, expected_tables):
        assert_same_rows(df, expected)


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 10)
    with override_session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plans = [
            get_final_plan(
                spark.range(99).join(
                    workspace.materialize_lookup_table(spark.range(n)), "id"
                )
            )
            for n in (10, 11)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_list_samples_raises_when_sample_limit_is_exceeded(awkward, monkeypatch):
    monkeypatch.setattr("methweave.cohort.MAX_SAMPLES", 3)
    with pytest.raises(ValueError, match="several parts"):
        list_samples(awkward.calls)


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = []
    try:
        for input_bytes in (2**20, 2**40, 2**35):
            make_room(spark, input_bytes)
            partition_counts.append(spark.conf.get(conf_key, None))
    finally:
        spark.conf.unset(conf_key)
    assert (
        partition_counts[0] is None
        and partition_counts[1] == partition_counts[2]
        and int(partition_counts[1]) > 100_000
    )


def test_defaults_do_not_override_user_options(spark):
    with override_session_options(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        assert (
            apply_defaults(spark).conf.get("spark.sql.files.maxPartitionBytes") == "1g"
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_path_on_cluster_must_be_shared_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "on_one_machine", lambda _: False)
    workspace.require_shared_storage(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())
    # Simulate executors writing to their own local disks.
    monkeypatch.setattr(workspace.FileSystem, "glob", lambda *_: [])
    with pytest.raises(RuntimeError, match="not shared by all executors"):
        workspace.require_shared_storage(spark, str(tmp_path))


def test_pair_statistics_are_emitted_once_per_task_regardless_of_site_count(
    spark, monkeypatch
):
    partial_row_counts = []
    monkeypatch.setattr(
        matrix, "materialize", lambda df: partial_row_counts.append(df.count()) or df
    )
    with override_session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        for n_sites in (200, 2000):
            matrix.compare_columns(
                spark.range(0, n_sites, 1, 2).selectExpr("array(1D * id, 2D) AS avgs"),
                {0: [1]},
            )
    assert partial_row_counts == [2, 2]
